"""The churn model: leakage-free examples and better-than-chance held-out ranking."""

from __future__ import annotations

import random

import pytest

from crmlens.models import churn
from crmlens.plans import features, models
from crmlens.plans.inputs import raw_inputs


def test_examples_use_only_past_facts(spark, data_root):
    raw = raw_inputs(spark, f"{data_root}/sf0.001")
    examples = churn.labelled_examples(raw.survivor_ids, raw.interactions, raw.transactions, raw.config)
    rows = examples.collect()
    assert rows and all(r.recency_days >= 0 for r in rows)
    assert {r.label for r in rows} <= {0.0, 1.0}


def test_held_out_auc_beats_chance(spark, data_root, tmp_path):
    result = {r.metric: r.value for r in models.churn_model_train(spark, f"{data_root}/sf0.01", str(tmp_path)).collect()}
    assert result["holdout_auc"] > 0.5
    assert result["examples"] > 1000
    assert (tmp_path / "model").exists()


def test_ranks_and_risk_groups_match_sorting(spark):
    rng = random.Random(4)
    people = [(i, rng.choice([0.1, 0.2, 0.5, rng.random()]), float(rng.random() < 0.3)) for i in range(1003)]
    scores = spark.createDataFrame(people, "customer_id long, churn_probability double, label double")
    ranks = {r.customer_id: r.churn_rank for r in churn.churn_ranks(scores).collect()}
    assert ranks == {i: 1 + sum(q > p for _, q, _ in people) for i, p, _ in people}

    groups = churn.risk_groups(scores).orderBy("risk_group").collect()
    in_order = sorted(people, key=lambda x: (-x[1], -x[2]))
    assert [r.customers for r in groups] == [101] * 3 + [100] * 7
    at = 0
    for r in groups:
        part = in_order[at : at + r.customers]
        at += r.customers
        assert r.churned_customers == sum(x[2] for x in part)
        assert r.mean_probability == pytest.approx(sum(x[1] for x in part) / len(part))


def test_no_customers_have_no_ranks(spark):
    none = spark.createDataFrame([], "customer_id long, churn_probability double, label double")
    assert churn.churn_ranks(none).count() == 0 and churn.risk_groups(none).count() == 0


def test_saved_model_ranks_idle_customers_higher(spark, data_root, tmp_path):
    raw_dir = f"{data_root}/sf0.01"
    models.churn_model_train(spark, raw_dir, str(tmp_path))
    rows = models.churn_model_score(spark, raw_dir, str(tmp_path)).collect()
    recency = {r.customer_id: r.recency_days for r in features.churn_features(spark, raw_dir).collect()}
    assert {r.customer_id for r in rows} == set(recency) and all(0 <= r.churn_probability <= 1 for r in rows)
    idle, active = ([r.churn_probability for r in rows if recency[r.customer_id] is not None and (recency[r.customer_id] > 180) == x] for x in (True, False))
    assert sum(idle) / len(idle) > sum(active) / len(active)


def test_scoring_trains_only_without_a_saved_model(spark, data_root, tmp_path, monkeypatch):
    raw_dir, folder = f"{data_root}/sf0.001", str(tmp_path)
    first = models.churn_model_score(spark, raw_dir, folder).collect()
    monkeypatch.setattr(models, "churn_model_train", None)
    assert sorted(models.churn_model_score(spark, raw_dir, folder).collect()) == sorted(first)


def test_backtest_without_candidates_has_no_rows(spark, data_root, tmp_path):
    assert models.churn_model_backtest(spark, f"{data_root}/sf0.001", str(tmp_path), horizon_days=5000).count() == 0


def test_backtest_finds_customers_who_left(spark, data_root, tmp_path):
    groups = models.churn_model_backtest(spark, f"{data_root}/sf0.01", str(tmp_path)).orderBy("risk_group").collect()
    churned = [r.churned_customers for r in groups]
    assert len(groups) == 10 and sum(churned[:5]) > sum(churned[5:])
    means = [r.mean_probability for r in groups]
    assert means == sorted(means, reverse=True)
