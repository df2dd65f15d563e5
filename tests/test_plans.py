"""Physical plan properties that matter at scale."""

from __future__ import annotations

import pytest

from crmlens.plans import cleaning, features, reports, sync


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "fn",
    [
        cleaning.customer_360,
        cleaning.clean_interactions,
        features.churn_features,
        features.service_gaps,
        reports.service_after_first_purchase,
        reports.campaign_channel_response,
        reports.campaign_attribution,
        reports.top_customers_per_state,
    ],
)
def test_no_python_and_no_nested_loops(spark, raw_dir, fn):
    text = plan_text(fn(spark, raw_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_top_k_is_limited_before_the_shuffle(spark, raw_dir):
    text = plan_text(reports.top_customers_per_state(spark, raw_dir))
    assert "WindowGroupLimit" in text


def test_scans_prune_columns_and_push_filters(spark, raw_dir):
    df = reports.first_purchase(spark, raw_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(transaction_type,purchase)" in text
    assert "ReadSchema: struct<customer_id:bigint,transaction_date:timestamp_ntz,transaction_type:string>" in text


def test_master_dedup_aggregates_before_the_shuffle(spark, raw_dir):
    text = plan_text(cleaning.customer_360(spark, raw_dir))
    assert "partial_min" in text and "Window" not in text


def test_campaign_lookup_is_broadcast(spark, raw_dir):
    text = plan_text(reports.campaign_channel_response(spark, raw_dir))
    assert "BroadcastHashJoin" in text


def test_hot_and_null_keys_are_spread_in_one_read(spark, tmp_path):
    from crmlens.operators.joins import skew_safe_join

    keys = [1] * 400 + [None] * 400 + list(range(2, 30))
    spark.createDataFrame([(k, i, "x") for i, k in enumerate(keys)], "k long, v long, w string").write.parquet(f"{tmp_path}/facts")
    left = spark.read.parquet(f"{tmp_path}/facts")
    right = spark.createDataFrame([(k, f"r{k}") for k in range(1, 30)], "k long, r string")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    previous = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        joined = skew_safe_join(left, right, "k", "left", min_rows=100)
        assert plan_text(joined).count("ReadSchema: struct<k:bigint,v:bigint,w:string>") == 1
        tasks = {}
        for key, task in joined.selectExpr("k", "spark_partition_id()").distinct().collect():
            tasks.setdefault(key, set()).add(task)
        assert len(tasks[1]) > 1 and len(tasks[None]) > 1
        assert joined.count() == len(keys)
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize(
    ("fn", "table_columns", "reads"),
    [
        (cleaning.clean_interactions, "interaction_id", 1),
        (cleaning.clean_transactions, "transaction_id", 1),
        (sync.churn_features_with_shadows, "outcome", 1),
        (reports.campaign_attribution, "interaction_id", 1),
    ],
)
def test_wide_fact_reads(spark, raw_dir, fn, table_columns, reads):
    schemas = [line for line in fn(spark, raw_dir)._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert sum(f"{table_columns}:" in line.rpartition("ReadSchema")[2] for line in schemas) == reads
