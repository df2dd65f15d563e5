"""The nightly batch: written tables, reruns, missing inputs and the reports."""

from __future__ import annotations

import shutil

import pytest

from crmlens.plans import batch, cleaning, features
from crmlens.sources.tables import complete_versions, read_latest


def multiset(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_refresh_writes_the_refined_layer(spark, data_root, tmp_path):
    raw_dir = f"{data_root}/sf0.001"
    out = str(tmp_path / "refresh")
    result = batch.crm_refresh_batch(spark, raw_dir, out)
    assert multiset(result) == multiset(features.churn_features(spark, raw_dir))
    written = batch.read_refined(spark, out)
    assert multiset(written["customer_360"]) == multiset(cleaning.customer_360(spark, raw_dir))
    assert multiset(written["clean_transactions"]) == multiset(cleaning.clean_transactions(spark, raw_dir))
    first = written["clean_interactions"].count()
    batch.crm_refresh_batch(spark, raw_dir, out)
    assert read_latest(spark, f"{out}/clean_interactions").count() == first
    assert len(complete_versions(spark, f"{out}/clean_interactions")) == 2
    assert read_latest(spark, f"{out}/quality_report").count() == 4


def test_missing_required_table_fails_at_once(spark, data_root, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    for name in ("raw_customers", "raw_transactions", "raw_campaigns"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", raw / f"{name}.parquet")
    with pytest.raises(FileNotFoundError):
        batch.crm_refresh_batch(spark, str(raw), str(tmp_path / "out"))


def test_missing_campaigns_is_only_reported(spark, data_root, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    for name in ("raw_customers", "raw_interactions", "raw_transactions"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", raw / f"{name}.parquet")
    out = str(tmp_path / "out")
    assert batch.crm_refresh_batch(spark, str(raw), out).count() > 0
    assert read_latest(spark, f"{out}/quality_report").count() == 3


def test_reports_and_audit_read_the_written_tables(spark, data_root, tmp_path):
    raw_dir = f"{data_root}/sf0.001"
    refined = str(tmp_path / "refined")
    batch.crm_refresh_batch(spark, raw_dir, refined)
    counts = {r.report_name: r.row_count for r in batch.crm_reports_batch(
        spark, raw_dir, str(tmp_path / "reports"), refined_dir=refined).collect()}
    assert set(counts) == set(batch.REPORTS)
    for name, n in counts.items():
        assert read_latest(spark, f"{tmp_path}/reports/reports/{name}").count() == n
    audit = {r.check_name: r for r in batch.crm_output_audit(spark, raw_dir, str(tmp_path / "a"), refined_dir=refined).collect()}
    assert len(audit) == 10
    for name in ("no_orphan_interactions", "no_orphan_transactions", "no_negative_durations", "feature_grain",
                 "revenue_reconciles"):
        assert audit[name].passed is True
    assert audit["converted_customers"].expected is None


def test_refined_layer_as_csv_exports(spark, data_root, tmp_path):
    raw_dir = f"{data_root}/sf0.001"
    out = str(tmp_path / "csv")
    written = batch.refresh_refined_layer(spark, raw_dir, out, fmt="csv")
    assert multiset(written["churn_features"]) == multiset(features.churn_features(spark, raw_dir))
    assert multiset(batch.read_refined(spark, out, "csv")["clean_interactions"]) == multiset(
        cleaning.clean_interactions(spark, raw_dir)
    )


@pytest.mark.parametrize("stopped_at", ["clean_interactions", "clean_transactions", "churn_features"])
def test_a_stopped_refresh_leaves_readers_on_the_previous_run(spark, data_root, tmp_path, monkeypatch, stopped_at):
    raw_dir, out = f"{data_root}/sf0.001", str(tmp_path / "refined")
    batch.refresh_refined_layer(spark, raw_dir, out)
    before = batch.published_versions(spark, out)

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(batch, stopped_at, stop)
    with pytest.raises(RuntimeError, match="stopped"):
        batch.refresh_refined_layer(spark, raw_dir, out)
    assert len(complete_versions(spark, f"{out}/customer_360")) == 2
    assert batch.published_versions(spark, out) == before


def test_a_report_in_sql_over_the_views(spark, data_root, tmp_path):
    raw_dir, out = f"{data_root}/sf0.001", str(tmp_path / "refined")
    tables = batch.refresh_refined_layer(spark, raw_dir, out)
    names = batch.open_views(spark, raw_dir, out)
    assert set(batch.REFINED_TABLES) | {"raw_customers", "raw_interactions", "raw_transactions", "raw_campaigns"} == set(names)
    found = spark.sql("""
        SELECT channel, count(*) AS contacts FROM clean_interactions JOIN customer_360 USING (customer_id)
        WHERE campaign_id IN (SELECT campaign_id FROM raw_campaigns) GROUP BY channel""")
    known = {r.campaign_id for r in spark.table("raw_campaigns").collect()}
    contacts = [r.channel for r in tables["clean_interactions"].collect() if r.campaign_id in known]
    assert {r.channel: r.contacts for r in found.collect()} == {c: contacts.count(c) for c in contacts}
