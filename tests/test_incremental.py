"""The batch over new facts only, against a full rebuild from everything received so far."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from crmlens.config import DEFAULT_CONFIG
from crmlens.operators.features import churn_features
from crmlens.plans import incremental
from crmlens.plans.inputs import RawInputs
from crmlens.sources.tables import read_table
from tests.compare import assert_same, normalized, spark_rows


def rebuilt(spark, raw_dir, until, config=DEFAULT_CONFIG):
    """The refined tables of all facts received before `until`, built anew."""
    raw = RawInputs(spark, raw_dir, config)
    received = {name: read_table(spark, raw_dir, name).where(F.col("received_at") < F.lit(until)) for name in ("raw_interactions", "raw_transactions")}
    raw._cache.update(received)
    return {
        "customer_360": raw.c360,
        "clean_interactions": raw.clean_interactions,
        "clean_transactions": raw.clean_transactions,
        "churn_features": churn_features(raw.survivor_ids, *received.values(), config),
    }


def assert_equal_tables(got, expected):
    assert got.keys() == expected.keys()
    for name, df in expected.items():
        assert got[name].dtypes == df.dtypes, name
        assert normalized(spark_rows(got[name])) == normalized(spark_rows(df)), name


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_run_equals_a_rebuild(spark, data_root, tmp_path, tables):
    raw_dir, out = f"{data_root}/{tables}", str(tmp_path)
    moved = replace(DEFAULT_CONFIG, as_of=dt.datetime(2024, 6, 20, 7, 30))
    runs = [(dt.datetime(2022, 3, 1, 5), DEFAULT_CONFIG), (dt.datetime(2024, 5, 2, 13, 7), DEFAULT_CONFIG), (dt.datetime(2030, 1, 1), moved)]
    for until, config in runs:
        features = incremental.add_received_facts(spark, raw_dir, out, until, config)
        assert features.count() > 0
        assert_equal_tables(incremental.read_refined(spark, out), rebuilt(spark, raw_dir, until, config))
    with pytest.raises(ValueError, match="as_of"):
        incremental.add_received_facts(spark, raw_dir, out, dt.datetime(2031, 1, 1), DEFAULT_CONFIG)


def test_broken_off_and_repeated_runs_count_nothing_twice(spark, data_root, tmp_path, monkeypatch):
    raw_dir, out = f"{data_root}/sf0.001", str(tmp_path)
    first, second = dt.datetime(2023, 6, 1), dt.datetime(2030, 1, 1)
    incremental.add_received_facts(spark, raw_dir, out, first)
    before = {name: spark_rows(df) for name, df in incremental.read_refined(spark, out).items()}
    write = incremental.write_table

    def stop_before_the_record(df, table):
        if "/runs/" in table:
            raise OSError("stopped")
        return write(df, table)

    monkeypatch.setattr(incremental, "write_table", stop_before_the_record)
    with pytest.raises(OSError):
        incremental.add_received_facts(spark, raw_dir, out, second)
    monkeypatch.undo()
    assert {name: spark_rows(df) for name, df in incremental.read_refined(spark, out).items()} == before
    for until in (second, second, first):
        incremental.add_received_facts(spark, raw_dir, out, until)
    assert_equal_tables(incremental.read_refined(spark, out), rebuilt(spark, raw_dir, second))


def test_later_runs_read_only_new_facts(spark, data_root, tmp_path):
    """Facts of earlier runs may be gone from the raw tables: what was saved of them is enough."""
    raw_dir, out, rest = f"{data_root}/sf0.001", f"{tmp_path}/out", f"{tmp_path}/rest"
    cut, end = dt.datetime(2023, 6, 1), dt.datetime(2030, 1, 1)
    incremental.add_received_facts(spark, raw_dir, out, cut)
    for name in ("raw_interactions", "raw_transactions"):
        read_table(spark, raw_dir, name).where(F.col("received_at") >= F.lit(cut)).write.parquet(f"{rest}/{name}.parquet")
    incremental.add_received_facts(spark, rest, out, end)
    assert_equal_tables(incremental.read_refined(spark, out), rebuilt(spark, raw_dir, end))


def test_catching_up_ends_equal_to_a_full_refresh(spark, data_root):
    raw_dir = f"{data_root}/sf0.01"
    assert_same(incremental.crm_incremental_batch(spark, raw_dir), raw_dir, incremental.CRM_INCREMENTAL_BATCH_SQL)
