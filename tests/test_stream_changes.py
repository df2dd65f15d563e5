"""Per-batch change tables of a stateful stream, their replay and their compaction."""

from __future__ import annotations

import datetime as dt

from crmlens.sources.tables import complete_versions
from crmlens.streaming import jobs

SCHEMA = "customer_id bigint, first_seen timestamp_ntz, interaction_count bigint"
T = dt.datetime


def profiles(spark, changes, snapshot=None):
    return {r.customer_id: (r.first_seen, r.interaction_count) for r in jobs.latest_profiles(spark, changes, snapshot).collect()}


def test_replay_compaction_and_reads(spark, tmp_path):
    changes, snapshot = str(tmp_path / "changes"), str(tmp_path / "snapshot")
    sink = jobs.write_changes(changes)
    assert profiles(spark, changes) == {}
    sink(spark.createDataFrame([(1, T(2024, 1, 5), 2), (2, T(2024, 1, 6), 1)], SCHEMA), 0)
    sink(spark.createDataFrame([(1, T(2024, 1, 5), 99)], SCHEMA), 0)  # a replayed batch writes nothing
    assert len(complete_versions(spark, f"{changes}/batch={0:012d}")) == 1
    sink(spark.createDataFrame([(1, T(2024, 1, 3), 3)], SCHEMA), 1)
    expected = {1: (T(2024, 1, 3), 3), 2: (T(2024, 1, 6), 1)}
    assert profiles(spark, changes) == expected
    assert jobs.compact_profiles(spark, changes, snapshot) is not None
    assert profiles(spark, changes, snapshot) == expected
    sink(spark.createDataFrame([(2, T(2024, 1, 6), 4), (3, None, 1)], SCHEMA), 2)
    expected.update({2: (T(2024, 1, 6), 4), 3: (None, 1)})
    assert profiles(spark, changes, snapshot) == expected
    assert profiles(spark, changes) == expected
