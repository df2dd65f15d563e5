"""Shadow profiles fed by two streams, interactions and CRM sync records. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from crmlens.sources.tables import RAW_SCHEMAS
from crmlens.streaming import runners
from tests.test_late_and_mixed_inputs import customers


def day(n):
    return dt.datetime(2024, 5, n)


def test_a_shadow_turns_official_in_the_batch_that_delivers_its_record(spark, tmp_path):
    raw, source, sync, out = (f"{tmp_path}/{x}" for x in ("raw", "arrivals", "customer_sync", "out"))
    customers(spark, raw)
    for folder in ("arrivals", "customer_sync"):
        (tmp_path / folder).mkdir()

    def profiles_after(interactions=(), records=()):
        """(email, state, first_seen, is_shadow) of every id once the given rows have arrived."""
        if interactions:
            rows = [(1, c, seen, None, None, None, None, None, day(30)) for c, seen in interactions]
            spark.createDataFrame(rows, RAW_SCHEMAS["raw_interactions"]).coalesce(1).write.mode("append").parquet(source)
        if records:
            rows = [(c, email, None, None, None, state, None, at) for c, email, state, at in records]
            spark.createDataFrame(rows, RAW_SCHEMAS["customer_sync"]).coalesce(1).write.mode("append").parquet(sync)
        runners.start_profile_merge(spark, source, raw, out).awaitTermination()
        found = runners.merged_profiles_table(spark, out).collect()
        assert len(found) == len({r.customer_id for r in found})
        return {r.customer_id: (r.email, r.state, r.first_seen, r.is_shadow) for r in found}

    known = {1: ("a@x", "SP", None, False), 2: ("b@x", "RJ", None, False)}
    assert profiles_after() == known
    # Interactions of two unknown ids, one without a date; records of a known id and of one not seen yet.
    now = profiles_after([(7, day(5)), (8, None), (1, day(1)), (None, day(1))], [(1, "new@x", "MG", day(9)), (9, " NINE@x ", "BA", day(9))])
    assert now == known | {7: (None, None, day(5), True), 8: (None, None, None, True)}
    assert profiles_after(records=[(7, "seven@x", "SP", day(10))]) == now | {7: ("seven@x", "SP", day(5), False)}
    runners.compact_merged_profiles(spark, out)
    # The early record of 9 is used at last; 7 was seen earlier than known; its older record and repeated rows change nothing.
    now = profiles_after([(9, day(20)), (7, day(2)), (7, day(5))], [(7, "old@x", "RJ", day(3)), (7, "seven@x", "SP", day(10))])
    assert now == known | {7: ("seven@x", "SP", day(2), False), 8: (None, None, None, True), 9: ("nine@x", "BA", day(20), False)}


def test_state_has_no_more_partitions_than_the_customers_need(spark, tmp_path, monkeypatch):
    raw, source, sync = (f"{tmp_path}/{x}" for x in ("raw", "arrivals", "customer_sync"))
    customers(spark, raw)
    spark.createDataFrame([(1, 7, day(5), None, None, None, None, None, day(5))], RAW_SCHEMAS["raw_interactions"]).write.parquet(source)
    spark.createDataFrame([], RAW_SCHEMAS["customer_sync"]).write.parquet(sync)
    cores, session = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")

    def partitions(out):
        query = runners.start_profile_merge(spark, source, raw, f"{tmp_path}/{out}")
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == most
        return query.lastProgress["stateOperators"][0]["numShufflePartitions"]

    try:
        most = str(cores + 2)
        spark.conf.set("spark.sql.shuffle.partitions", most)
        assert partitions("few") == cores
        monkeypatch.setattr(runners, "PARTITION_CUSTOMERS", 1 / 50)
        assert partitions("many") == cores + 2
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", session)
