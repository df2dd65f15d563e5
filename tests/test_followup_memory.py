"""How long the follow-up stream remembers a test drive, and how streams spread hot customers. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from crmlens.sources.tables import RAW_SCHEMAS
from crmlens.streaming import jobs, runners
from tests.test_late_and_mixed_inputs import arrive, customers


def test_a_drive_is_remembered_for_a_while_and_then_forgotten(spark, tmp_path):
    raw, source, out = (f"{tmp_path}/{x}" for x in ("raw", "arrivals", "out"))
    customers(spark, raw)

    def deliver(rows, memory):
        arrive(spark, source, rows)
        query = runners.start_test_drive_followups(spark, source, raw, out, memory=memory)
        query.awaitTermination()
        done = spark.read.parquet(f"{out}/test_drive_followups").groupBy("transaction_id").count().collect()
        return {r.transaction_id: r["count"] for r in done}, query.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert deliver([(1, 1, 0), (2, 2, 0)], "3 days") == ({1: 1, 2: 1}, 2)
    # Delivered again within the time, next to a first copy that is months late.
    assert deliver([(1, 1, 2), (3, 1, 200)], "3 days") == ({1: 1, 2: 1, 3: 1}, 3)
    out = f"{tmp_path}/short"
    assert deliver([(4, 1, 0)], "1 second")[0] == {1: 1, 2: 1, 3: 1, 4: 1}
    time.sleep(3)
    deliver([(5, 1, 0)], "1 second")
    time.sleep(3)
    found, remembered = deliver([(6, 1, 0), (4, 1, 0)], "1 second")
    assert found == {1: 1, 2: 1, 3: 1, 4: 2, 5: 1, 6: 1} and remembered <= 3


def test_rows_of_a_hot_customer_meet_a_large_static_table_in_many_tasks(spark, tmp_path):
    source = f"{tmp_path}/arrivals"
    day = dt.datetime(2024, 5, 1)
    schema = RAW_SCHEMAS["raw_interactions"]
    columns = {"interaction_id": F.col("id"), "customer_id": F.when(F.col("id") % 3 > 0, 7).when(F.col("id") % 30 > 0, F.col("id")), "received_at": F.lit(day)}
    rows = spark.range(3000).select(*(columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields))
    rows.write.parquet(source)
    known = spark.range(0, 2000, 1).select(F.col("id").alias("customer_id"))
    hot = jobs.hot_customers(spark, source, "raw_interactions", f"{tmp_path}/hot", min_rows=500)
    assert [(r.customer_id, r._parts) for r in hot.collect()] == [(7, 5)]
    arrivals = jobs.read_arrivals(spark, source, "raw_interactions")
    try:
        for how in ("left_semi", "left_anti", "left"):
            joined = jobs.join_static(arrivals, known, "customer_id", how, max_broadcast_rows=0, hot=hot)
            out = f"{tmp_path}/{how}"
            jobs.append_stream(joined.withColumn("task", F.spark_partition_id()), out, f"{out}-checkpoint").awaitTermination()
            found = spark.read.parquet(out)
            assert sorted(r.interaction_id for r in found.collect()) == sorted(r.interaction_id for r in rows.join(known, "customer_id", how).collect())
            tasks = found.where("customer_id = 7").groupBy("task").count().collect()
            assert how == "left_anti" or (len(tasks) > 1 and max(r["count"] for r in tasks) < 2000)
    finally:
        jobs.release_static()


def test_streams_start_before_anything_arrives(spark, tmp_path):
    source = f"{tmp_path}/arrivals"
    (tmp_path / "arrivals").mkdir()
    assert jobs.hot_customers(spark, source, "raw_interactions", f"{tmp_path}/hot").count() == 0
