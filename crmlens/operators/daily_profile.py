"""The quality of received facts over time, from daily summaries that merge.

A summary holds a column's rows, NULLs and a sketch of its distinct values for one
day of arrival. Figures of any range of days come from the summaries alone, so a
new day costs a scan of that day's rows and nothing else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlens.operators.profile import sketch_input
from crmlens.sources.tables import latest_version_or_none, subfolders, write_table

RECEIVED = "received_at"
LG_BUCKETS = 14  # sketches of 2^14 buckets are off by about 0.8 %
COLUMN = ["table_name", "column_name"]


def daily_summaries(facts: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, day, row_count, null_count, sketch) of every column and day of received_at."""
    columns = facts.columns
    stats = facts.groupBy(F.to_date(RECEIVED).alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        *(F.count_if(F.col(c).isNull()).alias(f"nulls_{i}") for i, c in enumerate(columns)),
        *(F.hll_sketch_agg(sketch_input(facts, c), LG_BUCKETS).alias(f"sketch_{i}") for i, c in enumerate(columns)),
    )
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"nulls_{i}").alias("null_count"), F.col(f"sketch_{i}").alias("sketch")) for i, c in enumerate(columns))))
    return stats.select(F.lit(table_name).alias("table_name"), "day", "row_count", each.alias("c")).select(*COLUMN[:1], "c.column_name", "day", "row_count", "c.null_count", "c.sketch")


def read_summaries(spark: SparkSession, path: str) -> DataFrame | None:
    """All summaries below `path`, of each table's days the ones written by the latest run, or None before the first run."""
    versions = [latest_version_or_none(spark, folder) for folder in subfolders(spark, path, "since=")]
    if not any(versions):
        return None
    rows = spark.read.parquet(*(v for v in versions if v))
    latest = rows.groupBy("table_name", "day").agg(F.max("run_since").alias("run_since"))
    return rows.join(latest, ["table_name", "day", "run_since"], "left_semi").drop("run_since")


def add_summaries(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> None:
    """Summarise what arrived since the last summarised day, that day included, as it may have gone on.

    Running it again replaces what the last run wrote, so nothing counts twice.
    """
    known = read_summaries(spark, path)
    since = known.agg(F.max("day")).first()[0] if known is not None else None
    new = None
    for name, facts in tables.items():
        arrived = facts.where(F.col(RECEIVED) >= F.lit(since).cast("timestamp_ntz")) if since else facts
        part = daily_summaries(arrived, name)
        new = part if new is None else new.unionByName(part)
    first = since or dt.date(1900, 1, 1)
    write_table(new.withColumn("run_since", F.lit(first)), f"{path}/since={first.isoformat()}")


def _merged(summaries: DataFrame, *by: str) -> DataFrame:
    return summaries.groupBy(*COLUMN, *by).agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"), F.hll_union_agg("sketch").alias("sketch")
    )


def profile_of_days(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows, NULLs and approximate distinct values of every column over a range of days, both ends included."""
    merged = _merged(summaries.where(F.col("day").between(first, last)))
    return merged.select(*COLUMN, "row_count", "null_count", F.hll_sketch_estimate("sketch").alias("approx_distinct_count"))


def profile_by_month(summaries: DataFrame) -> DataFrame:
    """The profile of every month in which a table received rows, with the distinct values up to its end as well."""
    months = _merged(summaries.withColumn("month", F.trunc("day", "month")), "month")
    so_far = Window.partitionBy(*COLUMN).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_date = months.withColumn("to_date", F.hll_union_agg("sketch").over(so_far))
    return to_date.select(
        *COLUMN, "month", "row_count", "null_count",
        F.hll_sketch_estimate("sketch").alias("approx_distinct_count"), F.hll_sketch_estimate("to_date").alias("approx_distinct_to_date"),
    )
