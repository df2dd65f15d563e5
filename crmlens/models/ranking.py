"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1000


def with_rows_above(groups: DataFrame, value: str, rows: str, buckets: int = BUCKETS) -> DataFrame:
    """`groups` with `above`: the sum of `rows` over all groups with a higher `value`.

    `groups` has one row per distinct `value` (a double, neither NULL nor NaN).
    Quantiles cut the values into buckets of similar size; sums run within a
    bucket and over the buckets, of which there are at most `buckets`.
    """
    cuts = groups.agg(F.percentile_approx(value, [i / buckets for i in range(1, buckets)], 10 * buckets)).first()[0] or [0.0]
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    placed = Bucketizer(splits=splits, inputCol=value, outputCol="_bucket").transform(groups)
    higher = Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_bucket").agg(F.sum(rows).alias("_size"))
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(higher), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    above = F.coalesce(F.sum(rows).over(within), F.lit(0)) + F.col("_offset")
    return placed.join(F.broadcast(offsets), "_bucket").withColumn("above", above).drop("_bucket", "_offset")
