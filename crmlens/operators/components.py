"""Connected components of a graph of any size by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.session import job_dir


def _written(df: DataFrame) -> DataFrame:
    path = job_dir(df.sparkSession, "components", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a long, b long) that isn't the smallest of its component.

    Each round hangs every node's larger neighbours on its smallest one, then
    its smaller ones too, until nothing changes; the number of rounds grows with
    the logarithm of the size. Rounds are written out, so that no executor
    holds the only copy and plans stay short.
    """
    hung = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    hung, before = _written(hung), None
    while True:
        state = hung.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return hung
        before = state
        both = hung.union(hung.select("root", "node"))
        least = both.groupBy("node").agg(F.min(F.least("node", "root")).alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        first = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(first, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        hung = _written(small.union(first).distinct())
