"""Reproducible shuffle of a table into shards by a Feistel permutation of row numbers.

Rows are numbered 0 to n - 1 in the order of their keys. A keyed Feistel
network permutes the smallest even-bit-width range that covers n; a value
that falls outside 0 to n - 1 is permuted again until it is inside (cycle
walking), which leaves a permutation of 0 to n - 1. Row number r then lies in
shard p(r) mod s at slot p(r) div s, so any row's place, and the row at any
place, can be computed without looking at other rows, shard sizes differ by
at most one, and slots have no gaps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.llm.tables import fresh_name, read

ROUNDS = 6
ROW_BITS = 33  # monotonically_increasing_id keeps a partition's row index in so many low bits


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit finaliser (shifts and odd multipliers) of x and a round key."""
    x = x + np.uint64(key)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _round_keys(seed: int) -> list[int]:
    return [int(k) for k in np.random.Generator(np.random.PCG64(seed)).integers(0, 2**63, ROUNDS)]


def permuted(numbers: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """The places of row `numbers` in the shuffled order of n rows, or with `inverse` the rows at those places."""
    half = max(1, -(-max(1, (n - 1).bit_length()) // 2))
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = _round_keys(seed)
    out = np.asarray(numbers, dtype=np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & low
        for key in reversed(keys) if inverse else keys:
            if inverse:
                left, right = right ^ (_mixed(left, key) & low), left
            else:
                left, right = right, left ^ (_mixed(right, key) & low)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def numbered(df: DataFrame, order: list[str], name: str) -> tuple[DataFrame, int]:
    """`df` with its rows numbered from 0 in `order`, and their count.

    The sorted rows are checkpointed, so their partitions stay as they are;
    only one count for each partition reaches the driver.
    """
    rows = df.orderBy(*order).checkpoint()
    part = F.spark_partition_id()
    counts = {r[0]: r[1] for r in rows.groupBy(part.alias("part")).count().collect()}
    before, starts = 0, []
    for k in range(max(counts, default=-1) + 1):
        starts.append(before)
        before += counts.get(k, 0)
    offset = F.get(F.lit(np.array(starts or [0], dtype=np.int64)), part)
    index = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return rows.withColumn(name, offset + index), before


def shuffled_shards(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """`df` with `shard` (0 to shards - 1) and `slot` of every row.

    `order` must fix the order of all rows that differ, so that reruns agree;
    NULLs come first and equal rows are interchangeable. An empty table stays
    empty. Columns of `df` called shard or slot are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    df = df.drop("shard", "slot")
    number = fresh_name(df, "row_number")
    rows, n = numbered(df, order, number)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), n, seed))

    placed = rows.withColumn(number, place(number))
    return placed.withColumns({"shard": (F.col(number) % shards).cast("int"), "slot": F.floor(F.col(number) / shards).cast("long")}).drop(number)


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, with its stored size and checksum.

    Size is the text's UTF-8 bytes plus 16 for its record header. Row counts
    of shards differ by at most one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffled_shards(rows, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
