"""Profiles of the raw inputs: table-level NULL cells and per-column statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.operators.facts import count_orphans

KEY = "customer_id"


def _null_cells(df: DataFrame):
    counts = [F.count(F.when(F.col(c).isNull(), F.lit(1))) for c in df.columns]
    total = counts[0]
    for c in counts[1:]:
        total = total + c
    return total


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, row_count and NULL cells over every column, in one pass."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        _null_cells(df).cast("long").alias("null_cells"),
    ).select(F.lit(table_name).alias("table_name"), "row_count", "null_cells")


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULL cells per raw table, plus orphan interactions.

    orphan_rows counts raw interactions whose customer is NULL or missing
    from raw_customers, and is NULL for the other tables. The report only
    describes the inputs; it never blocks the run.
    """
    rows = []
    for name, df in tables.items():
        rows.append(table_profile(df, name).withColumn("orphan_rows", F.lit(None).cast("long")))
        if name == "raw_interactions" and "raw_customers" in tables:
            rows.append(
                count_orphans(df, tables["raw_customers"]).select(
                    F.lit(name).alias("table_name"),
                    F.lit(None).cast("long").alias("row_count"),
                    F.lit(None).cast("long").alias("null_cells"),
                    F.col("orphans").alias("orphan_rows"),
                )
            )
    parts = rows[0]
    for r in rows[1:]:
        parts = parts.unionByName(r)
    # One profile row and at most one orphan row per table, folded together.
    return parts.groupBy("table_name").agg(
        F.max("row_count").alias("row_count"),
        F.max("null_cells").alias("null_cells"),
        F.max("orphan_rows").alias("orphan_rows"),
    )


def _unpivot_stats(stats: DataFrame, table_name: str, columns: list[str], value_name: str) -> DataFrame:
    pairs = ", ".join(
        f"'{c}', `_null_{i}`, `_dist_{i}`" for i, c in enumerate(columns)
    )
    return stats.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(columns)}, {pairs}) AS (column_name, null_count, {value_name})",
        "row_count",
    ).select(
        "table_name",
        "column_name",
        F.col("row_count").cast("long"),
        F.col("null_count").cast("long"),
        F.col(value_name).cast("long"),
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values for every column of every table.

    Each column is grouped by its values on its own, which reads that column alone, and
    the sizes of the groups give all three numbers. A task thus holds the
    distinct values of one column, never copies of whole rows for each column.
    """
    out = None
    for name, df in tables.items():
        for column in df.columns:
            sizes = df.select(F.col(column).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
            prof = sizes.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                F.count("value").alias("distinct_count"),
            ).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "row_count", "null_count", "distinct_count")
            out = prof if out is None else out.unionByName(prof)
    return out


def sketch_input(df: DataFrame, col: str):
    """A column value the HLL sketch accepts (integers, strings) with equality kept.

    The sketch passes over empty strings, so strings get a constant first
    character. Other types go through their text form; -0.0 is folded into 0.0 first,
    as distinct counting treats them as one value.
    """
    dtype = dict(df.dtypes)[col]
    c = F.col(col)
    if dtype in ("bigint", "int"):
        return c
    if dtype == "string":
        return F.concat(F.lit("="), c)
    if dtype in ("double", "float"):
        return F.when(c == 0, F.lit(0.0)).otherwise(c).cast("string")
    return c.cast("string")


def approx_column_profile(tables: dict[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """column_profile with HyperLogLog distinct estimates.

    Each task keeps one fixed-size sketch per column (2^lg_config_k
    buckets, about 0.8% relative error at 14) and sketches are merged after
    the scan, so no value is shuffled and the cost stays flat however many
    distinct values a column holds.
    """
    out = None
    for name, df in tables.items():
        cols = df.columns
        stats = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_null_{i}") for i, c in enumerate(cols)],
            *[
                F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(df, c), lg_config_k)).alias(f"_dist_{i}")
                for i, c in enumerate(cols)
            ],
        )
        prof = _unpivot_stats(stats, name, cols, "approx_distinct_count")
        out = prof if out is None else out.unionByName(prof)
    return out
