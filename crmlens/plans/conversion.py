"""Plans for loading the raw CSV exports and converting them to Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.operators.profile import table_profile
from crmlens.session import job_dir
from crmlens.sources.csv import convert_to_parquet, load_raw_csv_tables


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def raw_csv_load(spark: SparkSession, csv_dir: str, multi_line: bool = True) -> DataFrame:
    """Load the raw CSV exports; one row per table with rows and NULL cells after loading."""
    tables = load_raw_csv_tables(spark, csv_dir, multi_line)
    return _union([table_profile(df, name) for name, df in tables.items()])


def parquet_table_conversion(spark: SparkSession, csv_dir: str, parquet_dir: str | None = None, multi_line: bool = True) -> DataFrame:
    """Convert the raw CSV exports to typed Parquet tables; one row per table written.

    With `multi_line` off, large files are split among tasks; fields must then hold no line breaks.
    """
    out = parquet_dir or job_dir(spark, "parquet_tables")
    written = convert_to_parquet(spark, load_raw_csv_tables(spark, csv_dir, multi_line), out)
    return _union(
        [
            df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in written.items()
        ]
    )
