"""Plans for the profiles of the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmlens.operators import daily_profile, profile
from crmlens.session import job_dir
from crmlens.sources.tables import OPTIONAL_RAW_TABLES, RAW_SCHEMAS, REQUIRED_RAW_TABLES, load_raw_tables

RAW_TABLES = ("raw_customers", "raw_interactions", "raw_transactions", "raw_campaigns")


def quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profile.quality_report(load_raw_tables(spark, raw_dir, REQUIRED_RAW_TABLES + OPTIONAL_RAW_TABLES))


def column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profile.column_profile(load_raw_tables(spark, raw_dir, RAW_TABLES))


def approx_column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profile.approx_column_profile(load_raw_tables(spark, raw_dir, RAW_TABLES))


def column_profile_history(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quality of received facts by month, from daily summaries kept in `out_dir`.

    With an `out_dir` of earlier runs only what arrived since then is read.
    """
    path = f"{out_dir or job_dir(spark, 'column_profile_history', fresh=True)}/daily_summaries"
    daily_profile.add_summaries(spark, load_raw_tables(spark, raw_dir, ("raw_interactions", "raw_transactions")), path)
    return daily_profile.profile_by_month(daily_profile.read_summaries(spark, path))


# Reference SQL (DuckDB) of the plans above, over the raw tables as views.


def _null_count(col: str) -> str:
    return f"count(*) FILTER (WHERE {col} IS NULL)"


def _quality_row(table: str) -> str:
    cells = " + ".join(_null_count(f.name) for f in RAW_SCHEMAS[table].fields)
    orphans = (
        "count(*) FILTER (WHERE customer_id IS NULL OR NOT EXISTS "
        "(SELECT 1 FROM raw_customers c WHERE c.customer_id = t.customer_id))"
        if table == "raw_interactions"
        else "CAST(NULL AS BIGINT)"
    )
    return (
        f"SELECT '{table}' AS table_name, count(*) AS row_count, {cells} AS null_cells, "
        f"{orphans} AS orphan_rows FROM {table} t"
    )


QUALITY_REPORT_SQL = " UNION ALL ".join(_quality_row(t) for t in RAW_TABLES)


def _column_rows(table: str) -> list[str]:
    return [
        f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
        f"{_null_count(f.name)} AS null_count, count(DISTINCT {f.name}) AS distinct_count FROM {table}"
        for f in RAW_SCHEMAS[table].fields
    ]


COLUMN_PROFILE_SQL = " UNION ALL ".join(row for t in RAW_TABLES for row in _column_rows(t))
