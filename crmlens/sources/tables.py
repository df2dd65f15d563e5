"""Declared schemas of the raw CRM tables and the Parquet readers and writers.

Columns are bound by name: a reader selects the declared columns in their
declared order, casting to the declared type, and passes any extra columns
through unchanged after them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMER_COLUMNS = (
    ("customer_id", LongType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("created_at", TimestampNTZType()),
    ("birth_date", DateType()),
    ("state", StringType()),
    ("segment", StringType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "raw_customers": _schema(*CUSTOMER_COLUMNS),
    "raw_interactions": _schema(
        ("interaction_id", LongType()),
        ("customer_id", LongType()),
        ("interaction_date", TimestampNTZType()),
        ("channel", StringType()),
        ("campaign_id", LongType()),
        ("outcome", StringType()),
        ("duration_seconds", DoubleType()),
        ("notes", StringType()),
        ("received_at", TimestampNTZType()),
    ),
    "raw_transactions": _schema(
        ("transaction_id", LongType()),
        ("customer_id", LongType()),
        ("transaction_date", TimestampNTZType()),
        ("transaction_type", StringType()),
        ("amount", MONEY),
        ("received_at", TimestampNTZType()),
    ),
    "raw_campaigns": _schema(
        ("campaign_id", LongType()),
        ("campaign_name", StringType()),
        ("channel", StringType()),
        ("start_date", TimestampNTZType()),
        ("end_date", TimestampNTZType()),
    ),
    "customer_sync": _schema(*CUSTOMER_COLUMNS, ("synced_at", TimestampNTZType())),
}

REQUIRED_RAW_TABLES = ("raw_customers", "raw_interactions", "raw_transactions")
OPTIONAL_RAW_TABLES = ("raw_campaigns",)

# Output schemas of the refined layer, used when it is read back for an audit.
REFINED_SCHEMAS: dict[str, StructType] = {
    "customer_360": _schema(*CUSTOMER_COLUMNS, ("is_duplicate_email", BooleanType())),
    "clean_interactions": RAW_SCHEMAS["raw_interactions"],
    "clean_transactions": StructType(
        RAW_SCHEMAS["raw_transactions"].fields + [StructField("amount_flag", BooleanType(), True)]
    ),
    "churn_features": _schema(
        ("customer_id", LongType()),
        ("recency_days", LongType()),
        ("interaction_count_90d", LongType()),
        ("purchase_count", LongType()),
        ("days_since_last_purchase", LongType()),
        ("total_revenue", DecimalType(28, 2)),
        ("campaign_response_rate", DoubleType()),
        ("has_test_drive", IntegerType()),
        ("avg_days_between_services", DoubleType()),
    ),
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name and type; extra columns follow as they are.

    A declared column missing from the input becomes a typed NULL column.
    """
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    present = set(df.columns)
    declared = [f.name for f in schema.fields]
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(
            f.name
        )
        for f in schema.fields
    ]
    extra = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols, *extra)


def table_path(directory: str, name: str, fmt: str = "parquet") -> str:
    return f"{directory.rstrip('/')}/{name}.{fmt}"


_HADOOP: dict = {}


def hadoop_file(spark: SparkSession, path: str):
    """The Hadoop FileSystem of `path` and the path itself (handles cached per session)."""
    key = id(spark.sparkContext)
    if key not in _HADOOP:
        _HADOOP[key] = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration())
    path_class, conf = _HADOOP[key]
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(conf), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = hadoop_file(spark, path)
    return bool(fs.exists(hadoop_path))


def _is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = hadoop_file(spark, path)
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


# Versioned tables: every write goes to a new folder <table>/v=<time>-<id> and
# readers take the latest complete one (with Spark's _SUCCESS marker). A rerun
# therefore replaces a table for its readers without deleting anything, and a
# write stopped half way is never read.
VERSION_PREFIX = "v="


def new_version_path(table: str) -> str:
    return f"{table.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def subfolders(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Folders directly below `path` whose name starts with `prefix`, by name."""
    fs, hadoop_path = hadoop_file(spark, path)
    if not fs.exists(hadoop_path) or not fs.getFileStatus(hadoop_path).isDirectory():
        return []
    found = [
        str(status.getPath().toString())
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory() and status.getPath().getName().startswith(prefix)
    ]
    return sorted(found, key=lambda p: p.rsplit("/", 1)[-1])


def complete_versions(spark: SparkSession, table: str) -> list[str]:
    """Complete version folders of a versioned table, oldest first."""
    return [v for v in subfolders(spark, table, VERSION_PREFIX) if path_exists(spark, f"{v}/_SUCCESS")]


def latest_version_or_none(spark: SparkSession, table: str) -> str | None:
    """The newest complete version of a table, checking from the newest down."""
    for version in reversed(subfolders(spark, table, VERSION_PREFIX)):
        if path_exists(spark, f"{version}/_SUCCESS"):
            return version
    return None


def latest_version(spark: SparkSession, table: str) -> str:
    version = latest_version_or_none(spark, table)
    if version is None:
        raise FileNotFoundError(f"no complete version of table {table}")
    return version


def is_versioned(spark: SparkSession, table: str) -> bool:
    return latest_version_or_none(spark, table) is not None


def write_table(df: DataFrame, table: str, fmt: str = "parquet", options: dict | None = None) -> str:
    """Write `df` as a new version of `table` and return the version's path.

    Nothing existing is overwritten or deleted.
    """
    path = new_version_path(table)
    df.write.mode("errorifexists").format(fmt).options(**(options or {})).save(path)
    return path


def read_latest(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame:
    """The latest complete version of a table written by write_table."""
    return spark.read.format(fmt).load(latest_version(spark, table))


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read one raw Parquet table by name and conform it to its declared schema.

    The table may be a plain Parquet file or folder, or a versioned table
    (as written by the Parquet conversion), whose latest version is read.
    """
    path = table_path(directory, name)
    versioned = _is_directory(spark, path) and is_versioned(spark, path)
    df = read_latest(spark, path) if versioned else spark.read.parquet(path)
    schema = RAW_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def load_raw_tables(
    spark: SparkSession,
    directory: str,
    names: Iterable[str] = REQUIRED_RAW_TABLES + OPTIONAL_RAW_TABLES,
) -> dict[str, DataFrame]:
    """Load raw Parquet tables by name.

    A missing required table fails at once; a missing optional table is left
    out of the result so the caller can report it.
    """
    tables: dict[str, DataFrame] = {}
    for name in names:
        path = table_path(directory, name)
        if not path_exists(spark, path):
            if name in REQUIRED_RAW_TABLES:
                raise FileNotFoundError(f"required table {name} not found at {path}")
            continue
        tables[name] = read_table(spark, directory, name)
    return tables


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Register each table as a temporary view under its name, in place of an earlier one."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)
