"""Headed CSV exports of the raw tables: name binding, NULL tokens, typed columns.

Exports are read with every field as text, so no value is lost to a
positional schema. Fields that are exactly a missing-value token become
NULL, declared columns are cast by name with try_cast (a value that does
not parse becomes NULL), and unknown extra columns pass through as text.

Quoted fields may hold line breaks, so files are parsed in multi-line mode
by default, which reads each file in one task. Exports known to hold no line
breaks inside fields can be read with multi_line=False, which splits large
files across tasks; otherwise exports at scale should be many files. Those
written here are: a file ends after FILE_ROWS rows.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crmlens.sources.tables import (
    OPTIONAL_RAW_TABLES,
    RAW_SCHEMAS,
    REQUIRED_RAW_TABLES,
    path_exists,
    write_table,
)

# Field values read as missing, exactly as written (no trimming, case-sensitive).
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FILE_ROWS = 250_000
SPLIT_BYTES = 32 << 20

CSV_WRITE_OPTIONS = {
    "maxRecordsPerFile": str(FILE_ROWS),
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def csv_path(directory: str, name: str) -> str:
    return f"{directory.rstrip('/')}/{name}.csv"


def bind_csv_columns(text: DataFrame, schema: StructType) -> DataFrame:
    """Map NULL tokens to NULL, cast declared columns by name, keep extras as text."""
    def blanked(c: str):
        return F.when(~F.col(f"`{c}`").isin(*NULL_TOKENS), F.col(f"`{c}`"))

    present = {c.lower(): c for c in text.columns}
    declared = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        value = blanked(source).try_cast(field.dataType) if source else F.lit(None).cast(field.dataType)
        declared.append(value.alias(field.name))
    known = {f.name.lower() for f in schema.fields}
    extra = [blanked(c).alias(c) for c in text.columns if c.lower() not in known]
    return text.select(*declared, *extra)


def first_lines(spark: SparkSession, path: str) -> DataFrame:
    """The first line of each file that has one, as (value, file); a task reads at most SPLIT_BYTES of a file."""
    reader = spark.newSession()  # with one split of a file for each task
    for name in ("maxPartitionBytes", "openCostInBytes"):
        reader.conf.set(f"spark.sql.files.{name}", str(SPLIT_BYTES))
    lines = reader.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("row"),  # counted within a task
    )
    return lines.where("start = 0 AND row = 0").select("value", "file")


def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of a CSV table by the column names in their first line.

    Tasks find the first lines; the driver gets the names of the
    files with each distinct header. Empty files have none.
    """
    found = first_lines(spark, path).groupBy("value").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return {tuple(next(csv.reader([row.value]), ())): [unquote(f) for f in row.files] for row in found.orderBy("files").collect()}


def read_csv_table(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read one headed CSV export (a file or a folder of part files)."""
    options = {**CSV_READ_OPTIONS, "multiLine": "true" if multi_line else "false"}
    headers = csv_headers(spark, path)
    # Spark binds all files of one read by the first one's header.
    sources = list(headers.values()) if len(headers) > 1 else [path]
    same = [spark.read.options(**options).csv(source) for source in sources]
    return bind_csv_columns(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), same), schema)


def load_raw_csv_tables(spark: SparkSession, csv_dir: str, multi_line: bool = True) -> dict[str, DataFrame]:
    """Load the raw CSV exports `<name>.csv` of a folder.

    A missing customers, interactions or transactions export fails at once;
    the campaign export is optional and simply left out when absent.
    """
    tables: dict[str, DataFrame] = {}
    for name in REQUIRED_RAW_TABLES + OPTIONAL_RAW_TABLES:
        path = csv_path(csv_dir, name)
        if not path_exists(spark, path):
            if name in REQUIRED_RAW_TABLES:
                raise FileNotFoundError(f"required export {name} not found at {path}")
            continue
        tables[name] = read_csv_table(spark, path, RAW_SCHEMAS[name], multi_line)
    return tables


def export_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV export to a new folder: quotes doubled, NULL as an empty field."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def write_csv_table(df: DataFrame, table: str) -> str:
    """Write `df` as a new CSV version of a versioned table; returns the version path."""
    return write_table(df, table, "csv", CSV_WRITE_OPTIONS)


def convert_to_parquet(spark: SparkSession, tables: dict[str, DataFrame], parquet_dir: str) -> dict[str, DataFrame]:
    """Write each table as a new Parquet version with its declared types and read it back.

    The versioned tables live at <parquet_dir>/<name>.parquet, where the raw
    table reader finds their latest version.
    """
    out = {}
    for name, df in tables.items():
        path = write_table(df, f"{parquet_dir.rstrip('/')}/{name}.parquet")
        out[name] = spark.read.parquet(path)
    return out
