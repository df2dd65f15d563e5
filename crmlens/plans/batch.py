"""The nightly batch jobs: refresh the refined layer, run the reports, audit the outputs.

Every table a job writes is read back before the next step uses it, so the
next step starts from files in the shared folder rather than from a long
lineage, and a lost executor never forces the whole chain to rerun. Tables
are versioned: each run writes new versions and, once all are complete,
publishes them together. Readers take the versions published last, so a rerun
replaces every output without deleting or appending to anything, and a run
that stops half way changes nothing for them.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.config import DEFAULT_CONFIG, CrmConfig
from crmlens.operators import audit
from crmlens.operators import reports as rep
from crmlens.operators.customers import customer_360, survivors
from crmlens.operators.facts import clean_interactions, clean_transactions, kept_rows_compared
from crmlens.operators.features import churn_features
from crmlens.operators.profile import quality_report
from crmlens.operators.sync import customer_360_after_sync
from crmlens.plans import sqlparts as sp
from crmlens.session import job_dir
from crmlens.sources.csv import read_csv_table, write_csv_table
from crmlens.sources.tables import (
    OPTIONAL_RAW_TABLES,
    REFINED_SCHEMAS,
    load_raw_tables,
    read_latest,
    read_table,
    register_views,
    write_table,
)

log = logging.getLogger("crmlens.batch")

REFINED_TABLES = ("customer_360", "clean_interactions", "clean_transactions", "churn_features")
SQL_RAW_TABLES = ("raw_customers", "raw_interactions", "raw_transactions", "raw_campaigns")
PUBLISHED = "published"  # the table of the refined tables' current versions
REPORTS = (
    "service_after_first_purchase",
    "campaign_channel_response",
    "inactive_customers",
    "top_customers_per_state",
)


def _read_version(spark: SparkSession, version: str, name: str, fmt: str) -> DataFrame:
    return read_csv_table(spark, version, REFINED_SCHEMAS[name]) if fmt == "csv" else spark.read.parquet(version)


def publish(spark: SparkSession, refined_dir: str, versions: dict[str, str]) -> None:
    """Make one written version of each refined table (its path) the layer's current one, all at once."""
    if missing := set(REFINED_TABLES) - set(versions):
        raise ValueError(f"no version given for {sorted(missing)}")
    rows = [(name, versions[name].rstrip("/").rsplit("/", 1)[-1]) for name in REFINED_TABLES]
    write_table(spark.createDataFrame(rows, "table_name string, version string").coalesce(1), f"{refined_dir}/{PUBLISHED}")


def published_versions(spark: SparkSession, refined_dir: str) -> dict[str, str]:
    """The path of each refined table's current version."""
    return {r.table_name: f"{refined_dir}/{r.table_name}/{r.version}" for r in read_latest(spark, f"{refined_dir}/{PUBLISHED}").collect()}


def _report_quality(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write and log the quality report; a failure here is logged, never raised."""
    try:
        version = write_table(quality_report(tables), f"{out_dir}/quality_report")
        for row in spark.read.parquet(version).collect():  # one row per raw table
            log.info(
                "quality %s: %s rows, %s NULL cells, orphans %s",
                row.table_name,
                row.row_count,
                row.null_cells,
                row.orphan_rows,
            )
    except Exception:
        log.exception("quality report failed; the batch continues")


def refresh_refined_layer(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    config: CrmConfig = DEFAULT_CONFIG,
    fmt: str = "parquet",
    master: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Load, profile, clean and build features; write and publish the four refined tables.

    Fails at once when a required raw table is missing; a missing campaign
    table is only reported. `fmt` is parquet or csv (headed exports). `master`
    takes the place of the customer master built from raw_customers.
    Returns the written tables, read back.
    """
    tables = load_raw_tables(spark, raw_dir)
    for name in OPTIONAL_RAW_TABLES:
        if name not in tables:
            log.warning("optional table %s is missing", name)
    versions: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        versions[name] = (write_csv_table if fmt == "csv" else write_table)(df, f"{out_dir}/{name}")
        return _read_version(spark, versions[name], name, fmt)

    # Independent writes are submitted together so their stages share the
    # cluster; each is still a separate, restartable job.
    with ThreadPoolExecutor(max_workers=2) as pool:
        quality = pool.submit(_report_quality, spark, tables, out_dir)
        c360 = write("customer_360", customer_360(tables["raw_customers"], config) if master is None else master)
        ids = survivors(c360)
        ci_job = pool.submit(write, "clean_interactions", clean_interactions(tables["raw_interactions"], ids))
        ct = write("clean_transactions", clean_transactions(tables["raw_transactions"], ids, config))
        ci = ci_job.result()
        features = write("churn_features", churn_features(ids, ci, ct, config))
        quality.result()
    publish(spark, out_dir, versions)
    return {"customer_360": c360, "clean_interactions": ci, "clean_transactions": ct, "churn_features": features}


def crm_refresh_batch(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, config: CrmConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The whole nightly refresh; returns the written churn feature table."""
    out = out_dir or job_dir(spark, "crm_refresh_batch")
    return refresh_refined_layer(spark, raw_dir, out, config)["churn_features"]


def crm_sync_refresh_batch(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, config: CrmConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The refresh after a CRM sync, over the master with the synced customers.

    Writes and publishes the same four tables as the nightly refresh. Returns,
    for both fact tables, the rows kept before and after the sync, and how
    many it recovered and lost.
    """
    out = out_dir or job_dir(spark, "crm_sync_refresh_batch")
    customers, sync = (read_table(spark, raw_dir, name) for name in ("raw_customers", "customer_sync"))
    written = refresh_refined_layer(spark, raw_dir, out, config, master=customer_360_after_sync(customers, sync, config))
    before = survivors(customer_360(customers.select("customer_id", "email", "created_at"), config))
    after = survivors(written["customer_360"])
    interactions, transactions = (
        kept_rows_compared(read_table(spark, raw_dir, name), before, after, name) for name in ("raw_interactions", "raw_transactions")
    )
    return interactions.unionByName(transactions)


def read_refined(spark: SparkSession, refined_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The four refined tables of the refresh published last, by name."""
    return {name: _read_version(spark, version, name, fmt) for name, version in published_versions(spark, refined_dir).items()}


def open_views(spark: SparkSession, raw_dir: str, refined_dir: str | None = None) -> list[str]:
    """Register the raw tables and the refined tables as views for spark.sql; returns their names."""
    tables = load_raw_tables(spark, raw_dir) | (read_refined(spark, refined_dir) if refined_dir else {})
    return register_views(tables)


def crm_sql_views(spark: SparkSession, raw_dir: str, refined_dir: str | None = None) -> DataFrame:
    """Open the four raw and the four refined tables to spark.sql, and count the rows under each name.

    The refined tables are those written in `refined_dir`, or by a refresh of
    its own when none is given. The views stay open in the session.
    """
    if refined_dir is None:
        refined_dir = job_dir(spark, "crm_sql_views", fresh=True)
        refresh_refined_layer(spark, raw_dir, refined_dir)
    open_views(spark, raw_dir, refined_dir)
    counts = [f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}" for name in (*SQL_RAW_TABLES, *REFINED_TABLES)]
    return spark.sql(" UNION ALL ".join(counts))


def run_reports(
    spark: SparkSession,
    refined: dict[str, DataFrame],
    campaigns: DataFrame,
    out_dir: str,
    config: CrmConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Run the four reports over the refined tables and write each one.

    Returns (report_name, row_count), counted from the written reports.
    """
    c360, ci, ct = refined["customer_360"], refined["clean_interactions"], refined["clean_transactions"]
    results = {
        "service_after_first_purchase": rep.service_after_first_purchase(ct, config),
        "campaign_channel_response": rep.campaign_channel_response(campaigns, ci, config),
        "inactive_customers": rep.inactive_customers(c360, ci, config),
        "top_customers_per_state": rep.top_customers_per_state(c360, ct, config),
    }
    paths = {name: f"{out_dir}/{name}" for name in REPORTS}
    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        written = dict(zip(REPORTS, pool.map(lambda n: spark.read.parquet(write_table(results[n], paths[n])), REPORTS)))
    counts = None
    for name in REPORTS:
        row = written[name].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("report_name"), "row_count"
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts


def crm_reports_batch(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    config: CrmConfig = DEFAULT_CONFIG,
    refined_dir: str | None = None,
) -> DataFrame:
    """Refresh the refined layer (unless `refined_dir` already holds it) and run the reports."""
    out = out_dir or job_dir(spark, "crm_reports_batch")
    if refined_dir is None:
        refined_dir = f"{out}/refined"
        refresh_refined_layer(spark, raw_dir, refined_dir, config)
    refined = read_refined(spark, refined_dir)
    campaigns = read_table(spark, raw_dir, "raw_campaigns")
    return run_reports(spark, refined, campaigns, f"{out}/reports", config)


def crm_output_audit(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    config: CrmConfig = DEFAULT_CONFIG,
    refined_dir: str | None = None,
) -> DataFrame:
    """Audit the written refined tables: six checks and four pieces of evidence.

    Every check runs even when another fails; failures are rows with passed
    false, never exceptions.
    """
    out = out_dir or job_dir(spark, "crm_output_audit")
    if refined_dir is None:
        refined_dir = f"{out}/refined"
        refresh_refined_layer(spark, raw_dir, refined_dir, config)
    t = read_refined(spark, refined_dir)
    return audit.audit_report(
        t["customer_360"], t["clean_interactions"], t["clean_transactions"], t["churn_features"], config
    )


# Reference SQL (DuckDB) of the jobs above, over the raw tables as views.

_SPINE = "(SELECT customer_id FROM c360)"

CRM_REFRESH_BATCH_SQL = f"""WITH {sp.CLEAN_CTES}, {sp.feature_ctes(_SPINE, 'ci', 'ct')}
SELECT * FROM features"""
