"""The nightly batch over newly received facts only.

A run takes the facts received since the last one and up to its own end. It cleans them,
writes them as a new part of each clean fact table, merges their partial aggregates
with the saved ones and derives the churn features from those. Its last step writes one
small record that names everything the run wrote. Readers and later runs only follow records, so
a run that broke off is as if it had never started, and one that is repeated after its end does nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.config import DEFAULT_CONFIG, CrmConfig
from crmlens.functions import ntz_literal
from crmlens.operators.customers import customer_360, survivors
from crmlens.operators.facts import clean_interactions, clean_transactions
from crmlens.operators.feature_state import MERGES, features_of_aggregates, merge_aggregates, partial_aggregates
from crmlens.plans import batch
from crmlens.session import job_dir
from crmlens.sources.tables import latest_version_or_none, read_table, subfolders, write_table

RECEIVED = "received_at"
FACTS = ("clean_interactions", "clean_transactions")


def _finished_runs(spark: SparkSession, out_dir: str) -> list[str]:
    """The record of every finished run, in order of their ends."""
    records = (latest_version_or_none(spark, folder) for folder in subfolders(spark, f"{out_dir}/runs", "until="))
    return [r for r in records if r is not None]


def _last_run(spark: SparkSession, out_dir: str) -> dict:
    """`until`, `as_of` and the version of each table of the last finished run; empty before the first."""
    records = _finished_runs(spark, out_dir)
    rows = spark.read.parquet(records[-1]).collect() if records else []  # one row per table
    return {"until": rows[0].until, "as_of": rows[0].as_of, **{r.table_name: f"{out_dir}/{r.table_name}/{r.version}" for r in rows}} if rows else {}


def read_clean_facts(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One clean fact table with the rows of every finished run."""
    rows = spark.read.parquet(*_finished_runs(spark, out_dir)).where(F.col("table_name") == name).collect()  # one row per run
    return spark.read.parquet(*(f"{out_dir}/{name}/{r.version}" for r in rows))


def add_received_facts(
    spark: SparkSession, raw_dir: str, out_dir: str, until: dt.datetime, config: CrmConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Bring the tables in `out_dir` up to date with the facts received before `until`; returns the churn features.

    A run up to a time that an earlier one already covers changes nothing. The first run also
    builds the customer master, which later ones keep; after a change of the master
    start anew in another folder. The config's `as_of` may move on from run to run, not back.
    Facts without a received_at belong to no run.
    """
    last = _last_run(spark, out_dir)
    if last and until <= last["until"]:
        return spark.read.parquet(last["churn_features"])
    if last and config.as_of < last["as_of"]:
        raise ValueError(f"as_of {config.as_of} lies before {last['as_of']}, that of the last run")
    written: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        written[name] = write_table(df, f"{out_dir}/{name}")
        return spark.read.parquet(written[name])

    def received(name: str) -> DataFrame:
        facts = read_table(spark, raw_dir, name).where(F.col(RECEIVED) < ntz_literal(until))
        return facts.where(F.col(RECEIVED) >= ntz_literal(last["until"])) if last else facts

    if last:
        written["customer_360"] = last["customer_360"]
        ids = survivors(spark.read.parquet(last["customer_360"]))
    else:
        ids = survivors(write("customer_360", customer_360(read_table(spark, raw_dir, "raw_customers"), config)))
    interactions = write("clean_interactions", clean_interactions(received("raw_interactions"), ids))
    transactions = write("clean_transactions", clean_transactions(received("raw_transactions"), ids, config))
    state = partial_aggregates(interactions, transactions, config)
    if last:
        state = merge_aggregates({name: spark.read.parquet(last[name]) for name in MERGES}, state, config)
    saved = {name: write(name, df) for name, df in state.items()}
    features = write("churn_features", features_of_aggregates(ids, saved, config))
    rows = [(name, path.rsplit("/", 1)[-1], until, config.as_of) for name, path in written.items()]
    record = spark.createDataFrame(rows, "table_name string, version string, until timestamp_ntz, as_of timestamp_ntz")
    write_table(record.coalesce(1), f"{out_dir}/runs/until={until:%Y%m%dT%H%M%S.%f}")
    return features


def read_refined(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The four refined tables after the last finished run, by name, as the reports and the audit take them."""
    last = _last_run(spark, out_dir)
    return {name: read_clean_facts(spark, out_dir, name) if name in FACTS else spark.read.parquet(last[name]) for name in batch.REFINED_TABLES}


def _last_received(spark: SparkSession, raw_dir: str) -> dt.datetime | None:
    latest = (read_table(spark, raw_dir, name).agg(F.max(RECEIVED)).first()[0] for name in ("raw_interactions", "raw_transactions"))
    return max((t for t in latest if t is not None), default=None)


def crm_incremental_batch(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, config: CrmConfig = DEFAULT_CONFIG, later_runs: int = 2
) -> DataFrame:
    """Catch up with everything received: up to the reference date in one run, then in `later_runs` of equal length.

    Returns the churn features after the last run. Nightly jobs call add_received_facts with the time at which they start.
    """
    out = out_dir or job_dir(spark, "crm_incremental_batch", fresh=True)
    features = add_received_facts(spark, raw_dir, out, config.as_of, config)
    latest = _last_received(spark, raw_dir)
    if latest is not None and latest >= config.as_of:
        end = latest + dt.timedelta(microseconds=1)
        for i in range(1, later_runs + 1):
            features = add_received_facts(spark, raw_dir, out, config.as_of + (end - config.as_of) * i / later_runs, config)
    return features


# After everything has arrived, the features equal those of a full refresh.
CRM_INCREMENTAL_BATCH_SQL = batch.CRM_REFRESH_BATCH_SQL
