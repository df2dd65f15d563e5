"""Plans for CRM synchronisation, shadow profiles and test-drive follow-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.operators import features as feat
from crmlens.operators import followups, history, identities
from crmlens.operators import sync
from crmlens.plans import sqlparts as sp
from crmlens.plans.inputs import raw_inputs
from crmlens.session import job_dir
from crmlens.sources.tables import write_table

KEY = "customer_id"


def _written(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    return spark.read.parquet(write_table(df, table))


def customer_sync_upsert(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the sync records to the raw master, write the merged master and return it."""
    raw = raw_inputs(spark, raw_dir)
    out = out_dir or job_dir(spark, "customer_sync_upsert")
    return _written(spark, sync.customer_sync_upsert(raw.customers, raw.sync), f"{out}/customer_master")


def customer_360_after_sync(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the deduplicated master over the synchronised records and write it."""
    raw = raw_inputs(spark, raw_dir)
    out = out_dir or job_dir(spark, "customer_360_after_sync")
    rebuilt = sync.customer_360_after_sync(raw.customers, raw.sync, raw.config)
    return _written(spark, rebuilt, f"{out}/customer_360")


def shadow_profiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return sync.shadow_profiles(raw.interactions, raw.customers)


def shadow_profile_merge(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, snapshot_id: str | None = None
) -> DataFrame:
    """Merge shadow profiles into the master and write the result as a snapshot.

    The snapshot is named after the latest sync time unless `snapshot_id` is
    given, so a rerun over the same inputs rewrites the same snapshot.
    """
    raw = raw_inputs(spark, raw_dir)
    out = out_dir or job_dir(spark, "shadow_profile_merge")
    merged = sync.shadow_profile_merge(
        raw.c360, sync.shadow_profiles(raw.interactions, raw.customers), raw.sync, raw.config
    )
    if snapshot_id is None:
        latest = raw.sync.agg(F.date_format(F.max("synced_at"), "yyyyMMddHHmmss").alias("_s")).first()
        snapshot_id = (latest["_s"] if latest else None) or "initial"
    return _written(spark, merged, f"{out}/snapshot_id={snapshot_id}")


def churn_features_with_shadows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Churn features for surviving customers and shadow ids alike."""
    raw = raw_inputs(spark, raw_dir)
    return feat.churn_features_with_shadows(
        raw.customers, raw.survivor_ids, raw.interactions, raw.transactions, raw.config
    )


def customer_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every version of each customer's record across CRM syncs."""
    raw = raw_inputs(spark, raw_dir)
    return history.customer_history(raw.customers, raw.sync, raw.config)


def customer_identities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The person behind every customer record, found by shared emails and phones."""
    raw = raw_inputs(spark, raw_dir)
    return identities.customer_identities(raw.customers, raw.config)


def test_drive_followups(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return followups.test_drive_followups(raw.transactions, raw.master(), raw.config)


# Reference SQL (DuckDB) of the plans above, over the raw tables as views.

CUSTOMER_SYNC_UPSERT_SQL = f"WITH {sp.UPSERT_CTE} SELECT * FROM upserted"

CUSTOMER_360_AFTER_SYNC_SQL = f"""WITH {sp.UPSERT_CTE}, {sp.master_ctes('upserted', 'last_synced_at')}
SELECT * FROM c360"""

SHADOW_PROFILES_SQL = f"WITH {sp.SHADOWS_CTE} SELECT * FROM shadows"

SHADOW_PROFILE_MERGE_SQL = f"""WITH {sp.master_ctes()}, {sp.SHADOWS_CTE}, {sp.LATEST_SYNC_CTE}
SELECT customer_id, email, phone, created_at, birth_date, state, segment,
       CAST(NULL AS TIMESTAMP) AS first_seen, false AS is_shadow
FROM c360
UNION ALL
SELECT s.customer_id, {sp.email_sql('l.email')}, {sp.phone_sql('l.phone')}, l.created_at, l.birth_date,
       l.state, l.segment, s.first_seen, l.customer_id IS NULL AS is_shadow
FROM shadows s LEFT JOIN latest l ON l.customer_id = s.customer_id"""

CHURN_FEATURES_WITH_SHADOWS_SQL = f"""WITH {sp.master_ctes()}, {sp.SHADOWS_CTE},
spine AS (
  SELECT customer_id, false AS is_shadow FROM c360
  UNION ALL SELECT customer_id, true AS is_shadow FROM shadows
),
kept_i AS (SELECT * FROM raw_interactions WHERE customer_id IN (SELECT customer_id FROM spine)),
kept_t AS (SELECT * FROM raw_transactions WHERE customer_id IN (SELECT customer_id FROM spine)),
{sp.feature_ctes('spine', 'kept_i', 'kept_t')}
SELECT f.*, s.is_shadow FROM features f JOIN spine s ON s.customer_id = f.customer_id"""

TEST_DRIVE_FOLLOWUPS_SQL = f"""WITH {sp.master_ctes()},
drives AS (
  SELECT DISTINCT transaction_id, customer_id, transaction_date
  FROM raw_transactions WHERE transaction_type = 'test_drive' AND transaction_date IS NOT NULL
)
SELECT d.transaction_id, d.customer_id, c.email, d.transaction_date AS test_drive_at,
       d.transaction_date + INTERVAL 2 HOUR AS due_at
FROM drives d LEFT JOIN c360 c ON c.customer_id = d.customer_id"""

CUSTOMER_IDENTITIES_SQL = f"""WITH RECURSIVE contacts AS (
  SELECT customer_id, 'email' AS kind, {sp.email_sql('email')} AS value FROM raw_customers
  UNION ALL SELECT customer_id, 'phone', {sp.phone_sql('phone')} FROM raw_customers
),
shared AS (SELECT kind, value FROM contacts WHERE value <> '' GROUP BY kind, value HAVING count(*) BETWEEN 2 AND 10),
links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
  FROM shared s JOIN contacts a ON a.kind = s.kind AND a.value = s.value
  JOIN contacts b ON b.kind = s.kind AND b.value = s.value
),
reached(a, b) AS (
  SELECT customer_id, customer_id FROM raw_customers
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)
SELECT a AS customer_id, min(b) AS person_id, count(*) AS record_count FROM reached GROUP BY a"""
