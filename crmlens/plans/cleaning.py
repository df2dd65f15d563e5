"""Plans for the customer master and the clean fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmlens.operators import customers as cust
from crmlens.operators import facts
from crmlens.plans import sqlparts as sp
from crmlens.plans.inputs import raw_inputs


def customer_360(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The deduplicated customer master built from raw_customers."""
    return raw_inputs(spark, raw_dir).c360


def normalize_emails(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cust.normalize_emails(raw_inputs(spark, raw_dir).customers)


def normalize_phones(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cust.normalize_phones(raw_inputs(spark, raw_dir).customers)


def duplicate_email_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cust.duplicate_email_groups(raw_inputs(spark, raw_dir).customers)


def duplicate_email_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw customer, normalised, with is_duplicate_email set when its email
    is shared; losers of deduplication are kept here, unlike in customer_360."""
    raw = raw_inputs(spark, raw_dir)
    flagged = cust.flag_duplicate_emails(cust.normalize_contacts(raw.customers, raw.config))
    return flagged.select(*raw.customers.columns, "is_duplicate_email")


def clean_interactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_inputs(spark, raw_dir).clean_interactions


def clean_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_inputs(spark, raw_dir).clean_transactions


def raw_orphan_interactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return facts.raw_orphan_interactions(raw.interactions, raw.customers)


def cleaning_loss_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return facts.cleaning_loss_report(raw.interactions, raw.transactions, raw.customers, raw.survivor_ids)


# Reference SQL (DuckDB) of the plans above, over the raw tables as views.

CUSTOMER_360_SQL = f"WITH {sp.master_ctes()} SELECT * FROM c360"

NORMALIZE_EMAILS_SQL = f"SELECT customer_id, {sp.email_sql('email')} AS email FROM raw_customers"

NORMALIZE_PHONES_SQL = f"SELECT customer_id, {sp.phone_sql('phone')} AS phone FROM raw_customers"

DUPLICATE_EMAIL_GROUPS_SQL = f"""WITH {sp.master_ctes()}
SELECT email, max(members) AS customer_count,
       max(CASE WHEN rn = 1 THEN customer_id END) AS survivor_customer_id
FROM ranked WHERE members > 1 GROUP BY email"""

DUPLICATE_EMAIL_FLAGS_SQL = f"""WITH {sp.master_ctes()}
SELECT customer_id, email, phone, created_at, birth_date, state, segment, members > 1 AS is_duplicate_email
FROM ranked"""

CLEAN_INTERACTIONS_SQL = f"WITH {sp.CLEAN_CTES} SELECT * FROM ci"

CLEAN_TRANSACTIONS_SQL = f"WITH {sp.CLEAN_CTES} SELECT * FROM ct"

RAW_ORPHAN_INTERACTIONS_SQL = """SELECT * FROM raw_interactions i
WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = i.customer_id)"""


def _loss_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, count(*) AS raw_rows,
  count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM c360)) AS kept_rows,
  count(*) FILTER (WHERE customer_id IS NULL
                      OR customer_id NOT IN (SELECT customer_id FROM raw_customers)) AS dropped_unknown,
  count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM raw_customers)
                     AND customer_id NOT IN (SELECT customer_id FROM c360)) AS dropped_dedup_loser
FROM {table}"""


CLEANING_LOSS_REPORT_SQL = f"""WITH {sp.master_ctes()},
loss AS ({_loss_sql('raw_interactions')} UNION ALL {_loss_sql('raw_transactions')})
SELECT *, CASE WHEN raw_rows > 0 THEN CAST(dropped_unknown AS DOUBLE) / raw_rows END AS unknown_share
FROM loss"""
