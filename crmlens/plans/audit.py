"""Plans for the single audit checks over the written refined tables, and for audit evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmlens.operators import audit
from crmlens.plans import sqlparts as sp
from crmlens.plans.batch import read_refined, refresh_refined_layer
from crmlens.plans.inputs import raw_inputs
from crmlens.session import job_dir

KEY = "customer_id"


def _refined(spark: SparkSession, raw_dir: str, refined_dir: str | None) -> dict[str, DataFrame]:
    """The refined tables as written in refined_dir, or by a refresh of their own when none is given."""
    if refined_dir is None:
        refined_dir = job_dir(spark, "audit", fresh=True)
        refresh_refined_layer(spark, raw_dir, refined_dir)
    return read_refined(spark, refined_dir)


def check_email_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audit.check_email_unique(raw_inputs(spark, raw_dir).master())


def check_no_orphans(spark: SparkSession, raw_dir: str, refined_dir: str | None = None) -> DataFrame:
    t = _refined(spark, raw_dir, refined_dir)
    return audit.check_no_orphans(t["customer_360"], t["clean_interactions"], t["clean_transactions"])


def check_non_negative_duration(spark: SparkSession, raw_dir: str, refined_dir: str | None = None) -> DataFrame:
    return audit.check_non_negative_duration(_refined(spark, raw_dir, refined_dir)["clean_interactions"])


def check_feature_grain(spark: SparkSession, raw_dir: str, refined_dir: str | None = None) -> DataFrame:
    t = _refined(spark, raw_dir, refined_dir)
    return audit.check_feature_grain(t["churn_features"], t["customer_360"])


def reconcile_revenue(spark: SparkSession, raw_dir: str, refined_dir: str | None = None) -> DataFrame:
    t = _refined(spark, raw_dir, refined_dir)
    return audit.reconcile_revenue(t["churn_features"], t["clean_transactions"])


def converted_customer_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return audit.converted_customer_count(raw.transactions, raw.config, raw.survivor_ids)


def inactive_customer_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return audit.inactive_customer_count(raw.interactions, raw.config, raw.survivor_ids)


# Reference SQL (DuckDB) of the plans above, over the raw tables as views.

_SPINE = "(SELECT customer_id FROM c360)"

CHECK_EMAIL_UNIQUE_SQL = f"""WITH {sp.master_ctes()}
SELECT 'email_unique' AS check_name, count(DISTINCT email) AS observed, count(*) AS expected,
       count(DISTINCT email) = count(*) AS passed
FROM c360"""


def _orphans(name: str, table: str) -> str:
    return f"""SELECT '{name}' AS check_name,
  count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM c360)) AS observed,
  CAST(0 AS BIGINT) AS expected,
  count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM c360)) = 0 AS passed
FROM {table}"""


CHECK_NO_ORPHANS_SQL = f"""WITH {sp.CLEAN_CTES}
{_orphans('no_orphan_interactions', 'ci')} UNION ALL {_orphans('no_orphan_transactions', 'ct')}"""

CHECK_NON_NEGATIVE_DURATION_SQL = f"""WITH {sp.CLEAN_CTES}
SELECT 'no_negative_durations' AS check_name, count(*) FILTER (WHERE duration_seconds < 0) AS observed,
       CAST(0 AS BIGINT) AS expected, count(*) FILTER (WHERE duration_seconds < 0) = 0 AS passed
FROM ci"""

CHECK_FEATURE_GRAIN_SQL = f"""WITH {sp.CLEAN_CTES}, {sp.feature_ctes(_SPINE, 'ci', 'ct')}
SELECT 'feature_grain' AS check_name, (SELECT count(*) FROM features) AS observed,
       (SELECT count(*) FROM c360) AS expected,
       (SELECT count(*) FROM features) = (SELECT count(*) FROM c360) AS passed"""

RECONCILE_REVENUE_SQL = f"""WITH {sp.CLEAN_CTES}, {sp.feature_ctes(_SPINE, 'ci', 'ct')},
sums AS (
  SELECT CAST(coalesce((SELECT sum(total_revenue) FROM features), 0) AS DECIMAL(38,2)) AS observed,
         CAST(coalesce((SELECT sum(amount) FROM ct WHERE transaction_type = 'purchase' AND amount > 0), 0)
              AS DECIMAL(38,2)) AS expected
)
SELECT 'revenue_reconciles' AS check_name, observed, expected,
       CAST(abs(observed - expected) AS DECIMAL(38,2)) AS gap, round(observed, 2) = round(expected, 2) AS passed
FROM sums"""

INACTIVE_CUSTOMER_COUNT_SQL = f"""WITH {sp.CLEAN_CTES},
latest AS (SELECT customer_id, max(interaction_date) AS m FROM ci WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT count(*) FILTER (WHERE m < {sp.INACTIVE_CUTOFF}) AS inactive_customers FROM latest"""
