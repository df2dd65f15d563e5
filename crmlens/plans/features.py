"""Plans for the churn feature table and its single features.

Single-feature plans aggregate the raw facts per customer and keep the
survivors' rows: a feature only looks at one customer's facts, so this
equals aggregating the clean facts, without joining every fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmlens.operators import features as feat
from crmlens.operators.joins import keep_keys
from crmlens.plans import sqlparts as sp
from crmlens.plans.inputs import RawInputs, raw_inputs

KEY = "customer_id"


def _for_survivors(raw: RawInputs, per_customer: DataFrame) -> DataFrame:
    return keep_keys(per_customer, raw.survivor_ids)


def churn_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One feature row per surviving customer."""
    raw = raw_inputs(spark, raw_dir)
    return feat.churn_features(raw.survivor_ids, raw.interactions, raw.transactions, raw.config)


def recency_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return _for_survivors(raw, feat.recency_days(raw.interactions, raw.config))


def interaction_count_90d(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return _for_survivors(raw, feat.interaction_count_90d(raw.interactions, raw.config))


def campaign_response_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return _for_survivors(raw, feat.campaign_response_rate(raw.interactions, raw.config))


def purchase_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return _for_survivors(raw, feat.purchase_count(raw.transactions, raw.config))


def days_since_last_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return _for_survivors(raw, feat.days_since_last_purchase(raw.transactions, raw.config))


def total_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return _for_survivors(raw, feat.total_revenue(raw.transactions, raw.config))


def has_test_drive(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return feat.has_test_drive(raw.survivor_ids, raw.transactions, raw.config)


def avg_days_between_services(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return _for_survivors(raw, feat.avg_days_between_services(raw.transactions, raw.config))


def service_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return feat.service_gaps(raw.transactions, raw.config, raw.survivor_ids)


# Reference SQL (DuckDB) of the plans above, over the raw tables as views.

_SPINE = "(SELECT customer_id FROM c360)"

CHURN_FEATURES_SQL = f"""WITH {sp.CLEAN_CTES}, {sp.feature_ctes(_SPINE, 'ci', 'ct')}
SELECT * FROM features"""

RECENCY_DAYS_SQL = f"""WITH {sp.CLEAN_CTES}
SELECT customer_id, {sp.days('max(interaction_date)', sp.AS_OF)} AS recency_days
FROM ci GROUP BY customer_id HAVING max(interaction_date) IS NOT NULL"""

INTERACTION_COUNT_90D_SQL = f"""WITH {sp.CLEAN_CTES}
SELECT customer_id, count(*) AS interaction_count_90d
FROM ci WHERE interaction_date >= {sp.ACTIVITY_CUTOFF} GROUP BY customer_id"""

CAMPAIGN_RESPONSE_RATE_SQL = f"""WITH {sp.CLEAN_CTES}
SELECT customer_id,
       CASE WHEN count(*) FILTER (WHERE outcome = 'interested') > 0
            THEN count(*) FILTER (WHERE outcome = 'interested') / count(*) END AS campaign_response_rate
FROM ci WHERE campaign_id IS NOT NULL GROUP BY customer_id"""

PURCHASE_COUNT_SQL = f"""WITH {sp.CLEAN_CTES}
SELECT customer_id, count(*) AS purchase_count
FROM ct WHERE transaction_type = 'purchase' GROUP BY customer_id"""

DAYS_SINCE_LAST_PURCHASE_SQL = f"""WITH {sp.CLEAN_CTES}
SELECT customer_id, {sp.days('max(transaction_date)', sp.AS_OF)} AS days_since_last_purchase
FROM ct WHERE transaction_type = 'purchase' AND transaction_date IS NOT NULL GROUP BY customer_id"""

TOTAL_REVENUE_SQL = f"""WITH {sp.CLEAN_CTES}
SELECT customer_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue
FROM ct WHERE transaction_type = 'purchase' AND amount > 0 GROUP BY customer_id"""

HAS_TEST_DRIVE_SQL = f"""WITH {sp.CLEAN_CTES}
SELECT c.customer_id,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM ct WHERE ct.customer_id = c.customer_id
                              AND ct.transaction_type = 'test_drive') THEN 1 ELSE 0 END AS INTEGER)
         AS has_test_drive
FROM c360 c"""

AVG_DAYS_BETWEEN_SERVICES_SQL = f"""WITH {sp.CLEAN_CTES}, {sp.feature_ctes(_SPINE, 'ci', 'ct')}
SELECT customer_id, avg_gap AS avg_days_between_services FROM sa"""

SERVICE_GAPS_SQL = f"""WITH {sp.CLEAN_CTES}, {sp.feature_ctes(_SPINE, 'ci', 'ct')}
SELECT customer_id, transaction_date, prev AS previous_service_date,
       {sp.days('prev', 'transaction_date')} AS gap_days
FROM sv"""
