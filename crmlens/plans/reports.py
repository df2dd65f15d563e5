"""Plans for the business reports over the refined tables.

Per-customer reports are computed on the raw facts and then restricted to
surviving customers, which equals computing them on the clean facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmlens.operators import reports as rep
from crmlens.operators.joins import keep_keys
from crmlens.plans import sqlparts as sp
from crmlens.plans.inputs import raw_inputs

KEY = "customer_id"


def first_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return keep_keys(rep.first_purchase(raw.transactions, raw.config), raw.survivor_ids)


def service_after_first_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    converted = rep.service_after_first_purchase(raw.transactions, raw.config)
    return keep_keys(converted, raw.survivor_ids)


def service_loyalty_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return rep.service_loyalty_cohorts(raw.transactions, raw.survivor_ids, raw.config)


def campaign_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return rep.campaign_attribution(raw.campaigns, raw.interactions, customer_ids=raw.survivor_ids)


def campaign_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return rep.campaign_revenue(raw.campaigns, raw.interactions, raw.transactions, raw.config, raw.survivor_ids)


def campaign_channel_response(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return rep.campaign_channel_response(raw.campaigns, raw.interactions, raw.config, raw.survivor_ids)


def inactive_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return rep.inactive_customers(raw.master("segment"), raw.interactions, raw.config)


def top_customers_per_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return rep.top_customers_per_state(raw.master("state"), raw.transactions, raw.config)


def interaction_channel_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return rep.interaction_channel_rates(raw.interactions, raw.config, raw.survivor_ids)


def top_response_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rep.top_response_channel(interaction_channel_rates(spark, raw_dir))


def top_spender_in_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = raw_inputs(spark, raw_dir)
    return rep.top_spender_in_state(raw.master("state"), raw.transactions, raw.config)


# Reference SQL (DuckDB) of the plans above, over the raw tables as views.

_CHANNEL_RATES = """SELECT channel, count(*) FILTER (WHERE outcome = 'interested') / count(*) AS response_rate
FROM ci WHERE campaign_id IS NOT NULL AND channel IS NOT NULL GROUP BY channel"""

INTERACTION_CHANNEL_RATES_SQL = f"WITH {sp.CLEAN_CTES} {_CHANNEL_RATES}"

TOP_RESPONSE_CHANNEL_SQL = f"""WITH {sp.CLEAN_CTES}, rates AS ({_CHANNEL_RATES})
SELECT * FROM rates ORDER BY response_rate DESC, channel LIMIT 1"""

TOP_SPENDER_IN_STATE_SQL = f"""WITH {sp.CLEAN_CTES}
SELECT c.customer_id, CAST(coalesce(sum(t.amount), 0) AS DECIMAL(28,2)) AS total_purchase_amount
FROM c360 c JOIN ct t ON t.customer_id = c.customer_id
WHERE c.state = 'SP' AND t.transaction_type = 'purchase'
GROUP BY c.customer_id
ORDER BY total_purchase_amount DESC, c.customer_id LIMIT 1"""

CAMPAIGN_REVENUE_SQL = f"""WITH {sp.CLEAN_CTES},
sales AS (
  SELECT row_number() OVER () AS sale, customer_id, transaction_date, amount
  FROM ct WHERE transaction_type = 'purchase' AND amount > 0
),
responses AS (
  SELECT ci.customer_id, ci.interaction_date, ci.campaign_id
  FROM ci JOIN raw_campaigns c ON c.campaign_id = ci.campaign_id
  WHERE ci.outcome = 'interested' AND ci.interaction_date BETWEEN c.start_date AND c.end_date
),
credited AS (
  SELECT s.sale, any_value(s.amount) AS amount,
         arg_min(r.campaign_id, (-epoch_us(r.interaction_date), r.campaign_id)) AS campaign_id
  FROM sales s LEFT JOIN responses r ON r.customer_id = s.customer_id AND r.interaction_date < s.transaction_date
  GROUP BY s.sale
),
names AS (
  SELECT DISTINCT campaign_id, campaign_name, channel FROM raw_campaigns WHERE campaign_id IS NOT NULL
  UNION ALL SELECT NULL, NULL, NULL
)
SELECT n.campaign_id, n.campaign_name, n.channel, count(k.sale) AS sales,
       CAST(coalesce(sum(k.amount), 0) AS DECIMAL(28,2)) AS revenue
FROM names n LEFT JOIN credited k ON k.campaign_id IS NOT DISTINCT FROM n.campaign_id
GROUP BY ALL"""

SERVICE_LOYALTY_COHORTS_SQL = f"""WITH {sp.CLEAN_CTES},
firsts AS (
  SELECT customer_id, min(transaction_date) AS first FROM ct
  WHERE transaction_type = 'purchase' AND transaction_date IS NOT NULL GROUP BY customer_id
),
years AS (
  SELECT f.*, CAST(n AS INTEGER) AS n FROM firsts f, range(1, 100) r(n)
  WHERE first + to_days(CAST(365 * n AS INTEGER)) <= {sp.AS_OF}
),
seen AS (
  SELECT y.*, EXISTS (
    SELECT 1 FROM ct WHERE ct.customer_id = y.customer_id AND transaction_type = 'service'
      AND transaction_date > first + to_days(365 * (n - 1)) AND transaction_date <= first + to_days(365 * n)) AS returned
  FROM years y
)
SELECT CAST(date_trunc('month', first) AS DATE) AS cohort_month, n AS service_year, count(*) AS customers,
       count(*) FILTER (WHERE returned) AS returned_customers, count(*) FILTER (WHERE returned) / count(*) AS return_rate
FROM seen GROUP BY ALL"""
