"""Per-customer churn features.

Every feature is an aggregate over one customer's facts, so the facts are
aggregated per customer first (partial aggregation runs before the shuffle,
which keeps a very active customer cheap) and only the per-customer rows
are joined to the customer spine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlens.config import DEFAULT_CONFIG, CrmConfig
from crmlens.functions import MICROS_PER_DAY, days_between, epoch_micros, floor_days, ntz_literal
from crmlens.operators.joins import keep_keys

KEY = "customer_id"

FEATURE_COLUMNS = (
    "customer_id",
    "recency_days",
    "interaction_count_90d",
    "purchase_count",
    "days_since_last_purchase",
    "total_revenue",
    "campaign_response_rate",
    "has_test_drive",
    "avg_days_between_services",
)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def interaction_aggregates(interactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per customer_id (NULL excluded) with every interaction-based measure.

    last_interaction_date, interactions_90d (dates at or after the activity
    cutoff, no upper bound), linked (non-NULL campaign_id) and
    linked_positive (linked and outcome exactly the positive outcome).
    """
    t = F.col("interaction_date")
    linked = F.col("campaign_id").isNotNull()
    return (
        interactions.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.max(t).alias("last_interaction_date"),
            _count_if(t >= ntz_literal(config.activity_cutoff)).alias("interactions_90d"),
            _count_if(linked).alias("linked"),
            _count_if(linked & (F.col("outcome") == config.positive_outcome)).alias("linked_positive"),
        )
    )


def purchase_aggregates(transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per customer_id with purchases or test drives: purchase_count,
    last_purchase_date, revenue (positive purchases only, NULL when there are
    none) and test_drives."""
    ttype = F.col("transaction_type")
    is_purchase = ttype == config.purchase_type
    return (
        transactions.where(F.col(KEY).isNotNull() & ttype.isin(config.purchase_type, config.test_drive_type))
        .groupBy(KEY)
        .agg(
            _count_if(is_purchase).alias("purchase_count"),
            F.max(F.when(is_purchase, F.col("transaction_date"))).alias("last_purchase_date"),
            F.sum(F.when(is_purchase & (F.col("amount") > 0), F.col("amount"))).alias("revenue"),
            _count_if(ttype == config.test_drive_type).alias("test_drives"),
        )
    )


def service_days(transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per customer_id and day with dated service visits: their number and the day's first and last time of day."""
    t = F.col("transaction_date")
    micros = epoch_micros(t)
    day = floor_days(micros)
    return (
        _typed(transactions, config.service_type)
        .where(t.isNotNull())
        .select(KEY, day.alias("_day"), (micros - day * F.lit(MICROS_PER_DAY)).alias("_tod"))
        .groupBy(KEY, "_day")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_tod").alias("_first_tod"), F.max("_tod").alias("_last_tod"))
    )


def service_totals(days: DataFrame) -> DataFrame:
    """One row per customer_id of service_days: the number of visits, services,
    and service_day_sum, the sum over consecutive visits of their whole-day gaps.

    For visits sorted by time, the whole-day gap between consecutive visits
    is (day_j - day_i) minus 1 when the later visit falls at an earlier time
    of day than the one before it. Within one day visits are in time order,
    so every such drop happens between days: comparing a day's first
    service time with the previous service day's last one counts them all.
    The window over a customer is thus bounded by the number of calendar days.
    """
    previous = F.lag("_last_tod").over(Window.partitionBy(KEY).orderBy("_day"))
    return (
        days.withColumn("_drop", F.col("_first_tod") < previous)
        .groupBy(KEY)
        .agg(
            F.sum("_n").cast("long").alias("services"),
            (F.max("_day") - F.min("_day") - _count_if(F.col("_drop"))).alias("service_day_sum"),
        )
    )


def service_aggregates(transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """services and service_day_sum of every customer_id with dated service visits."""
    return service_totals(service_days(transactions, config))


def _avg_service_gap(services: Column, day_sum: Column) -> Column:
    return F.when(services >= 2, day_sum.cast("double") / (services - 1).cast("double"))


def _response_rate(linked: Column, positive: Column, zero_without_positive: bool = False) -> Column:
    rate = positive.cast("double") / linked.cast("double")
    if zero_without_positive:
        return F.when(linked > 0, rate)
    return F.when(positive > 0, rate)


def features_from_aggregates(
    spine: DataFrame, transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Derive the features of each row of `spine`, which holds a customer_id with
    its interaction aggregates (NULL where there are none) and `extra` columns.

    All aggregates hold one row per customer, so the joins neither fan out
    nor skew. Transactions are read once for purchases and test drives and
    once for service visits, as only the latter need the grain of a day. Missing counts default to 0 and revenue to 0.00; recency,
    rate and interval stay NULL when there is nothing to measure.
    """
    joined = (
        spine.join(purchase_aggregates(transactions, config), KEY, "left")
        .join(service_aggregates(transactions, config), KEY, "left")
    )
    return feature_columns(joined, config, extra)


def feature_columns(joined: DataFrame, config: CrmConfig = DEFAULT_CONFIG, extra: tuple[str, ...] = ()) -> DataFrame:
    """The features of rows that hold a customer_id with all its aggregates, NULL where there are none."""
    as_of = ntz_literal(config.as_of)
    return joined.select(
        KEY,
        days_between("last_interaction_date", as_of).alias("recency_days"),
        F.coalesce(F.col("interactions_90d"), F.lit(0)).cast("long").alias("interaction_count_90d"),
        F.coalesce(F.col("purchase_count"), F.lit(0)).cast("long").alias("purchase_count"),
        days_between("last_purchase_date", as_of).alias("days_since_last_purchase"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
        _response_rate(F.col("linked"), F.col("linked_positive"), config.zero_rate_without_positive).alias(
            "campaign_response_rate"
        ),
        F.when(F.col("test_drives") > 0, 1).otherwise(0).cast("int").alias("has_test_drive"),
        _avg_service_gap(F.col("services"), F.col("service_day_sum")).alias("avg_days_between_services"),
        *extra,
    )


def churn_features(
    customer_ids: DataFrame,
    interactions: DataFrame,
    transactions: DataFrame,
    config: CrmConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """One feature row per customer of the spine `customer_ids`.

    The facts may be the clean tables or the raw ones: features only look at
    facts of spine customers, so aggregating raw facts and keeping the spine's
    rows gives the same table without first joining every fact row.
    """
    spine = customer_ids.select(KEY).join(interaction_aggregates(interactions, config), KEY, "left")
    return features_from_aggregates(spine, transactions, config)


def churn_features_with_shadows(
    customers: DataFrame,
    customer_ids: DataFrame,
    interactions: DataFrame,
    transactions: DataFrame,
    config: CrmConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Features of the customers in `customer_ids` and, marked is_shadow, of every
    id that has interactions but no row in `customers`.

    The interaction aggregates name the shadows themselves, so interactions
    are read once.
    """
    kept = customer_ids.select(KEY, F.lit(True).alias("_kept"))
    known = customers.select(KEY).distinct().join(kept, KEY, "left").select(KEY, F.coalesce("_kept", F.lit(False)).alias("_kept"))
    both = known.join(interaction_aggregates(interactions, config), KEY, "full")
    spine = both.where(F.coalesce("_kept", F.lit(True))).withColumn("is_shadow", F.col("_kept").isNull())
    return features_from_aggregates(spine, transactions, config, ("is_shadow",))


# Single-feature views: one row per customer that has something to measure.


def recency_days(interactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    agg = interactions.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.max("interaction_date").alias("_last")
    )
    return agg.where(F.col("_last").isNotNull()).select(
        KEY, days_between("_last", ntz_literal(config.as_of)).alias("recency_days")
    )


def interaction_count_90d(interactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    recent = interactions.where(
        F.col(KEY).isNotNull() & (F.col("interaction_date") >= ntz_literal(config.activity_cutoff))
    )
    return recent.groupBy(KEY).agg(F.count(F.lit(1)).alias("interaction_count_90d"))


def campaign_response_rate(interactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    linked = interactions.where(F.col(KEY).isNotNull() & F.col("campaign_id").isNotNull())
    agg = linked.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_linked"),
        _count_if(F.col("outcome") == config.positive_outcome).alias("_pos"),
    )
    rate = _response_rate(F.col("_linked"), F.col("_pos"), config.zero_rate_without_positive)
    return agg.select(KEY, rate.alias("campaign_response_rate"))


def _typed(transactions: DataFrame, ttype: str) -> DataFrame:
    return transactions.where(F.col(KEY).isNotNull() & (F.col("transaction_type") == ttype))


def purchase_count(transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    return (
        _typed(transactions, config.purchase_type)
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )


def days_since_last_purchase(transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    dated = _typed(transactions, config.purchase_type).where(F.col("transaction_date").isNotNull())
    return dated.groupBy(KEY).agg(
        days_between(F.max("transaction_date"), ntz_literal(config.as_of)).alias("days_since_last_purchase")
    )


def total_revenue(transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    positive = _typed(transactions, config.purchase_type).where(F.col("amount") > 0)
    return positive.groupBy(KEY).agg(F.sum("amount").cast("decimal(28,2)").alias("total_revenue"))


def has_test_drive(
    customer_ids: DataFrame, transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG
) -> DataFrame:
    drivers = _typed(transactions, config.test_drive_type).groupBy(KEY).agg(F.lit(1).alias("_td"))
    return (
        customer_ids.select(KEY)
        .join(drivers, KEY, "left")
        .select(KEY, F.coalesce(F.col("_td"), F.lit(0)).cast("int").alias("has_test_drive"))
    )


def avg_days_between_services(transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    agg = service_aggregates(transactions, config)
    return agg.where(F.col("services") >= 2).select(
        KEY, _avg_service_gap(F.col("services"), F.col("service_day_sum")).alias("avg_days_between_services")
    )


SERVICE_GAP_BUCKET_MICROS = 3_600_000_000  # one hour


def service_gaps(
    transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG, customer_ids: DataFrame | None = None
) -> DataFrame:
    """Every dated service visit with the previous visit of the same customer.

    With `customer_ids`, only visits of those customers; the ids meet the
    per-hour aggregate, never the visits themselves.

    Windows are partitioned by (customer, hour), so a customer's history is
    never sorted in one task: within an hour the previous visit comes from a
    lag, and the first visit of an hour takes the last visit of the
    customer's previous busy hour from a per-hour aggregate (one row per
    customer-hour, so that window is bounded by the hours in the data's
    time span). Visits at one instant are consecutive; all but the first of
    them get that instant as previous.
    """
    t = F.col("transaction_date")
    bucket = F.floor(epoch_micros(t) / F.lit(SERVICE_GAP_BUCKET_MICROS)).cast("long")
    services = (
        _typed(transactions, config.service_type)
        .where(t.isNotNull())
        .select(KEY, "transaction_date")
        .withColumn("_bucket", bucket)
    )
    per_bucket = services.groupBy(KEY, "_bucket").agg(F.max("transaction_date").alias("_bucket_last"))
    prev_bucket = per_bucket.select(
        KEY,
        "_bucket",
        F.lag("_bucket_last").over(Window.partitionBy(KEY).orderBy("_bucket")).alias("_prev_bucket_last"),
    )
    if customer_ids is not None:
        prev_bucket = keep_keys(prev_bucket, customer_ids)
    in_bucket = Window.partitionBy(KEY, "_bucket").orderBy("transaction_date")
    rows = services.withColumn("_prev_in_bucket", F.lag("transaction_date").over(in_bucket))
    previous = F.coalesce(F.col("_prev_in_bucket"), F.col("_prev_bucket_last"))
    return rows.join(prev_bucket, [KEY, "_bucket"], "inner").select(
        KEY,
        "transaction_date",
        previous.alias("previous_service_date"),
        days_between(previous, t).alias("gap_days"),
    )
