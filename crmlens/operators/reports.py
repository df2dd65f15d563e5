"""Business reports: service conversion, campaign response, inactivity, top spenders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlens.config import DEFAULT_CONFIG, CrmConfig
from crmlens.functions import days_between, epoch_micros, ntz_literal
from crmlens.functions.time import floor_days
from crmlens.operators.facts import keep_known_customers, select_transactions
from crmlens.operators.joins import HOT_KEY_ROWS, MAX_BROADCAST_ROWS, drop_keys, keep_keys, lookup_join, skew_safe_join

KEY = "customer_id"


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def first_purchase(transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """Earliest dated 'purchase' per customer, whatever the amount."""
    purchases = transactions.where(
        F.col(KEY).isNotNull()
        & (F.col("transaction_type") == config.purchase_type)
        & F.col("transaction_date").isNotNull()
    )
    return purchases.groupBy(KEY).agg(F.min("transaction_date").alias("first_purchase_date"))


def events_after_anchor(
    anchors: DataFrame,
    events: DataFrame,
    days: int,
    anchor_col: str,
    time_col: str,
    key: str = KEY,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Events of each key with anchor < time <= anchor + `days` days.

    `anchors` holds one row per key. An equi-join on the key with the range
    as a residual condition (never a nested loop), skew-safe on the key.
    """
    t, a = F.col(time_col), F.col(anchor_col)
    pairs = skew_safe_join(events, anchors, key, "inner", min_rows=hot_key_rows)
    return pairs.where((t > a) & (t <= a + F.make_dt_interval(F.lit(days))))


def service_after_first_purchase(
    transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Per customer, the first service strictly after the first purchase and at
    most `service_days` later; customers without one are absent.

    Service rows meet the one-row-per-customer first purchases in a
    skew-safe join, then a partial aggregate keeps one candidate per
    customer and task before the final shuffle.
    """
    anchors = first_purchase(transactions, config)
    services = transactions.where(
        (F.col("transaction_type") == config.service_type) & F.col("transaction_date").isNotNull()
    ).select(KEY, "transaction_date")
    pairs = events_after_anchor(
        anchors, services, config.service_days, "first_purchase_date", "transaction_date", KEY, hot_key_rows
    )
    return pairs.groupBy(KEY, "first_purchase_date").agg(
        F.min("transaction_date").alias("first_service_after_purchase_date")
    )


def service_loyalty_cohorts(
    transactions: DataFrame, customer_ids: DataFrame | None = None, config: CrmConfig = DEFAULT_CONFIG, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """For each month of first purchases and year after, how many customers came back for service.

    Year n ends n times `service_days` after a customer's first purchase and
    counts only if it was over by `as_of`. Services meet the first purchases in a
    skew-safe join, and one row per customer and year goes on.
    """
    anchors = first_purchase(transactions, config)
    anchors = keep_keys(anchors, customer_ids) if customer_ids is not None else anchors
    first = F.col("first_purchase_date")

    def whole_years(micros: Column) -> Column:
        return F.floor(floor_days(micros) / config.service_days).cast("int")

    observed = whole_years(epoch_micros(ntz_literal(config.as_of)) - epoch_micros(first))
    anchors = anchors.select(KEY, "first_purchase_date", F.trunc(first, "month").alias("cohort_month"), observed.alias("years")).where("years > 0")
    by = ["cohort_month", "service_year"]
    customers = anchors.withColumn("service_year", F.explode(F.sequence(F.lit(1), F.col("years")))).groupBy(*by).agg(F.count(F.lit(1)).alias("customers"))

    visits = select_transactions(transactions, config.service_type).where(F.col("transaction_date").isNotNull()).select(KEY, "transaction_date")
    later = skew_safe_join(visits, anchors, KEY, "inner", min_rows=hot_key_rows).where(F.col("transaction_date") > first)
    year = whole_years(epoch_micros("transaction_date") - epoch_micros(first) - 1) + 1
    returned = later.withColumn("service_year", year).where("service_year <= years").select(KEY, *by).distinct()
    returned = returned.groupBy(*by).agg(F.count(F.lit(1)).alias("returned"))
    count = F.coalesce("returned", F.lit(0)).cast("long")
    return customers.join(returned, by, "left").select(*by, "customers", count.alias("returned_customers"), (count / F.col("customers")).alias("return_rate"))


def campaign_periods(campaigns: DataFrame) -> DataFrame:
    """Campaign id, its channel as campaign_channel, and its period bounds."""
    return campaigns.select(
        "campaign_id", F.col("channel").alias("campaign_channel"), "start_date", "end_date"
    ).where(F.col("campaign_id").isNotNull())


def in_period(pairs: DataFrame) -> DataFrame:
    """Pairs whose interaction lies in the campaign period, both ends inclusive.

    NULL dates and periods ending before they start keep nothing.
    """
    t = F.col("interaction_date")
    return pairs.where((t >= F.col("start_date")) & (t <= F.col("end_date")))


def campaign_attribution(
    campaigns: DataFrame,
    interactions: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot_key_rows: int = HOT_KEY_ROWS,
    customer_ids: DataFrame | None = None,
) -> DataFrame:
    """Each campaign with its linked interactions inside its period, both ends
    inclusive; campaigns with no such interaction appear once with NULLs.

    The campaign table is broadcast when its size is within bounds, so
    interactions are matched where they lie. With `customer_ids`, only
    interactions of those customers count, and only those inside a period
    meet the ids. Idle campaigns are found in a second, narrower read, which
    is reduced to one row per campaign and customer before any join.
    """
    periods = campaign_periods(campaigns)
    linked = interactions.where(F.col("campaign_id").isNotNull()).select(
        "campaign_id", KEY, "interaction_id", "interaction_date", "outcome"
    )
    pairs = in_period(lookup_join(linked, periods, "campaign_id", "inner", max_broadcast_rows, hot_key_rows)).select(
        "campaign_id", KEY, "campaign_channel", "interaction_id", "interaction_date", "outcome"
    )
    matched = pairs.select("campaign_id", KEY).distinct()
    if customer_ids is not None:
        pairs = keep_known_customers(pairs, customer_ids, hot_key_rows=hot_key_rows)
        matched = keep_keys(matched, customer_ids)
    idle = drop_keys(periods, matched, "campaign_id").select(
        "campaign_id",
        "campaign_channel",
        F.lit(None).cast("long").alias("interaction_id"),
        F.lit(None).cast("timestamp_ntz").alias("interaction_date"),
        F.lit(None).cast("string").alias("outcome"),
    )
    return pairs.select(*idle.columns).unionByName(idle)


def campaign_interaction_counts(
    campaigns: DataFrame,
    interactions: DataFrame,
    config: CrmConfig = DEFAULT_CONFIG,
    customer_ids: DataFrame | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Per campaign id, in-period linked interactions and positive ones.

    With `customer_ids`, only interactions of those customers count: pairs
    are first counted per (campaign, customer), and only those counts meet
    the customer ids, never the interaction rows.
    """
    periods = campaign_periods(campaigns)
    cols = ["campaign_id", "interaction_date", "outcome"] + ([KEY] if customer_ids is not None else [])
    linked = interactions.where(F.col("campaign_id").isNotNull()).select(*cols)
    pairs = in_period(lookup_join(linked, periods, "campaign_id", "inner", max_broadcast_rows, hot_key_rows))
    measures = [
        F.count(F.lit(1)).alias("linked"),
        _count_if(F.col("outcome") == config.positive_outcome).alias("positive"),
    ]
    if customer_ids is None:
        return pairs.groupBy("campaign_id").agg(*measures)
    per_customer = pairs.groupBy("campaign_id", KEY).agg(*measures)
    kept = keep_keys(per_customer, customer_ids)
    return kept.groupBy("campaign_id").agg(
        F.sum("linked").cast("long").alias("linked"), F.sum("positive").cast("long").alias("positive")
    )


def response_rate_pct(positive, total):
    """100 * positive / total rounded half-up to 2 decimals; NULL when total is 0."""
    pct = F.try_divide(positive.cast("decimal(20,0)") * F.lit(100), total.cast("decimal(20,0)"))
    return F.round(pct, 2).cast("decimal(10,2)")


def channel_response_from_counts(campaigns: DataFrame, counts: DataFrame) -> DataFrame:
    """Roll per-campaign counts up to campaign channels; idle campaigns count as 0."""
    per_campaign = campaigns.select("campaign_id", "channel").join(counts, "campaign_id", "left")
    agg = per_campaign.groupBy("channel").agg(
        F.count_distinct("campaign_id").alias("campaigns_in_channel"),
        F.coalesce(F.sum("linked"), F.lit(0)).cast("long").alias("total_linked_interactions"),
        F.coalesce(F.sum("positive"), F.lit(0)).cast("long").alias("positive_responses"),
    )
    return agg.withColumn(
        "response_rate_pct",
        response_rate_pct(F.col("positive_responses"), F.col("total_linked_interactions")),
    )


def campaign_channel_response(
    campaigns: DataFrame,
    interactions: DataFrame,
    config: CrmConfig = DEFAULT_CONFIG,
    customer_ids: DataFrame | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Response rate per campaign channel over interactions inside their campaign's period.

    Interactions are aggregated per campaign right after the (broadcast)
    period join; only those per-campaign counts meet the campaign table
    again, so idle campaigns still count towards their channel.
    """
    counts = campaign_interaction_counts(
        campaigns, interactions, config, customer_ids, max_broadcast_rows, hot_key_rows
    )
    return channel_response_from_counts(campaigns, counts)


def inactive_customers(
    c360: DataFrame, interactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Customers of the master whose latest dated interaction is strictly before
    the inactivity cutoff, longest idle first.

    The latest interaction is aggregated per customer before the join, so
    the join sees one row per customer.
    """
    latest = (
        interactions.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.max("interaction_date").alias("_latest"))
        .where(F.col("_latest") < ntz_literal(config.inactive_cutoff))
    )
    return (
        latest.join(c360.select(KEY, "segment"), KEY, "inner")
        .select(KEY, "segment", days_between("_latest", ntz_literal(config.as_of)).alias("days_since_last_interaction"))
        .orderBy(F.desc("days_since_last_interaction"), KEY)
    )


def positive_purchase_totals(transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per customer, the sum of purchases with amount > 0."""
    qualifying = transactions.where(
        F.col(KEY).isNotNull() & (F.col("transaction_type") == config.purchase_type) & (F.col("amount") > 0)
    )
    return qualifying.groupBy(KEY).agg(F.sum("amount").cast("decimal(28,2)").alias("total_purchase_amount"))


def rank_within_group(df: DataFrame, group: str, measure: str, top_n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..top_n by `measure` descending within `group`, ties sharing a rank.

    rank() has gaps (1, 1, 3), so a group can keep more than top_n rows. The
    filter on the rank becomes a per-partition group limit before the shuffle
    on `group`, so a dominant group sends only its local leaders to one task.
    """
    ranked = df.withColumn(rank_col, F.rank().over(Window.partitionBy(group).orderBy(F.desc(measure))))
    return ranked.where(F.col(rank_col) <= top_n)


def top_customers_per_state(
    c360: DataFrame, transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Customers ranked 1..top_n by positive purchase total within their state.

    rank() with gaps lets ties share a rank, so a state can list more than
    top_n customers. The rank filter becomes a per-partition group limit
    before the shuffle on state, so a dominant state sends only its local
    leaders, not all its customers, to one task.
    """
    totals = positive_purchase_totals(transactions, config).join(c360.select(KEY, "state"), KEY, "inner")
    ranked = rank_within_group(totals, "state", "total_purchase_amount", config.top_n, "rank_in_state")
    return ranked.select(
        "state", KEY, "total_purchase_amount", F.col("rank_in_state").cast("int")
    )


def interaction_channel_rates(
    interactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG, customer_ids: DataFrame | None = None
) -> DataFrame:
    """Share of campaign-linked interactions that were positive, per interaction channel.

    With `customer_ids`, only those customers' interactions count; they are
    counted per (channel, customer) before meeting the ids.
    """
    kept = interactions.where(F.col("campaign_id").isNotNull() & F.col("channel").isNotNull())
    measures = [
        F.count(F.lit(1)).alias("_n"),
        _count_if(F.col("outcome") == config.positive_outcome).alias("_pos"),
    ]
    if customer_ids is None:
        counts = kept.groupBy("channel").agg(*measures)
    else:
        per_customer = kept.groupBy("channel", KEY).agg(*measures)
        counts = (
            keep_keys(per_customer, customer_ids)
            .groupBy("channel")
            .agg(F.sum("_n").alias("_n"), F.sum("_pos").alias("_pos"))
        )
    return counts.select("channel", (F.col("_pos").cast("double") / F.col("_n").cast("double")).alias("response_rate"))


def top_response_channel(rates: DataFrame) -> DataFrame:
    """The channel with the highest rate; ties go to the lowest channel name."""
    return rates.orderBy(F.desc("response_rate"), F.asc("channel")).limit(1)


def top_spender_in_state(
    c360: DataFrame, transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The customer of the audit state with the largest purchase sum.

    Every 'purchase' row counts, zero and negative amounts included (NULL
    amounts are skipped; all-NULL gives 0.00). Ties go to the lowest id.
    """
    purchases = transactions.where(
        F.col(KEY).isNotNull() & (F.col("transaction_type") == config.purchase_type)
    )
    sums = purchases.groupBy(KEY).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_purchase_amount")
    )
    in_state = c360.where(F.col("state") == config.audit_state).select(KEY)
    return (
        keep_keys(sums, in_state)
        .orderBy(F.desc("total_purchase_amount"), F.asc(KEY))
        .limit(1)
    )


def campaign_revenue(
    campaigns: DataFrame,
    interactions: DataFrame,
    transactions: DataFrame,
    config: CrmConfig = DEFAULT_CONFIG,
    customer_ids: DataFrame | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Positive purchases credited to the campaign their customer last responded to.

    A response is a positive interaction within its campaign's period. A sale
    goes to the latest response strictly before it, the lowest campaign_id
    among several of one instant; sales without one, or without a date, are
    in the row with NULL campaign_id. With `customer_ids`, only those customers
    count.

    Responses and sales are aggregated per customer and instant. Windows cover
    a customer's day; the last response of earlier days comes from an
    aggregate with one row per customer and day, for which the facts are read
    a second time.
    """
    linked = interactions.where(F.col("campaign_id").isNotNull() & (F.col("outcome") == config.positive_outcome))
    linked = linked.where(F.col(KEY).isNotNull()).select(KEY, "campaign_id", "interaction_date")
    responses = (
        in_period(lookup_join(linked, campaign_periods(campaigns), "campaign_id", "inner", max_broadcast_rows, hot_key_rows))
        .groupBy(KEY, F.col("interaction_date").alias("_at"))
        .agg(F.min("campaign_id").alias("_campaign"))
    )
    sales = (
        transactions.where((F.col("transaction_type") == config.purchase_type) & (F.col("amount") > 0) & F.col(KEY).isNotNull())
        .groupBy(KEY, F.col("transaction_date").alias("_at"))
        .agg(F.count(F.lit(1)).alias("_sales"), F.sum("amount").alias("_revenue"))
    )
    no_date = F.lit("0001-01-01").cast("date")
    events = responses.unionByName(sales, allowMissingColumns=True).withColumn("_day", F.coalesce(F.col("_at").cast("date"), no_date))

    last_of_day = F.max(F.when(F.col("_campaign").isNotNull(), F.struct("_at", "_campaign")))
    days = events.groupBy(KEY, "_day").agg(last_of_day.alias("_last"))
    earlier_days = Window.partitionBy(KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(KEY, "_day", F.last("_last._campaign", ignorenulls=True).over(earlier_days).alias("_carried"))
    if customer_ids is not None:
        days = keep_keys(days, customer_ids)

    # At one instant the sale comes first, so that it never sees a response of that instant.
    so_far = Window.partitionBy(KEY, "_day").orderBy("_at", F.col("_campaign").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    credited = (
        events.withColumn("_today", F.last("_campaign", ignorenulls=True).over(so_far))
        .where(F.col("_sales").isNotNull())
        .join(days, [KEY, "_day"])
        .groupBy(F.coalesce("_today", "_carried").alias("_credited"))
        .agg(F.sum("_sales").alias("_sales"), F.sum("_revenue").alias("_revenue"))
    )
    named = campaigns.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(F.min(F.struct("campaign_name", "channel")).alias("_c"))
    named = named.select("campaign_id", "_c.campaign_name", "_c.channel")
    uncredited = campaigns.agg(*[F.max(F.when(F.lit(False), F.col(c))).alias(c) for c in named.columns])
    return (
        named.unionByName(uncredited)
        .join(credited, F.col("campaign_id").eqNullSafe(F.col("_credited")), "left")
        .select(
            *named.columns,
            F.coalesce("_sales", F.lit(0)).cast("long").alias("sales"),
            F.coalesce("_revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        )
    )
