"""Data-quality audit of the refined tables.

Checks return rows of (check_name, observed, expected, passed) and never
raise, so every check runs even when another fails. Each one is a single
aggregate; only its one-row result reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.config import DEFAULT_CONFIG, CrmConfig
from crmlens.functions import ntz_literal
from crmlens.operators.facts import count_orphans
from crmlens.operators.joins import keep_keys
from crmlens.operators.reports import (
    interaction_channel_rates,
    service_after_first_purchase,
    top_response_channel,
)

KEY = "customer_id"


def _check(name: str, observed: Column, expected: Column) -> list[Column]:
    return [
        F.lit(name).alias("check_name"),
        observed.cast("long").alias("observed"),
        expected.cast("long").alias("expected"),
        (observed == expected).alias("passed"),
    ]


def check_unique(df: DataFrame, column: str, check_name: str | None = None) -> DataFrame:
    """Distinct non-NULL values of `column` against rows; any NULL or repeat fails it."""
    agg = df.agg(F.count_distinct(column).alias("_d"), F.count(F.lit(1)).alias("_n"))
    return agg.select(*_check(check_name or f"{column}_unique", F.col("_d"), F.col("_n")))


def check_email_unique(c360: DataFrame) -> DataFrame:
    """Distinct non-NULL emails against master rows; a NULL email makes it fail."""
    return check_unique(c360, "email", "email_unique")


def check_no_orphans(c360: DataFrame, interactions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Clean facts whose customer is NULL or missing from the master; expected 0."""
    rows = []
    for name, facts in (("no_orphan_interactions", interactions), ("no_orphan_transactions", transactions)):
        rows.append(count_orphans(facts, c360).select(*_check(name, F.col("orphans"), F.lit(0))))
    return rows[0].unionByName(rows[1])


def check_non_negative_duration(interactions: DataFrame) -> DataFrame:
    """Clean interactions with a negative duration; NULL and zero pass."""
    agg = interactions.agg(F.count(F.when(F.col("duration_seconds") < 0, F.lit(1))).alias("_neg"))
    return agg.select(*_check("no_negative_durations", F.col("_neg"), F.lit(0)))


def check_feature_grain(features: DataFrame, c360: DataFrame) -> DataFrame:
    """Feature rows against master rows; only counts are compared.

    Both tables feed one aggregate through a union of row markers.
    """
    marks = features.select(F.lit(1).alias("_f"), F.lit(0).alias("_c")).unionByName(
        c360.select(F.lit(0).alias("_f"), F.lit(1).alias("_c"))
    )
    totals = marks.agg(
        F.coalesce(F.sum("_f"), F.lit(0)).alias("_f"), F.coalesce(F.sum("_c"), F.lit(0)).alias("_c")
    )
    return totals.select(*_check("feature_grain", F.col("_f"), F.col("_c")))


def reconcile_revenue(
    features: DataFrame, transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summed feature revenue against the positive purchase total of the facts."""
    money = "decimal(38,2)"
    positive = (F.col("transaction_type") == config.purchase_type) & (F.col("amount") > 0)
    amounts = features.select(
        F.col("total_revenue").cast(money).alias("_obs"), F.lit(None).cast(money).alias("_exp")
    ).unionByName(
        transactions.where(positive).select(
            F.lit(None).cast(money).alias("_obs"), F.col("amount").cast(money).alias("_exp")
        )
    )
    totals = amounts.agg(
        F.coalesce(F.sum("_obs"), F.lit(0)).cast(money).alias("observed"),
        F.coalesce(F.sum("_exp"), F.lit(0)).cast(money).alias("expected"),
    )
    return totals.select(
        F.lit("revenue_reconciles").alias("check_name"),
        "observed",
        "expected",
        F.abs(F.col("observed") - F.col("expected")).cast(money).alias("gap"),
        (F.round("observed", 2) == F.round("expected", 2)).alias("passed"),
    )


def converted_customer_count(
    transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG, customer_ids: DataFrame | None = None
) -> DataFrame:
    """Customers with a service within the conversion window after their first purchase.

    With `customer_ids`, only those customers count (applied to the
    per-customer result, which equals filtering the facts first).
    """
    converted = service_after_first_purchase(transactions, config)
    if customer_ids is not None:
        converted = keep_keys(converted, customer_ids)
    return converted.agg(F.count_distinct(KEY).alias("converted_customers"))


def inactive_customer_count(
    interactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG, customer_ids: DataFrame | None = None
) -> DataFrame:
    """Customers whose latest dated interaction is before the inactivity cutoff."""
    latest = (
        interactions.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.max("interaction_date").alias("_latest"))
    )
    if customer_ids is not None:
        latest = keep_keys(latest, customer_ids)
    return latest.agg(
        F.count(F.when(F.col("_latest") < ntz_literal(config.inactive_cutoff), F.lit(1))).alias(
            "inactive_customers"
        )
    )


class AuditFailed(AssertionError):
    """Raised by assert_audit when one or more checks did not pass."""


def assert_audit(report: DataFrame) -> list:
    """Collect an audit report (a handful of rows) and raise if any check failed."""
    rows = report.collect()
    failed = [r.check_name for r in rows if r.passed is False]
    if failed:
        raise AuditFailed(f"audit checks failed: {', '.join(failed)}")
    return rows


def _row(name: str, observed: Column, expected: Column | None = None) -> Column:
    """A report row as a struct of text; without `expected` it is evidence, which neither passes nor fails."""
    fixed = F.lit(None) if expected is None else expected
    return F.struct(
        F.lit(name).alias("check_name"),
        observed.cast("string").alias("observed"),
        fixed.cast("string").alias("expected"),
        (F.lit(None).cast("boolean") if expected is None else observed == expected).alias("passed"),
    )


def _per_customer(facts: DataFrame, c360: DataFrame, config: CrmConfig, *measures: Column) -> DataFrame:
    """Rows (_n) and measures of each customer_id, with _in_state: whether the master
    places the customer in the audit state, NULL when it doesn't know the id."""
    in_state = F.coalesce(F.col("state") == config.audit_state, F.lit(False))
    master = c360.groupBy(KEY).agg(F.max(in_state).alias("_in_state"))
    return facts.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"), *measures).join(master, KEY, "left")


def _total(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def interaction_audit(c360: DataFrame, interactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """The report rows on orphan interactions, negative durations and inactive customers, from one read."""
    totals = _per_customer(
        interactions,
        c360,
        config,
        F.count(F.when(F.col("duration_seconds") < 0, F.lit(1))).alias("_negative"),
        F.max("interaction_date").alias("_latest"),
    ).agg(
        _total(F.when(F.col("_in_state").isNull(), F.col("_n"))).alias("orphans"),
        _total("_negative").alias("negative"),
        F.count(F.when(F.col(KEY).isNotNull() & (F.col("_latest") < ntz_literal(config.inactive_cutoff)), 1)).alias("inactive"),
    )
    return totals.select(
        F.inline(
            F.array(
                _row("no_orphan_interactions", F.col("orphans"), F.lit(0)),
                _row("no_negative_durations", F.col("negative"), F.lit(0)),
                _row("inactive_customers", F.col("inactive")),
            )
        )
    )


def transaction_audit(
    c360: DataFrame, transactions: DataFrame, features: DataFrame, config: CrmConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The report rows on orphan transactions, revenue and the top spender, from one read.

    The features' revenue joins the per-customer totals as rows of its own,
    so that both sides of the revenue check end in the same aggregate.
    """
    money = "decimal(38,2)"
    bought = F.when(F.col("transaction_type") == config.purchase_type, F.coalesce("amount", F.lit(0)))
    totals = (
        _per_customer(
            transactions,
            c360,
            config,
            F.sum(bought).cast(money).alias("_spent"),
            F.sum(F.when(bought > 0, bought)).cast(money).alias("_revenue"),
        )
        .unionByName(features.select(F.col("total_revenue").cast(money).alias("_reported")), allowMissingColumns=True)
        .agg(
            _total(F.when(F.col("_in_state").isNull(), F.col("_n"))).alias("orphans"),
            _total("_reported").cast(money).alias("reported"),
            _total("_revenue").cast(money).alias("revenue"),
            F.min(
                F.when(F.col("_in_state") & F.col("_spent").isNotNull(), F.struct((-F.col("_spent")).alias("less"), KEY))
            ).alias("top"),
        )
    )
    return totals.select(
        F.inline(
            F.array(
                _row("no_orphan_transactions", F.col("orphans"), F.lit(0)),
                _row("revenue_reconciles", F.col("reported"), F.col("revenue")),
                _row("top_sp_spender", F.col(f"top.{KEY}")),
            )
        )
    )


def audit_report(
    c360: DataFrame,
    interactions: DataFrame,
    transactions: DataFrame,
    features: DataFrame,
    config: CrmConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The six integrity checks and four pieces of business evidence, as text rows.

    Integers print as plain digits and money with two decimals; evidence rows
    have NULL expected and passed, and NULL observed when there is no evidence.
    One aggregate per customer and fact table feeds most rows. The top channel
    takes a second read of the interactions, as it groups them otherwise, and
    conversion two more of the transactions, for purchases and for the services
    that follow them.
    """
    master = [
        check.select("check_name", F.col("observed").cast("string"), F.col("expected").cast("string"), "passed")
        for check in (check_email_unique(c360), check_feature_grain(features, c360))
    ]
    # An aggregate over the one channel there may be, so that a missing one gives NULL.
    channel = top_response_channel(interaction_channel_rates(interactions, config)).agg(F.max("channel").alias("channel"))
    converted = converted_customer_count(transactions, config)
    return (
        master[0]
        .unionByName(master[1])
        .unionByName(interaction_audit(c360, interactions, config))
        .unionByName(transaction_audit(c360, transactions, features, config))
        .unionByName(converted.select(F.inline(F.array(_row("converted_customers", F.col("converted_customers"))))))
        .unionByName(channel.select(F.inline(F.array(_row("top_response_channel", F.col("channel"))))))
    )
