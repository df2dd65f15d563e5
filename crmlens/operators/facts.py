"""Cleaning of the fact tables against the customer master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.config import DEFAULT_CONFIG, CrmConfig
from crmlens.operators.joins import HOT_KEY_ROWS, drop_keys, skew_safe_join

KEY = "customer_id"


def keep_known_customers(
    facts: DataFrame, customers: DataFrame, key: str = KEY, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Facts whose key is in `customers`, with no fan-out; NULL keys never match.

    A left-semi join; the rows of very active customers are matched against a
    broadcast of their few master rows instead of being shuffled to one task.
    """
    ids = customers.select(key).distinct()
    return skew_safe_join(facts, ids, key, "left_semi", min_rows=hot_key_rows)


def find_orphans(
    facts: DataFrame, customers: DataFrame, key: str = KEY, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Facts whose key is NULL or absent from `customers` (a left-anti join)."""
    ids = customers.select(key).distinct()
    return skew_safe_join(facts, ids, key, "left_anti", min_rows=hot_key_rows)


def select_transactions(
    transactions: DataFrame, transaction_type: str, positive_only: bool = False
) -> DataFrame:
    """Transactions of one exact type; with positive_only, only amounts > 0 (revenue rows)."""
    cond = F.col("transaction_type") == transaction_type
    if positive_only:
        cond = cond & (F.col("amount") > 0)
    return transactions.where(cond)


def select_interactions(
    interactions: DataFrame, since=None, linked_only: bool = False, outcome: str | None = None
) -> DataFrame:
    """Interactions at or after `since` (a timestamp_ntz column or literal), linked to a
    campaign, and/or with an exact outcome; each condition applies only when given."""
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col("interaction_date") >= since)
    if linked_only:
        cond = cond & F.col("campaign_id").isNotNull()
    if outcome is not None:
        cond = cond & (F.col("outcome") == outcome)
    return interactions.where(cond)


def with_customer_attributes(facts: DataFrame, c360: DataFrame, columns: list[str]) -> DataFrame:
    """Facts of master customers with the given master columns (an inner join)."""
    return facts.join(c360.select(KEY, *columns), KEY, "inner")


def null_negative_durations(interactions: DataFrame, col: str = "duration_seconds") -> DataFrame:
    """Negative durations become NULL; zero and NULL stay; the row is kept."""
    return interactions.withColumn(col, F.when(F.col(col) >= 0, F.col(col)))


def flag_zero_purchases(transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """amount_flag: an exact 'purchase' of amount 0; false otherwise, never NULL."""
    flag = (F.col("transaction_type") == config.purchase_type) & (F.col("amount") == 0)
    return transactions.withColumn("amount_flag", F.coalesce(flag, F.lit(False)))


def _keep_columns(facts: DataFrame, kept: DataFrame) -> DataFrame:
    return kept.select(*facts.columns)


def clean_interactions(
    interactions: DataFrame, survivor_ids: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Interactions of surviving customers with negative durations blanked.

    Rows of unknown, NULL or deduplicated-away customers are dropped, not
    moved to the survivor; repeated rows stay repeated.
    """
    kept = _keep_columns(
        interactions, keep_known_customers(interactions, survivor_ids, hot_key_rows=hot_key_rows)
    )
    return null_negative_durations(kept)


def clean_transactions(
    transactions: DataFrame,
    survivor_ids: DataFrame,
    config: CrmConfig = DEFAULT_CONFIG,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Transactions of surviving customers with zero purchases flagged; amounts untouched."""
    kept = _keep_columns(
        transactions, keep_known_customers(transactions, survivor_ids, hot_key_rows=hot_key_rows)
    )
    return flag_zero_purchases(kept, config)


def raw_orphan_interactions(
    interactions: DataFrame, customers: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Raw interactions whose customer is NULL or missing from the raw customer table."""
    return _keep_columns(interactions, find_orphans(interactions, customers, hot_key_rows=hot_key_rows))


def count_orphans(facts: DataFrame, customers: DataFrame, key: str = KEY) -> DataFrame:
    """One row, `orphans`: facts whose key is NULL or missing from `customers`.

    Facts are counted per key first, so only one row per key reaches the
    anti join, however skewed the facts are.
    """
    per_key = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    missing = drop_keys(per_key, customers, key)
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphans"))


def cleaning_loss(
    facts: DataFrame, customers: DataFrame, survivor_ids: DataFrame, table_name: str
) -> DataFrame:
    """One row counting a fact table's kept rows and its two kinds of dropped rows.

    Facts are first counted per customer_id (a partial aggregate, so a hot
    customer costs one row per map task), and only those per-key counts are
    joined to the customer ids: the join never sees the raw fact rows.
    """
    per_key = facts.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    known = customers.select(KEY).distinct().withColumn("_known", F.lit(True))
    kept = survivor_ids.select(KEY).withColumn("_survivor", F.lit(True))
    classified = per_key.join(known, KEY, "left").join(kept, KEY, "left")
    is_known = F.col(KEY).isNotNull() & F.col("_known").isNotNull()
    is_kept = is_known & F.col("_survivor").isNotNull()
    return classified.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce(F.sum(F.when(is_kept, F.col("_n"))), F.lit(0)).cast("long").alias("kept_rows"),
        F.coalesce(F.sum(F.when(~is_known, F.col("_n"))), F.lit(0)).cast("long").alias("dropped_unknown"),
        F.coalesce(F.sum(F.when(is_known & ~is_kept, F.col("_n"))), F.lit(0))
        .cast("long")
        .alias("dropped_dedup_loser"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "raw_rows",
        "kept_rows",
        "dropped_unknown",
        "dropped_dedup_loser",
        F.try_divide(F.col("dropped_unknown").cast("double"), F.col("raw_rows").cast("double")).alias(
            "unknown_share"
        ),
    )


def cleaning_loss_report(
    interactions: DataFrame, transactions: DataFrame, customers: DataFrame, survivor_ids: DataFrame
) -> DataFrame:
    """Kept and dropped row counts for both fact tables."""
    return cleaning_loss(interactions, customers, survivor_ids, "raw_interactions").unionByName(
        cleaning_loss(transactions, customers, survivor_ids, "raw_transactions")
    )


def kept_rows_compared(facts: DataFrame, before: DataFrame, after: DataFrame, table_name: str) -> DataFrame:
    """One row on how many facts belong to the customers `before` and `after` a change of the master.

    Facts are counted per customer_id first, so the joins see one row per id.
    """
    per_key = facts.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    old, new = (ids.select(KEY).distinct().withColumn(flag, F.lit(True)) for ids, flag in ((before, "_old"), (after, "_new")))
    was, is_now = F.col("_old").isNotNull(), F.col("_new").isNotNull()

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).cast("long")

    return per_key.join(old, KEY, "left").join(new, KEY, "left").agg(
        rows(was).alias("kept_before"),
        rows(is_now).alias("kept_after"),
        rows(is_now & ~was).alias("recovered_rows"),
        rows(was & ~is_now).alias("lost_rows"),
    ).select(F.lit(table_name).alias("table_name"), "*")
