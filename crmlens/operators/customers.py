"""The customer master: contact normalisation and one survivor per email."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.config import DEFAULT_CONFIG, CrmConfig
from crmlens.functions import normalize_email_col, normalize_phone_col
from crmlens.operators.joins import HOT_KEY_ROWS, skew_safe_join

KEY = "customer_id"


def normalize_emails(customers: DataFrame) -> DataFrame:
    """customer_id and the normalised email of every raw customer."""
    return customers.select(KEY, normalize_email_col("email").alias("email"))


def normalize_phones(customers: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """customer_id and the phone reduced to its digits, kept only at the configured length."""
    return customers.select(KEY, normalize_phone_col("phone", config.phone_digits).alias("phone"))


def normalize_contacts(customers: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """The customer rows with email and phone (where present) normalised in place."""
    updates = {"email": normalize_email_col("email")}
    if "phone" in customers.columns:
        updates["phone"] = normalize_phone_col("phone", config.phone_digits)
    return customers.withColumns(updates)


def survivor_order(created_at: str = "created_at", key: str = KEY) -> list[Column]:
    """Sort key of the dedup survivor: earliest created_at, NULL last, then lowest id."""
    return [F.col(created_at).isNull(), F.col(created_at), F.col(key)]


def keep_first_per_group(df: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """One row per value of `group` (NULL is one value): the first row in `order`.

    Returns `group`, `_members` (the group size) and `_survivor`, a struct
    holding the chosen row. min() over a struct led by the sort key picks
    it in a partial aggregate, so a hot group (the NULL group, a shared
    placeholder) reaches the reducer as one row per map task instead of
    landing whole in one task as a window would.
    """
    payload = [c for c in df.columns if c != group]
    ordered = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in payload])
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("_members"), F.min(ordered).alias("_survivor"))


def dedup_keep_earliest(
    df: DataFrame, group: str = "email", order_by: str = "created_at", tiebreak: str = KEY
) -> DataFrame:
    """Whole rows, one per `group` value: earliest `order_by`, NULL last, ties to the lowest `tiebreak`."""
    picked = keep_first_per_group(df, group, survivor_order(order_by, tiebreak))
    return picked.select(
        *[F.col(group) if c == group else F.col(f"_survivor.{c}").alias(c) for c in df.columns]
    )


def _pick_survivors(customers: DataFrame) -> DataFrame:
    """Email groups with member count and survivor row (see keep_first_per_group)."""
    return keep_first_per_group(customers, "email", survivor_order())


def customer_360(customers: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """The deduplicated customer master.

    Emails and phones are normalised; customers sharing a normalised email
    (all NULL emails forming one group) collapse to the member with the
    earliest created_at, NULL last, ties to the lowest customer_id. The
    survivor keeps its own values; is_duplicate_email marks groups of two or
    more, survivor included. Extra input columns are carried through; only
    customer_id, email and created_at are required, so callers that need few
    attributes can project first and shuffle narrower rows.
    """
    cleaned = normalize_contacts(customers, config)
    unmerged = None
    if config.keep_null_emails:
        unmerged = cleaned.where(F.col("email").isNull()).withColumn("is_duplicate_email", F.lit(False))
        cleaned = cleaned.where(F.col("email").isNotNull())
    picked = _pick_survivors(cleaned)
    out_cols = [
        F.col("email") if c == "email" else F.col(f"_survivor.{c}").alias(c) for c in customers.columns
    ]
    merged = picked.select(*out_cols, (F.col("_members") > 1).alias("is_duplicate_email"))
    return merged if unmerged is None else merged.unionByName(unmerged)


def email_group_key_of(email: Column) -> Column:
    """A never-NULL key of an email group in which NULL is one value of its own."""
    return F.coalesce(F.concat(F.lit("v:"), email), F.lit("n:"))


def flag_duplicate_emails(customers: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every raw customer with is_duplicate_email: its normalised email is shared.

    Group sizes are counted in a partial aggregate and joined back on a
    NULL-safe group key; the largest groups (a placeholder address, the
    NULL group) are joined through a broadcast, not sent to one task.
    """
    keyed = customers.withColumn("_group", email_group_key_of(normalize_email_col("email")))
    sizes = keyed.groupBy("_group").agg((F.count(F.lit(1)) > 1).alias("is_duplicate_email"))
    return skew_safe_join(keyed, sizes, "_group", "inner", min_rows=hot_key_rows).drop("_group")


def survivors(c360: DataFrame) -> DataFrame:
    """The customer ids kept by deduplication."""
    return c360.select(KEY)


def duplicate_email_groups(customers: DataFrame) -> DataFrame:
    """Every normalised email held by two or more raw customers, with its survivor.

    NULL counts as one email value, so customers without an email form a group.
    """
    keyed = customers.select(KEY, "created_at", normalize_email_col("email").alias("email"))
    picked = _pick_survivors(keyed)
    return picked.where(F.col("_members") > 1).select(
        "email",
        F.col("_members").alias("customer_count"),
        F.col(f"_survivor.{KEY}").alias("survivor_customer_id"),
    )
