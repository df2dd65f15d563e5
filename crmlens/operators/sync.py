"""CRM synchronisation: upserts into the master and shadow profiles for unknown ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.config import DEFAULT_CONFIG, CrmConfig
from crmlens.functions import epoch_micros, normalize_email_col, normalize_phone_col
from crmlens.operators.customers import customer_360, normalize_contacts
from crmlens.operators.joins import drop_keys

KEY = "customer_id"
CUSTOMER_FIELDS = ("email", "phone", "created_at", "birth_date", "state", "segment")


def record_order(config: CrmConfig = DEFAULT_CONFIG) -> Column:
    """Sort key among records of one customer and time: by created_at, normalised
    email and phone, birth_date, state and segment, NULL last."""
    values = {c: F.col(c) for c in ("created_at", "email", "phone", "birth_date", "state", "segment")}
    values |= {"email": normalize_email_col("email"), "phone": normalize_phone_col("phone", config.phone_digits)}
    return F.struct(*[x for c, v in values.items() for x in (v.isNull().alias(f"no_{c}"), v.alias(c))])


def newest_first(*payload: str) -> Column:
    """A sync row as a struct whose min() is the one with the latest synced_at, ties by record_order, holding synced_at and `payload`."""
    back = (-epoch_micros("synced_at")).alias("back")
    return F.struct(F.col("synced_at").isNull().alias("no_time"), back, record_order().alias("order"), "synced_at", *payload)


def latest_sync_records(sync: DataFrame) -> DataFrame:
    """One sync row per customer_id: the one with the latest synced_at, ties by record_order.

    min() over a struct picks it in a partial aggregate, so an id synchronised
    many times costs one row per map task in the shuffle.
    """
    payload = [c for c in sync.columns if c not in (KEY, "synced_at")]
    latest = sync.groupBy(KEY).agg(F.min(newest_first(*payload)).alias("_s"))
    return latest.select(KEY, *[F.col(f"_s.{c}").alias(c) for c in payload], F.col("_s.synced_at").alias("synced_at"))


def customer_sync_upsert(customers: DataFrame, sync: DataFrame) -> DataFrame:
    """The raw master with sync records applied, latest record per id winning.

    An id with sync rows takes every customer column from its latest sync
    row, NULLs included, and last_synced_at is that row's synced_at; other
    ids keep their raw row with last_synced_at NULL. Nothing is normalised.
    Applying the same sync rows again gives the same table.
    """
    cols = [c for c in customers.columns if c != KEY]
    synced = latest_sync_records(sync).select(KEY, *cols, F.col("synced_at").alias("last_synced_at"))
    unsynced = drop_keys(customers, synced, KEY).select(
        KEY, *cols, F.lit(None).cast("timestamp_ntz").alias("last_synced_at")
    )
    return synced.unionByName(unsynced)


def customer_360_after_sync(
    customers: DataFrame, sync: DataFrame, config: CrmConfig = DEFAULT_CONFIG
) -> DataFrame:
    """customer_360 rebuilt over the upserted master, keeping last_synced_at."""
    merged = customer_sync_upsert(customers, sync)
    c360 = customer_360(merged, config)
    ordered = [c for c in c360.columns if c not in ("is_duplicate_email", "last_synced_at")]
    return c360.select(*ordered, "is_duplicate_email", "last_synced_at")


def shadow_profiles(interactions: DataFrame, customers: DataFrame) -> DataFrame:
    """One placeholder per non-NULL customer id seen in interactions but unknown
    to the master, with its first interaction date and row count.

    Interactions are aggregated per id before the anti join, so the join
    handles one row per id however many rows an id has.
    """
    per_id = (
        interactions.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.min("interaction_date").alias("first_seen"),
            F.count(F.lit(1)).alias("interaction_count"),
        )
    )
    unknown = drop_keys(per_id, customers, KEY)
    return unknown.select(KEY, "first_seen", "interaction_count", F.lit(True).alias("is_shadow"))


def shadow_profile_merge(
    c360: DataFrame, shadows: DataFrame, sync: DataFrame, config: CrmConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The master plus every shadow id, official once the sync delivers a record.

    Survivors keep their values. A shadow with sync rows takes its latest
    sync record, email and phone normalised as in the master; a shadow
    without one keeps NULL attributes and is_shadow true. Emails are not
    deduplicated across the merged rows.
    """
    latest = normalize_contacts(latest_sync_records(sync).select(KEY, *CUSTOMER_FIELDS), config)
    shadow_rows = (
        shadows.select(KEY, "first_seen")
        .join(latest.withColumn("_synced", F.lit(True)), KEY, "left")
        .select(KEY, *CUSTOMER_FIELDS, "first_seen", F.col("_synced").isNull().alias("is_shadow"))
    )
    return with_master(c360, shadow_rows)


def with_master(c360: DataFrame, profiles: DataFrame) -> DataFrame:
    """The customers of the master, official and never first seen in an interaction, followed by `profiles`."""
    official = c360.select(
        KEY, *CUSTOMER_FIELDS, F.lit(None).cast("timestamp_ntz").alias("first_seen"), F.lit(False).alias("is_shadow")
    )
    return official.unionByName(profiles)
