"""Follow-up tasks for test drives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.config import DEFAULT_CONFIG, CrmConfig
from crmlens.operators.joins import HOT_KEY_ROWS, skew_safe_join

KEY = "customer_id"


def test_drives(transactions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dated 'test_drive' rows as (transaction_id, customer_id, test_drive_at)."""
    return transactions.where(
        (F.col("transaction_type") == config.test_drive_type) & F.col("transaction_date").isNotNull()
    ).select("transaction_id", KEY, F.col("transaction_date").alias("test_drive_at"))


def attach_followup(drives: DataFrame, c360: DataFrame, config: CrmConfig = DEFAULT_CONFIG, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add the survivor's email (NULL when unknown) and the due time."""
    emails = c360.select(KEY, "email")
    with_email = skew_safe_join(drives, emails, KEY, "left", min_rows=hot_key_rows)
    due = F.col("test_drive_at") + F.make_dt_interval(F.lit(0), F.lit(config.followup_delay_hours))
    return with_email.select("transaction_id", KEY, "email", "test_drive_at", due.alias("due_at"))


def test_drive_followups(
    transactions: DataFrame, c360: DataFrame, config: CrmConfig = DEFAULT_CONFIG, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """One follow-up per distinct test-drive transaction_id, due two hours after the drive.

    Copies and re-deliveries of a transaction collapse in a partial
    aggregate, so a transaction delivered many times never lands whole in
    one task.
    """
    drives = test_drives(transactions, config)
    once = drives.groupBy("transaction_id").agg(
        F.min(F.struct("test_drive_at", KEY)).alias("_d")
    ).select("transaction_id", F.col(f"_d.{KEY}").alias(KEY), F.col("_d.test_drive_at").alias("test_drive_at"))
    return attach_followup(once, c360, config, hot_key_rows)
