"""Every version of each customer's record, in the order the CRM delivered them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlens.config import DEFAULT_CONFIG, CrmConfig
from crmlens.operators.customers import normalize_contacts
from crmlens.operators.sync import CUSTOMER_FIELDS, record_order

KEY = "customer_id"


def customer_history(customers: DataFrame, sync: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """The versions of each customer's record with the time each was valid.

    The raw record comes first, then the sync records by synced_at; a record
    equal to the one before it adds no version. Of several records of one
    customer and time, the first by record_order counts. Rows without
    customer_id belong to nobody and are left out. Deliveries collapse in a
    partial aggregate, so the window over a customer is bounded by the number
    of distinct sync times.
    """
    raw = customers.select(KEY, *CUSTOMER_FIELDS, F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(0).alias("_source"))
    synced = sync.select(KEY, *CUSTOMER_FIELDS, F.col("synced_at").alias("valid_from"), F.lit(1).alias("_source"))
    records = normalize_contacts(raw.unionByName(synced).where(F.col(KEY).isNotNull()), config)
    once = records.groupBy(KEY, "_source", "valid_from").agg(
        F.min(F.struct(record_order().alias("order"), F.struct(*CUSTOMER_FIELDS).alias("record"))).alias("_first")
    )
    in_time = Window.partitionBy(KEY).orderBy("_source", "valid_from")
    record = F.col("_first.record")
    changed = once.withColumn("_before", F.lag(record).over(in_time)).where(~record.eqNullSafe(F.col("_before")))
    following = F.lead("valid_from").over(in_time)
    last = F.lead("_source").over(in_time).isNull()
    return changed.select(
        KEY,
        F.row_number().over(in_time).alias("version"),
        *[F.col(f"_first.record.{c}").alias(c) for c in CUSTOMER_FIELDS],
        "valid_from",
        following.alias("valid_to"),
        last.alias("is_current"),
    )
