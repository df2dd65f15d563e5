"""Streaming versions of fact cleaning, shadow profiles, follow-ups and campaign response."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmlens.config import DEFAULT_CONFIG, CrmConfig
from crmlens.operators.facts import flag_zero_purchases, null_negative_durations
from crmlens.operators.joins import HOT_KEY_ROWS, MAX_BROADCAST_ROWS, dealt_for_join, fits_in, hot_keys
from crmlens.operators.customers import normalize_contacts
from crmlens.operators.reports import campaign_periods, in_period, channel_response_from_counts
from crmlens.operators.sync import CUSTOMER_FIELDS, newest_first
from crmlens.sources.tables import RAW_SCHEMAS, latest_version_or_none, subfolders, write_table

KEY = "customer_id"
HOT_HISTORY_DAYS = 30


def read_arrivals(spark: SparkSession, source_dir: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over Parquet files of `table` landing in `source_dir`, oldest first."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


_PERSISTED: list[DataFrame] = []


def join_static(
    arrivals: DataFrame, table: DataFrame, key: str, how: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS, hot: DataFrame | None = None
) -> DataFrame:
    """Arrivals joined with a static table that has one row per key, prepared once for all micro-batches.

    The table is broadcast when it provably holds at most `max_broadcast_rows`
    rows. Otherwise it is hash-partitioned on the key and persisted, so each
    micro-batch shuffles only its own new rows to meet it; release_static()
    frees it once the stream has stopped. Rows of `hot` keys (see hot_customers)
    are dealt to several tasks, and the table's rows for them copied to each.
    """
    if fits_in(table, max_broadcast_rows):
        return arrivals.join(F.broadcast(table), key, how)
    keys = [key]
    if hot is not None:
        arrivals, table = dealt_for_join(arrivals, table, key, hot)
        keys.append("_part")
    partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prepared = table.repartition(partitions, *keys).persist(StorageLevel.MEMORY_AND_DISK)
    _PERSISTED.append(prepared)
    return arrivals.join(prepared, keys, how).drop("_part")


def hot_customers(spark: SparkSession, source_dir: str, table: str, path: str, min_rows: int = HOT_KEY_ROWS, days: int = HOT_HISTORY_DAYS) -> DataFrame:
    """The customers with most arrivals in files of the last `days` days, written to `path` for all micro-batches of a run.

    A customer that turns hot later is spread from the stream's next start on.
    """
    since = dt.datetime.now(dt.timezone.utc) - dt.timedelta(days=days)
    recent = spark.read.schema(RAW_SCHEMAS[table]).options(modifiedAfter=f"{since:%Y-%m-%dT%H:%M:%S}", timeZone="UTC").parquet(source_dir)
    return spark.read.parquet(write_table(hot_keys(recent, KEY, min_rows), path))


def release_static() -> None:
    """Unpersist the static tables prepared for streams that have since stopped."""
    while _PERSISTED:
        _PERSISTED.pop().unpersist()


def clean_interactions_stream(
    arrivals: DataFrame, survivor_ids: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS, hot: DataFrame | None = None
) -> DataFrame:
    """Arriving interactions of surviving customers, negative durations blanked."""
    kept = join_static(arrivals, survivor_ids.select(KEY).distinct(), KEY, "left_semi", max_broadcast_rows, hot)
    return null_negative_durations(kept.select(*arrivals.columns))


def clean_transactions_stream(
    arrivals: DataFrame,
    survivor_ids: DataFrame,
    config: CrmConfig = DEFAULT_CONFIG,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Arriving transactions of surviving customers with zero purchases flagged."""
    kept = join_static(arrivals, survivor_ids.select(KEY).distinct(), KEY, "left_semi", max_broadcast_rows, hot)
    return flag_zero_purchases(kept.select(*arrivals.columns), config)


def append_stream(
    df: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Append a stream to a Parquet folder; the file sink's log makes it exactly-once."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", out_path).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now, interval).start()


def test_drive_followups_stream(
    arrivals: DataFrame,
    c360: DataFrame,
    config: CrmConfig = DEFAULT_CONFIG,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot: DataFrame | None = None,
    memory: str | None = None,
) -> DataFrame:
    """One follow-up per test-drive transaction_id as transactions arrive.

    The id of a drive stays in the stream's state for at least `redelivery_days`
    after it first arrived, and for twice as long at most while data keeps coming.
    Time is that of the arrival here, not one a row carries, so a
    drive gets its follow-up however late it comes.
    """
    drives = arrivals.where((F.col("transaction_type") == config.test_drive_type) & F.col("transaction_date").isNotNull())
    arrived = drives.withColumn("arrived_at", F.current_timestamp()).withWatermark("arrived_at", memory or f"{config.redelivery_days} days")
    once = arrived.dropDuplicatesWithinWatermark(["transaction_id"]).drop("arrived_at")
    due = F.col("transaction_date") + F.make_dt_interval(F.lit(0), F.lit(config.followup_delay_hours))
    return join_static(once, c360.select(KEY, "email"), KEY, "left", max_broadcast_rows, hot).select(
        "transaction_id",
        KEY,
        "email",
        F.col("transaction_date").alias("test_drive_at"),
        due.alias("due_at"),
    )


def shadow_profile_updates(
    arrivals: DataFrame, customers: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS, hot: DataFrame | None = None
) -> DataFrame:
    """Running first_seen and row count per unknown customer id.

    A streaming aggregate in update mode: each micro-batch emits the ids it
    touched with their totals so far, read from the checkpointed state.
    """
    unknown = join_static(arrivals.where(F.col(KEY).isNotNull()), customers.select(KEY).distinct(), KEY, "left_anti", max_broadcast_rows, hot)
    return unknown.groupBy(KEY).agg(
        F.min("interaction_date").alias("first_seen"),
        F.count(F.lit(1)).alias("interaction_count"),
    )


def merged_profile_updates(
    arrivals: DataFrame,
    synced: DataFrame,
    customers: DataFrame,
    config: CrmConfig = DEFAULT_CONFIG,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """The profile of each unknown customer id, kept from two streams: interactions and official CRM records.

    Both streams feed one aggregate per id, which holds its earliest interaction
    date and its latest record, so neither has to wait for the other. An id shows from its
    first interaction on, as a shadow until a record is there. Only minima are kept:
    the order of arrival and repeated rows don't matter.
    """
    record = newest_first(*CUSTOMER_FIELDS)
    official = synced.select(KEY, F.lit(False).alias("seen"), F.lit(None).cast("timestamp_ntz").alias("interaction_date"), record.alias("record"))
    nothing = F.lit(None).cast(official.schema["record"].dataType)
    seen = arrivals.select(KEY, F.lit(True).alias("seen"), "interaction_date", nothing.alias("record"))
    known = customers.select(KEY).distinct()
    events = join_static(seen.unionByName(official).where(F.col(KEY).isNotNull()), known, KEY, "left_anti", max_broadcast_rows, hot)
    profiles = events.groupBy(KEY).agg(F.max("seen").alias("seen"), F.min("interaction_date").alias("first_seen"), F.min("record").alias("record"))
    fields = (F.col(f"record.{c}").alias(c) for c in CUSTOMER_FIELDS)
    shown = profiles.where("seen").select(KEY, *fields, "first_seen", F.col("record").isNull().alias("is_shadow"))
    return normalize_contacts(shown, config)


def write_changes(changes_dir: str):
    """foreachBatch sink: each micro-batch's rows become a versioned table of their own.

    A batch replayed after a restart finds its complete version and writes
    nothing; a version left half-written by a stop is never read.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        target = f"{changes_dir}/batch={batch_id:012d}"
        if latest_version_or_none(batch.sparkSession, target) is not None:
            return
        write_table(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), target)

    return sink


def _batch_id(folder: str) -> int:
    return int(folder.rstrip("/").rsplit("batch=", 1)[-1])


def _latest_per_id(changes: DataFrame) -> DataFrame:
    values = [c for c in changes.columns if c != KEY]
    latest = changes.groupBy(KEY).agg(F.max_by(F.struct(*values), "batch_id").alias("_p"))
    return latest.select(KEY, *(f"_p.{c}" for c in values))


def _profile_changes(spark: SparkSession, changes_dir: str, snapshot_table: str | None) -> DataFrame | None:
    """The latest snapshot (if any) plus the change batches written after it."""
    parts = []
    through = -1
    latest_snapshot = latest_version_or_none(spark, snapshot_table) if snapshot_table is not None else None
    if latest_snapshot is not None:
        snapshot = spark.read.parquet(latest_snapshot)
        parts.append(snapshot)
        through = snapshot.agg(F.max("batch_id")).first()[0]
        through = -1 if through is None else through
    newer = [b for b in subfolders(spark, changes_dir, "batch=") if _batch_id(b) > through]
    versions = [v for v in (latest_version_or_none(spark, b) for b in newer) if v is not None]
    if versions:
        parts.append(spark.read.parquet(*versions))
    if not parts:
        return None
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


SHADOW_PROFILE = "customer_id bigint, first_seen timestamp_ntz, interaction_count bigint, is_shadow boolean"
MERGED_PROFILE = (
    "customer_id bigint, email string, phone string, created_at timestamp_ntz, birth_date date, state string, segment string, "
    "first_seen timestamp_ntz, is_shadow boolean"
)


def latest_merged_profiles(spark: SparkSession, changes_dir: str, snapshot_table: str | None = None) -> DataFrame:
    """The current profiles of merged_profile_updates, read as latest_profiles does."""
    changes = _profile_changes(spark, changes_dir, snapshot_table)
    return spark.createDataFrame([], MERGED_PROFILE) if changes is None else _latest_per_id(changes).drop("batch_id")


def latest_profiles(spark: SparkSession, changes_dir: str, snapshot_table: str | None = None) -> DataFrame:
    """The current shadow profile table: the latest emitted row of every id.

    Reads the latest compacted snapshot (see compact_profiles) and only the
    change batches written after it, so the number of folders read stays
    bounded by the batches since the last compaction.
    """
    changes = _profile_changes(spark, changes_dir, snapshot_table)
    if changes is None:
        return spark.createDataFrame([], SHADOW_PROFILE)
    return _latest_per_id(changes).select(KEY, "first_seen", "interaction_count", F.lit(True).alias("is_shadow"))


def compact_profiles(spark: SparkSession, changes_dir: str, snapshot_table: str) -> str | None:
    """Fold the change batches into a new version of the snapshot table.

    The snapshot keeps each id's latest row with its batch_id, so later reads
    start from it; nothing is deleted, old batches and versions stay for
    storage retention to expire. Returns the new version's path.
    """
    changes = _profile_changes(spark, changes_dir, snapshot_table)
    if changes is None:
        return None
    return write_table(_latest_per_id(changes), snapshot_table)


def start_profiles(
    updates: DataFrame, changes_dir: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_changes(changes_dir))
    )
    return _trigger(writer, available_now, interval).start()


def campaign_count_updates(
    arrivals: DataFrame,
    survivor_ids: DataFrame,
    campaigns: DataFrame,
    config: CrmConfig = DEFAULT_CONFIG,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Running in-period interaction counts per campaign over cleaned arrivals."""
    cleaned = clean_interactions_stream(arrivals, survivor_ids, max_broadcast_rows, hot)
    linked = cleaned.where(F.col("campaign_id").isNotNull())
    pairs = in_period(join_static(linked, campaign_periods(campaigns), "campaign_id", "inner", max_broadcast_rows))
    return pairs.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("linked"),
        F.count(F.when(F.col("outcome") == config.positive_outcome, F.lit(1))).alias("positive"),
    )


def start_campaign_response(
    counts: DataFrame,
    campaigns: DataFrame,
    report_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Rewrite the per-channel report after every micro-batch.

    The aggregate runs in complete mode, whose state holds one row per
    campaign, so each batch rebuilds the small report from all counts and
    writes it as a new version of the report table; campaigns without
    interactions still count towards their channel.
    """

    if latest_version_or_none(campaigns.sparkSession, report_path) is None:  # readers find idle channels before anything arrives
        idle = campaigns.sparkSession.createDataFrame([], "campaign_id bigint, linked bigint, positive bigint")
        write_table(channel_response_from_counts(campaigns, idle), report_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_table(channel_response_from_counts(campaigns, batch), report_path)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _trigger(writer, available_now, interval).start()
