"""Start the streaming jobs over a folder where raw fact files arrive.

The customer master (or the raw customer table) is built or read once,
written to the output folder and read back before the stream starts, so
every micro-batch joins the same static snapshot. Call release_static()
after a stream stops to free a static side that had to be persisted.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crmlens.config import DEFAULT_CONFIG, CrmConfig
from crmlens.operators.customers import customer_360, survivors
from crmlens.operators.sync import with_master
from crmlens.sources.tables import latest_version_or_none, read_latest, read_table, write_table
from crmlens.streaming import jobs
from crmlens.streaming.jobs import release_static as release_static

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
PARTITION_CUSTOMERS = 250_000


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spilled to local disk, checkpointed).

    Streams whose state grows with the data start this way: shadow profiles
    keep one entry per unknown id, follow-ups one per recent test drive. A provider
    that the session names stays, and so does the one a checkpoint records.
    """
    if spark.conf.get(STATE_PROVIDER, None) is None:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)


@contextmanager
def partitions_for(customers: DataFrame) -> Iterator[None]:
    """Streams started within keep their state in a partition for each PARTITION_CUSTOMERS of `customers`.

    A micro-batch opens and saves every partition of the state, however little is in it.
    So there is one per core at least, but never more than the session's shuffle partitions.
    A stream keeps the number it first started with.
    """
    spark = customers.sparkSession
    most = spark.conf.get(SHUFFLE_PARTITIONS)
    wanted = max(spark.sparkContext.defaultParallelism, -(-customers.count() // PARTITION_CUSTOMERS))
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(most), wanted)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, most)


def static_table(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """`df` written when a stream first starts; every restart reads that same version."""
    return spark.read.parquet(latest_version_or_none(spark, table) or write_table(df, table))


def static_master(spark: SparkSession, raw_dir: str, out_dir: str, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build customer_360 from raw_customers once, write it and read it back."""
    return static_table(spark, customer_360(read_table(spark, raw_dir, "raw_customers"), config), f"{out_dir}/customer_360")


def hot(spark: SparkSession, source_dir: str, table: str, out_dir: str) -> DataFrame:
    """The customers whose rows a stream spreads over several tasks, found anew at every start."""
    return jobs.hot_customers(spark, source_dir, table, f"{out_dir}/hot_customers")


def start_clean_interactions(
    spark: SparkSession, source_dir: str, raw_dir: str, out_dir: str, available_now: bool = True,
    files_per_trigger: int | None = None, config: CrmConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    ids = survivors(static_master(spark, raw_dir, out_dir, config))
    arrivals = jobs.read_arrivals(spark, source_dir, "raw_interactions", files_per_trigger)
    return jobs.append_stream(
        jobs.clean_interactions_stream(arrivals, ids, hot=hot(spark, source_dir, "raw_interactions", out_dir)),
        f"{out_dir}/clean_interactions",
        f"{out_dir}/_checkpoints/clean_interactions",
        available_now,
    )


def start_clean_transactions(
    spark: SparkSession, source_dir: str, raw_dir: str, out_dir: str, available_now: bool = True,
    files_per_trigger: int | None = None, config: CrmConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    ids = survivors(static_master(spark, raw_dir, out_dir, config))
    arrivals = jobs.read_arrivals(spark, source_dir, "raw_transactions", files_per_trigger)
    return jobs.append_stream(
        jobs.clean_transactions_stream(arrivals, ids, config, hot=hot(spark, source_dir, "raw_transactions", out_dir)),
        f"{out_dir}/clean_transactions",
        f"{out_dir}/_checkpoints/clean_transactions",
        available_now,
    )


def start_test_drive_followups(
    spark: SparkSession, source_dir: str, raw_dir: str, out_dir: str, available_now: bool = True,
    files_per_trigger: int | None = None, config: CrmConfig = DEFAULT_CONFIG,
    memory: str | None = None,
) -> StreamingQuery:
    """`memory`, such as "3 days", is how long a drive's repeats are recognised at least; by default the config's `redelivery_days`."""
    use_rocksdb_state(spark)
    c360 = static_master(spark, raw_dir, out_dir, config)
    arrivals = jobs.read_arrivals(spark, source_dir, "raw_transactions", files_per_trigger)
    frequent = hot(spark, source_dir, "raw_transactions", out_dir)
    with partitions_for(c360):
        return jobs.append_stream(
            jobs.test_drive_followups_stream(arrivals, c360, config, hot=frequent, memory=memory),
            f"{out_dir}/test_drive_followups",
            f"{out_dir}/_checkpoints/test_drive_followups",
            available_now,
        )


def start_shadow_profiles(
    spark: SparkSession, source_dir: str, raw_dir: str, out_dir: str, available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    use_rocksdb_state(spark)
    customers = static_table(spark, read_table(spark, raw_dir, "raw_customers"), f"{out_dir}/raw_customers")
    arrivals = jobs.read_arrivals(spark, source_dir, "raw_interactions", files_per_trigger)
    frequent = hot(spark, source_dir, "raw_interactions", out_dir)
    with partitions_for(customers):
        return jobs.start_profiles(
            jobs.shadow_profile_updates(arrivals, customers, hot=frequent),
            f"{out_dir}/shadow_profile_changes",
            f"{out_dir}/_checkpoints/shadow_profiles",
            available_now,
        )


def shadow_profiles_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current shadow profiles: the latest snapshot plus the changes after it."""
    return jobs.latest_profiles(spark, f"{out_dir}/shadow_profile_changes", f"{out_dir}/shadow_profiles")


def compact_shadow_profiles(spark: SparkSession, out_dir: str) -> str | None:
    """Fold the shadow profile changes into a new snapshot version (run periodically)."""
    return jobs.compact_profiles(spark, f"{out_dir}/shadow_profile_changes", f"{out_dir}/shadow_profiles")


def start_profile_merge(
    spark: SparkSession, source_dir: str, raw_dir: str, out_dir: str, available_now: bool = True,
    files_per_trigger: int | None = None, config: CrmConfig = DEFAULT_CONFIG, sync_dir: str | None = None,
) -> StreamingQuery:
    """Shadow profiles that turn official as soon as the CRM sync delivers a record.

    Interactions arrive in `source_dir`, sync records in `sync_dir`, by default the folder customer_sync beside it.
    """
    use_rocksdb_state(spark)
    customers = static_table(spark, read_table(spark, raw_dir, "raw_customers"), f"{out_dir}/raw_customers")
    static_table(spark, customer_360(customers, config), f"{out_dir}/customer_360")
    arrivals = jobs.read_arrivals(spark, source_dir, "raw_interactions", files_per_trigger)
    synced = jobs.read_arrivals(spark, sync_dir or f"{source_dir.rstrip('/').rpartition('/')[0]}/customer_sync", "customer_sync", files_per_trigger)
    frequent = hot(spark, source_dir, "raw_interactions", out_dir)
    with partitions_for(customers):
        return jobs.start_profiles(
            jobs.merged_profile_updates(arrivals, synced, customers, config, hot=frequent),
            f"{out_dir}/merged_profile_changes",
            f"{out_dir}/_checkpoints/profile_merge",
            available_now,
        )


def merged_profiles_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The customer master with every shadow and former shadow profile, as of the last micro-batch."""
    profiles = jobs.latest_merged_profiles(spark, f"{out_dir}/merged_profile_changes", f"{out_dir}/merged_profiles")
    return with_master(read_latest(spark, f"{out_dir}/customer_360"), profiles)


def compact_merged_profiles(spark: SparkSession, out_dir: str) -> str | None:
    """Fold the merged profiles' changes into a new snapshot version (run periodically)."""
    return jobs.compact_profiles(spark, f"{out_dir}/merged_profile_changes", f"{out_dir}/merged_profiles")


def campaign_response_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/campaign_channel_response")


def start_campaign_response(
    spark: SparkSession, source_dir: str, raw_dir: str, out_dir: str, available_now: bool = True,
    files_per_trigger: int | None = None, config: CrmConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    ids = survivors(static_master(spark, raw_dir, out_dir, config))
    campaigns = static_table(spark, read_table(spark, raw_dir, "raw_campaigns"), f"{out_dir}/raw_campaigns")
    arrivals = jobs.read_arrivals(spark, source_dir, "raw_interactions", files_per_trigger)
    frequent = hot(spark, source_dir, "raw_interactions", out_dir)
    with partitions_for(ids):
        return jobs.start_campaign_response(
            jobs.campaign_count_updates(arrivals, ids, campaigns, config, hot=frequent),
            campaigns,
            f"{out_dir}/campaign_channel_response",
            f"{out_dir}/_checkpoints/campaign_response",
            available_now,
        )
