"""Customer versions, credited sales, the refresh after a sync and SQL views, worked out by hand or by brute force."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from crmlens.operators import history, reports
from crmlens.plans import batch
from crmlens.sources.tables import RAW_SCHEMAS
from tests.fixtures import golden_tables, ts


def test_customer_versions(spark):
    # Made up for the test: a repeated delivery, an unchanged record, a tie and a customer known from the sync alone.
    def record(cid, email, state, *synced_at):
        return (cid, email, None, ts("2020-01-01"), None, state, "standard", *synced_at)

    raw = spark.createDataFrame([record(1, " A@x.com", "SP"), record(2, "b@x.com", "SP")], RAW_SCHEMAS["raw_customers"])
    sync = spark.createDataFrame(
        [
            record(1, "a@x.com", "SP", ts("2024-01-01")),
            record(1, "a@x.com", "RJ", ts("2024-02-01")),
            record(1, "a@x.com", "RJ", ts("2024-02-01")),
            record(1, "a@x.com", "SP", ts("2024-03-01")),
            record(3, "d@x.com", "SP", ts("2024-01-01")),
            record(3, "c@x.com", None, ts("2024-01-01")),
        ],
        RAW_SCHEMAS["customer_sync"],
    )
    rows = history.customer_history(raw, sync).select("customer_id", "version", "email", "state", "valid_from", "valid_to", "is_current")
    assert sorted(map(tuple, rows.collect())) == [
        (1, 1, "a@x.com", "SP", None, ts("2024-02-01"), False),
        (1, 2, "a@x.com", "RJ", ts("2024-02-01"), ts("2024-03-01"), False),
        (1, 3, "a@x.com", "SP", ts("2024-03-01"), None, True),
        (2, 1, "b@x.com", "SP", None, None, True),
        (3, 1, "c@x.com", None, ts("2024-01-01"), None, True),
    ]


def test_sales_go_to_the_latest_response(spark):
    rng = random.Random(2)
    hours = [ts(f"2024-03-{day:02d} {hour:02d}:00") for day in range(1, 8) for hour in (0, 9, 15)]
    campaigns = [(k, f"c{k}", "email", ts("2024-03-02"), ts("2024-03-06")) for k in (1, 2, 3)]
    responses = [(i, rng.randint(1, 9), rng.choice(hours), "email", rng.randint(1, 3), rng.choice(["interested", "no"]), 1.0, None, hours[0]) for i in range(60)]
    sales = [(i, rng.randint(1, 9), rng.choice([*hours, None]), "purchase", Decimal(rng.randint(-1, 9)), hours[0]) for i in range(150)]
    expected = {k: [0, Decimal(0)] for k in (1, 2, 3, None)}
    for _, customer, at, _, amount, _ in sales:
        if amount > 0:
            before = [(r[2], -r[4]) for r in responses if at and r[1] == customer and r[5] == "interested" and r[2] < at and ts("2024-03-02") <= r[2] <= ts("2024-03-06")]
            credited = expected[-max(before)[1] if before else None]
            credited[0] += 1
            credited[1] += amount
    got = reports.campaign_revenue(
        spark.createDataFrame(campaigns, RAW_SCHEMAS["raw_campaigns"]),
        spark.createDataFrame(responses, RAW_SCHEMAS["raw_interactions"]),
        spark.createDataFrame(sales, RAW_SCHEMAS["raw_transactions"]),
    )
    assert {r.campaign_id: [r.sales, r.revenue] for r in got.collect()} == expected


def test_sync_refresh_recovers_facts_of_new_customers(spark, tmp_path):
    tables = golden_tables(spark)
    # Made up for the test: 99 becomes known, and 6 gets the email of 7, whose record is younger.
    sync = tables["raw_customers"].where("customer_id in (6, 7)").withColumn("email", F.lit("eva@example.com")).withColumn("synced_at", F.lit(ts("2024-06-01")).cast("timestamp_ntz"))
    tables["customer_sync"] = sync.unionByName(sync.where("customer_id = 6").withColumns({"customer_id": F.lit(99).cast("long"), "email": F.lit("new@example.com")}))
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/raw/{name}.parquet")
    got = batch.crm_sync_refresh_batch(spark, f"{tmp_path}/raw", f"{tmp_path}/out")
    assert sorted(map(tuple, got.collect())) == [("raw_interactions", 6, 7, 1, 0), ("raw_transactions", 13, 12, 1, 2)]
    assert batch.read_refined(spark, f"{tmp_path}/out")["churn_features"].count() == 6


def test_sql_views_stay_open(spark, data_root, tmp_path):
    batch.refresh_refined_layer(spark, f"{data_root}/sf0.001", f"{tmp_path}/refined")
    counts = dict(map(tuple, batch.crm_sql_views(spark, f"{data_root}/sf0.001", f"{tmp_path}/refined").collect()))
    assert len(counts) == 8 and counts["customer_360"] == counts["churn_features"]
    for name, n in counts.items():
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == n
