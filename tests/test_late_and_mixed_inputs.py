"""Late deliveries, restarts and differently ordered files. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from crmlens.operators.profile import approx_column_profile
from crmlens.plans import audit
from crmlens.sources.csv import read_csv_table
from crmlens.sources.tables import RAW_SCHEMAS, write_table
from crmlens.streaming import runners

CUSTOMERS = [(1, "a@x", None, dt.datetime(2020, 1, 1), None, "SP", None), (2, "b@x", None, dt.datetime(2020, 1, 2), None, "RJ", None)]


def customers(spark, folder):
    spark.createDataFrame(CUSTOMERS, RAW_SCHEMAS["raw_customers"]).write.parquet(f"{folder}/raw_customers.parquet")


def arrive(spark, source, rows):
    day = dt.datetime(2024, 5, 20)
    drives = [(i, c, day, "test_drive", None, day + dt.timedelta(days=late)) for i, c, late in rows]
    spark.createDataFrame(drives, RAW_SCHEMAS["raw_transactions"]).coalesce(1).write.mode("append").parquet(source)


def test_every_test_drive_gets_one_followup_however_late(spark, tmp_path):
    raw, source, out = (f"{tmp_path}/{x}" for x in ("raw", "arrivals", "out"))
    customers(spark, raw)
    for wave in ([(10, 1, 20), (11, 2, 20)], [(12, 1, 11), (10, 1, 30)], [(11, 2, 90), (13, 9, 0), (12, 1, 11)]):
        arrive(spark, source, wave)
        runners.start_test_drive_followups(spark, source, raw, out).awaitTermination()
    rows = spark.read.parquet(f"{out}/test_drive_followups").orderBy("transaction_id").collect()
    assert [(r.transaction_id, r.email) for r in rows] == [(10, "a@x"), (11, "b@x"), (12, "a@x"), (13, None)]
    assert len(list((tmp_path / "out/customer_360").glob("v=*"))) == 1


def test_csv_files_are_bound_by_their_own_headers(spark, tmp_path):
    folder = tmp_path / "customers.csv"
    folder.mkdir()
    (folder / "part-0.csv").write_text("customer_id,email,phone,state\n1,a@x,111,SP\n")
    (folder / "part-1.csv").write_text("state,phone,customer_id,email,extra\nRJ,222,2,b@x,more\n")
    rows = read_csv_table(spark, str(folder), RAW_SCHEMAS["raw_customers"]).orderBy("customer_id").collect()
    assert [(r.customer_id, r.email, r.phone, r.state, r.extra) for r in rows] == [(1, "a@x", "111", "SP", None), (2, "b@x", "222", "RJ", "more")]


def test_approximate_distinct_counts_the_empty_string(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "x string")
    assert approx_column_profile({"t": df}).first().approx_distinct_count == 3


def test_checks_read_the_written_tables(spark, tmp_path, data_root):
    from crmlens.plans.batch import publish, published_versions, refresh_refined_layer

    raw, refined = f"{data_root}/sf0.001", f"{tmp_path}/refined"
    t = refresh_refined_layer(spark, raw, refined)
    assert all(r.passed for r in audit.check_no_orphans(spark, raw, refined).collect())
    broken = write_table(t["clean_interactions"].selectExpr("* except (customer_id, duration_seconds)", "-5L as customer_id", "-1D as duration_seconds"), f"{refined}/clean_interactions")
    publish(spark, refined, published_versions(spark, refined) | {"clean_interactions": broken})
    assert [r.passed for r in audit.check_no_orphans(spark, raw, refined).orderBy("check_name").collect()] == [False, True]
    assert not audit.check_non_negative_duration(spark, raw, refined).first().passed
    broken = write_table(t["churn_features"].limit(3), f"{refined}/churn_features")
    publish(spark, refined, published_versions(spark, refined) | {"churn_features": broken})
    assert not audit.check_feature_grain(spark, raw, refined).first().passed
    assert not audit.reconcile_revenue(spark, raw, refined).first().passed


def test_channel_report_exists_before_anything_arrives(spark, tmp_path):
    raw, source, out = (f"{tmp_path}/{x}" for x in ("raw", "arrivals", "out"))
    customers(spark, raw)
    campaign = [(1, "c", "email", dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1))]
    spark.createDataFrame(campaign, RAW_SCHEMAS["raw_campaigns"]).write.parquet(f"{raw}/raw_campaigns.parquet")
    spark.createDataFrame([], RAW_SCHEMAS["raw_interactions"]).write.parquet(source)
    runners.start_campaign_response(spark, source, raw, out).awaitTermination()
    row = runners.campaign_response_table(spark, out).first()
    assert (row.channel, row.campaigns_in_channel, row.total_linked_interactions) == ("email", 1, 0)
