"""Edge cases of the cleaning, feature and report rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from crmlens.functions import days_between, ntz_literal
from crmlens.operators import customers, facts, features, reports
from crmlens.sources.tables import RAW_SCHEMAS

T = dt.datetime


def cust(spark, rows):
    full = [(cid, email, phone, created, None, state, "standard") for cid, email, phone, created, state in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["raw_customers"])


def test_email_white_space_and_case(spark):
    df = cust(spark, [
        (1, "\tAna@Example.COM ", None, T(2020, 1, 1), "SP"),
        (2, "　ana@example.com\u001f", None, T(2020, 1, 1), "SP"),
        (3, "   ", None, T(2020, 1, 1), "SP"),
        (4, None, None, T(2020, 1, 1), "SP"),
        (5, "JoÃo .Silva@X.com", None, T(2020, 1, 1), "SP"),
    ])
    got = dict((r.customer_id, r.email) for r in customers.normalize_emails(df).collect())
    assert got == {1: "ana@example.com", 2: "ana@example.com", 3: "", 4: None, 5: "joão .silva@x.com"}


def test_phone_digits(spark):
    df = cust(spark, [
        (1, None, "(11) 98765-4321", None, "SP"),
        (2, None, "+55 11 98765-4321", None, "SP"),
        (3, None, "11 98765-4321 ramal 12", None, "SP"),
        (4, None, "(７１) ９９４９６-１７９７", None, "SP"),
        (5, None, "n/a", None, "SP"),
        (6, None, "", None, "SP"),
        (7, None, "011987654321", None, "SP"),
    ])
    got = dict((r.customer_id, r.phone) for r in customers.normalize_phones(df).collect())
    assert got == {
        1: "11987654321", 2: None, 3: None,
        4: "７１９９４９６１７９７",
        5: None, 6: None, 7: None,
    }
    again = customers.normalize_phones(customers.normalize_phones(df).withColumn("phone", F.col("phone")))
    assert dict((r.customer_id, r.phone) for r in again.collect()) == got


def test_dedup_null_emails_and_ties(spark):
    df = cust(spark, [
        (10, None, None, T(2020, 1, 1), "SP"),
        (11, None, None, T(2019, 1, 1), "SP"),
        (20, "a@x.com", None, T(2021, 5, 5), "SP"),
        (21, "A@X.com ", None, T(2021, 5, 5), "RJ"),
        (30, "b@x.com", None, None, "SP"),
        (31, "b@x.com", None, T(2022, 1, 1), "SP"),
        (40, "c@x.com", None, None, "SP"),
    ])
    c360 = {r.customer_id: r for r in customers.customer_360(df).collect()}
    assert set(c360) == {11, 20, 31, 40}
    assert c360[11].is_duplicate_email and c360[20].is_duplicate_email and c360[31].is_duplicate_email
    assert not c360[40].is_duplicate_email
    assert c360[20].state == "SP"
    groups = {r.email: (r.customer_count, r.survivor_customer_id) for r in customers.duplicate_email_groups(df).collect()}
    assert groups == {None: (2, 11), "a@x.com": (2, 20), "b@x.com": (2, 31)}


def test_rebuilding_the_master_changes_only_flags(spark):
    df = cust(spark, [(1, "A@x.com", "11987654321", T(2020, 1, 1), "SP"), (2, "a@x.com ", None, T(2021, 1, 1), "SP")])
    once = customers.customer_360(df)
    twice = customers.customer_360(once.drop("is_duplicate_email"))
    assert once.drop("is_duplicate_email").collect() == twice.drop("is_duplicate_email").collect()
    assert [r.is_duplicate_email for r in twice.collect()] == [False]


def test_days_floor_and_zone_independence(spark):
    as_of = ntz_literal(T(2024, 6, 1))
    df = spark.createDataFrame(
        [(T(2024, 6, 1, 6),), (T(2023, 12, 3, 18),), (T(2024, 5, 31, 0, 0, 0, 1),), (None,)], "t timestamp_ntz"
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r.d for r in df.select(days_between("t", as_of).alias("d")).collect()]
            assert got == [-1, 180, 0, None], zone
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on 2024-03-10 does not exist in that zone; the day count must not shift it.
        pairs = spark.createDataFrame(
            [(T(2024, 3, 10, 2, 30), T(2024, 3, 11, 2, 30)), (T(2024, 11, 3, 0, 30), T(2024, 11, 3, 23, 45))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        assert [r.d for r in pairs.select(days_between("a", "b").alias("d")).collect()] == [1, 0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def tx_df(spark, rows):
    full = [(i, cid, t, kind, Decimal(a) if a is not None else None, T(2024, 7, 1)) for i, (cid, t, kind, a) in enumerate(rows)]
    return spark.createDataFrame(full, RAW_SCHEMAS["raw_transactions"])


def test_amount_flag_is_never_null(spark):
    tx = tx_df(spark, [
        (1, T(2024, 1, 1), "purchase", "0.00"),
        (1, T(2024, 1, 1), "purchase", None),
        (1, T(2024, 1, 1), None, "0.00"),
        (1, T(2024, 1, 1), "Purchase", "0.00"),
    ])
    flags = [r.amount_flag for r in facts.flag_zero_purchases(tx).orderBy("transaction_id").collect()]
    assert flags == [True, False, False, False]


def test_service_intervals_cross_midnight(spark):
    tx = tx_df(spark, [
        (1, T(2024, 1, 1, 23), "service", "1"),
        (1, T(2024, 1, 2, 1), "service", "1"),
        (1, T(2024, 1, 2, 1), "service", "1"),
        (1, T(2024, 1, 5, 0), "service", "1"),
        (1, None, "service", "1"),
        (2, T(2024, 1, 1), "service", "1"),
    ])
    avg = {r.customer_id: r.avg_days_between_services for r in features.avg_days_between_services(tx).collect()}
    assert avg == {1: (0 + 0 + 2) / 3}
    gaps = sorted(
        (r.transaction_date, r.previous_service_date, r.gap_days)
        for r in features.service_gaps(tx).where("customer_id = 1").collect()
    )
    assert gaps == [
        (T(2024, 1, 1, 23), None, None),
        (T(2024, 1, 2, 1), T(2024, 1, 1, 23), 0),
        (T(2024, 1, 2, 1), T(2024, 1, 2, 1), 0),
        (T(2024, 1, 5, 0), T(2024, 1, 2, 1), 2),
    ]


def test_response_rate_is_null_without_positive(spark):
    rows = [
        (1, 1, T(2024, 1, 1), "email", 5, "not_interested", 1.0, None, T(2024, 1, 1)),
        (2, 1, T(2024, 1, 2), "email", 5, "Interested", 1.0, None, T(2024, 1, 2)),
        (3, 2, T(2024, 1, 2), "email", 5, "interested", 1.0, None, T(2024, 1, 2)),
        (4, 2, T(2024, 1, 2), "email", None, "interested", 1.0, None, T(2024, 1, 2)),
    ]
    ix = spark.createDataFrame(rows, RAW_SCHEMAS["raw_interactions"])
    got = {r.customer_id: r.campaign_response_rate for r in features.campaign_response_rate(ix).collect()}
    assert got == {1: None, 2: 1.0}


def test_campaign_period_ends_at_midnight(spark):
    campaigns = spark.createDataFrame(
        [(1, "c", "email", T(2024, 3, 1), T(2024, 3, 31)), (2, "d", "sms", T(2024, 3, 1), T(2024, 2, 1))],
        RAW_SCHEMAS["raw_campaigns"],
    )
    rows = [
        (1, 1, T(2024, 3, 31), "email", 1, "interested", 1.0, None, T(2024, 4, 1)),
        (2, 1, T(2024, 3, 31, 9), "email", 1, "interested", 1.0, None, T(2024, 4, 1)),
        (3, 1, None, "email", 1, "interested", 1.0, None, T(2024, 4, 1)),
        (4, 1, T(2024, 3, 2), "email", 2, "interested", 1.0, None, T(2024, 4, 1)),
    ]
    ix = spark.createDataFrame(rows, RAW_SCHEMAS["raw_interactions"])
    got = sorted((r.campaign_id, r.interaction_id) for r in reports.campaign_attribution(campaigns, ix).collect())
    assert got == [(1, 1), (2, None)]
    pct = {r.channel: r.response_rate_pct for r in reports.campaign_channel_response(campaigns, ix).collect()}
    assert pct == {"email": Decimal("100.00"), "sms": None}


def test_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(201, 20000), (1, 8), (1, 3), (2, 3)], "p long, n long")
    got = [r.x for r in df.select(reports.response_rate_pct(F.col("p"), F.col("n")).alias("x")).collect()]
    assert got == [Decimal("1.01"), Decimal("12.50"), Decimal("33.33"), Decimal("66.67")]


def test_every_member_of_a_shared_email_is_flagged(spark):
    from tests.fixtures import golden_tables

    flagged = customers.flag_duplicate_emails(golden_tables(spark)["raw_customers"], hot_key_rows=2)
    got = {r.customer_id: r.is_duplicate_email for r in flagged.collect()}
    assert got == {1: True, 2: True, 3: True, 4: True, 5: False, 6: False, 7: False, 8: False}
    df = cust(spark, [(1, None, None, None, "SP"), (2, None, None, None, "SP"), (3, "x@y", None, None, "SP")])
    got = {r.customer_id: r.is_duplicate_email for r in customers.flag_duplicate_emails(df).collect()}
    assert got == {1: True, 2: True, 3: False}


def test_options_for_null_emails_and_zero_rates(spark):
    import dataclasses

    from crmlens.config import DEFAULT_CONFIG

    df = cust(spark, [(1, None, None, T(2020, 1, 1), "SP"), (2, None, None, T(2019, 1, 1), "SP")])
    keep = dataclasses.replace(DEFAULT_CONFIG, keep_null_emails=True)
    assert sorted(r.customer_id for r in customers.customer_360(df, keep).collect()) == [1, 2]
    rows = [(1, 1, T(2024, 1, 1), "email", 5, "no_answer", 1.0, None, T(2024, 1, 1))]
    ix = spark.createDataFrame(rows, RAW_SCHEMAS["raw_interactions"])
    zero = dataclasses.replace(DEFAULT_CONFIG, zero_rate_without_positive=True)
    assert features.campaign_response_rate(ix, zero).first().campaign_response_rate == 0.0
    assert features.campaign_response_rate(ix).first().campaign_response_rate is None


def test_selectors(spark):
    tx = tx_df(spark, [(1, T(2024, 1, 1), "purchase", "5"), (1, T(2024, 1, 1), "purchase", "0"),
                       (1, T(2024, 1, 1), "service", "5")])
    assert facts.select_transactions(tx, "purchase").count() == 2
    assert facts.select_transactions(tx, "purchase", positive_only=True).count() == 1
    rows = [(1, 1, T(2024, 3, 3), "email", 5, "interested", 1.0, None, T(2024, 1, 1)),
            (2, 1, T(2024, 3, 2), "email", None, "interested", 1.0, None, T(2024, 1, 1))]
    ix = spark.createDataFrame(rows, RAW_SCHEMAS["raw_interactions"])
    assert facts.select_interactions(ix, since=ntz_literal(T(2024, 3, 3))).count() == 1
    assert facts.select_interactions(ix, linked_only=True, outcome="interested").count() == 1


def test_generic_dedup_rank_and_uniqueness(spark):
    from crmlens.operators import audit

    df = spark.createDataFrame(
        [(1, "a", T(2020, 1, 1)), (2, "a", None), (3, "a", T(2020, 1, 1)), (4, None, None)],
        "customer_id long, email string, created_at timestamp_ntz",
    )
    kept = sorted(r.customer_id for r in customers.dedup_keep_earliest(df).collect())
    assert kept == [1, 4]
    totals = spark.createDataFrame([("x", 1, 5), ("x", 2, 5), ("x", 3, 4), ("x", 4, 3), ("y", 5, 1)], "g string, k long, v long")
    ranked = sorted((r.g, r.k, r.rank) for r in reports.rank_within_group(totals, "g", "v", 3).collect())
    assert ranked == [("x", 1, 1), ("x", 2, 1), ("x", 3, 3), ("y", 5, 1)]
    assert audit.check_unique(df, "customer_id").first().passed is True
    assert audit.check_unique(df, "email").first().passed is False


def test_scale_conf_sizes_partitions():
    from crmlens.session import scale_conf

    conf = scale_conf(100 << 40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert int(scale_conf(1 << 30, 64)["spark.sql.shuffle.partitions"]) == 192


def test_null_state_ranks_as_its_own_group_and_empty_evidence_has_no_row(spark):
    master = spark.createDataFrame(
        [(1, None), (2, None), (3, "SP"), (4, "sp")], "customer_id long, state string"
    )
    tx = tx_df(spark, [
        (1, T(2024, 1, 1), "purchase", "10"),
        (2, T(2024, 1, 1), "purchase", "20"),
        (3, T(2024, 1, 1), "purchase", "5"),
        (4, T(2024, 1, 1), "purchase", "7"),
    ])
    got = sorted(
        (r.state or "", r.customer_id, r.rank_in_state) for r in reports.top_customers_per_state(master, tx).collect()
    )
    assert got == [("", 1, 2), ("", 2, 1), ("SP", 3, 1), ("sp", 4, 1)]
    assert reports.top_spender_in_state(master.where("state = 'RJ'"), tx).count() == 0
    empty_rates = spark.createDataFrame([], "channel string, response_rate double")
    assert reports.top_response_channel(empty_rates).count() == 0
