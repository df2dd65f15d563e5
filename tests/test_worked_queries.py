"""Single features, follow-ups, the customer sync and shadow profiles, worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from crmlens.operators import audit, customers, facts, features, followups, reports, sync
from crmlens.plans import batch
from crmlens.sources.tables import RAW_SCHEMAS
from tests.fixtures import d, golden_tables, ts


@pytest.fixture(scope="module")
def tables(spark):
    t = golden_tables(spark)
    t["c360"] = customers.customer_360(t["raw_customers"])
    t["ids"] = customers.survivors(t["c360"])
    t["ci"] = facts.clean_interactions(t["raw_interactions"], t["ids"])
    t["ct"] = facts.clean_transactions(t["raw_transactions"], t["ids"])
    # Made up for the test: customer 1 is delivered twice, 50 is new and 99 was so far known from interactions only.
    t["sync"] = spark.createDataFrame(
        [
            (1, "new@example.com", "11900000000", ts("2020-01-01"), d("1985-03-02"), "RJ", "fleet", ts("2024-06-02")),
            (1, "old@example.com", "11911111111", ts("2020-01-01"), d("1985-03-02"), "MG", "fleet", ts("2024-06-01")),
            (50, "gil@example.com", None, ts("2024-05-01"), None, "SP", "standard", ts("2024-06-01")),
            (99, " HUGO@example.com", "(21) 91234-5678", ts("2024-05-02"), None, "RJ", "premium", ts("2024-06-01")),
        ],
        RAW_SCHEMAS["customer_sync"],
    )
    return t


def test_orphan_interactions(tables):
    orphans = facts.raw_orphan_interactions(tables["raw_interactions"], tables["raw_customers"])
    assert [r.interaction_id for r in orphans.collect()] == [8]


@pytest.mark.parametrize(
    ("feature", "table", "expected"),
    [
        (features.recency_days, "ci", {1: 61, 4: 180, 5: 180, 6: -1}),
        (features.interaction_count_90d, "ci", {1: 3, 6: 1}),
        (features.purchase_count, "ct", {1: 2, 4: 1, 5: 2, 6: 1, 7: 2}),
        (features.days_since_last_purchase, "ct", {1: 31, 4: 517, 5: 458, 6: 486, 7: 458}),
        (features.total_revenue, "ct", {k: Decimal(v) for k, v in {1: 100, 4: 100, 5: 80, 6: 80, 7: 50}.items()}),
        (
            reports.first_purchase,
            "ct",
            {1: ts("2023-01-01"), 4: ts("2023-01-01"), 5: ts("2023-02-01"), 6: ts("2023-02-01"), 7: ts("2023-02-01")},
        ),
    ],
)
def test_single_features(tables, feature, table, expected):
    assert dict(map(tuple, feature(tables[table]).collect())) == expected


def test_has_test_drive(tables):
    got = dict(map(tuple, features.has_test_drive(tables["ids"], tables["ct"]).collect()))
    assert got == {1: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 1}


def test_a_test_drive_delivered_twice_gets_one_followup(tables):
    twice = tables["raw_transactions"].unionByName(tables["raw_transactions"])
    got = [tuple(r) for r in followups.test_drive_followups(twice, tables["c360"]).collect()]
    assert got == [(14, 8, "fabi@example.com", ts("2024-05-20 00:00"), ts("2024-05-20 02:00"))]


def test_latest_sync_record_wins(tables):
    got = {r.customer_id: (r.email, r.state, r.last_synced_at) for r in sync.customer_sync_upsert(tables["raw_customers"], tables["sync"]).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 8, 50, 99]
    assert got[1] == ("new@example.com", "RJ", ts("2024-06-02"))
    assert got[5] == ("caio@example.com", "SP", None)


def test_shadow_profiles_become_official_once_synced(tables):
    shadows = sync.shadow_profiles(tables["raw_interactions"], tables["raw_customers"])
    assert [tuple(r) for r in shadows.collect()] == [(99, ts("2024-05-01"), 1, True)]
    for records, expected in ((tables["sync"], ("hugo@example.com", "21912345678", False)), (tables["sync"].limit(0), (None, None, True))):
        merged = {r.customer_id: r for r in sync.shadow_profile_merge(tables["c360"], shadows, records).collect()}
        assert sorted(merged) == [1, 4, 5, 6, 7, 8, 99]
        assert (merged[99].email, merged[99].phone, merged[99].is_shadow) == expected
        assert merged[1].email == "ana@example.com" and merged[1].is_shadow is False


def test_features_of_shadows(tables):
    got = features.churn_features_with_shadows(
        tables["raw_customers"], tables["ids"], tables["raw_interactions"], tables["raw_transactions"]
    )
    rows = {r.customer_id: tuple(r)[1:] for r in got.collect()}
    assert sorted(rows) == [1, 4, 5, 6, 7, 8, 99]
    assert rows[99] == (31, 1, 1, 517, Decimal("500.00"), 1.0, 0, None, True)
    assert rows[1][-1] is False


def test_audit_report_agrees_with_the_single_checks(spark, data_root, tmp_path):
    batch.refresh_refined_layer(spark, f"{data_root}/odd", f"{tmp_path}/refined")
    t = batch.read_refined(spark, f"{tmp_path}/refined")
    c360, ci, ct, f = (t[name] for name in ("customer_360", "clean_interactions", "clean_transactions", "churn_features"))
    c360 = c360.where("customer_id % 7 <> 0")  # so that there are orphans
    report = {r.check_name: tuple(r)[1:] for r in audit.audit_report(c360, ci, ct, f).collect()}
    single = [
        audit.check_email_unique(c360),
        audit.check_no_orphans(c360, ci, ct),
        audit.check_non_negative_duration(ci),
        audit.check_feature_grain(f, c360),
        audit.reconcile_revenue(f, ct).drop("gap"),
    ]
    expected = {r.check_name: (str(r.observed), str(r.expected), r.passed) for df in single for r in df.collect()}
    evidence = {
        "converted_customers": audit.converted_customer_count(ct),
        "inactive_customers": audit.inactive_customer_count(ci),
        "top_response_channel": reports.top_response_channel(reports.interaction_channel_rates(ci)),
        "top_sp_spender": reports.top_spender_in_state(c360, ct),
    }
    expected |= {name: (str(df.first()[0]), None, None) for name, df in evidence.items()}
    assert report == expected
    assert report["no_orphan_interactions"][2] is False
