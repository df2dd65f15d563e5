"""Hand-worked results on the golden fixture."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from crmlens.operators import audit, customers, facts, features, reports
from crmlens.operators.profile import quality_report
from tests.fixtures import golden_tables


@pytest.fixture(scope="module")
def golden(spark):
    t = golden_tables(spark)
    c360 = customers.customer_360(t["raw_customers"])
    ids = customers.survivors(c360)
    t["c360"] = c360
    t["ids"] = ids
    t["ci"] = facts.clean_interactions(t["raw_interactions"], ids, hot_key_rows=2)
    t["ct"] = facts.clean_transactions(t["raw_transactions"], ids, hot_key_rows=2)
    return t


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_customer_master(golden):
    c360 = golden["c360"]
    assert rows(c360, "customer_id", "is_duplicate_email") == [
        (1, True), (4, True), (5, False), (6, False), (7, False), (8, False)
    ]
    phones = dict(rows(c360, "customer_id", "phone"))
    assert phones == {1: "11987654321", 4: None, 5: None, 6: "21912345678", 7: "31912345678", 8: None}


def test_clean_facts(golden):
    ci = golden["ci"]
    assert rows(ci, "interaction_id") == [(1,), (2,), (3,), (5,), (6,), (7,)]
    durations = dict(rows(ci, "interaction_id", "duration_seconds"))
    assert durations[2] is None and durations[3] == 0.0
    ct = golden["ct"]
    assert ct.count() == 13
    flags = [r.amount_flag for r in ct.collect()]
    assert flags.count(True) == 1 and None not in flags


def test_churn_features(golden):
    f = features.churn_features(golden["ids"], golden["ci"], golden["ct"])
    got = {r.customer_id: tuple(r)[1:] for r in f.collect()}
    assert got == {
        1: (61, 3, 2, 31, Decimal("100.00"), pytest.approx(2 / 3), 0, 187.5),
        4: (180, 0, 1, 517, Decimal("100.00"), None, 0, None),
        5: (180, 0, 2, 458, Decimal("80.00"), None, 0, None),
        6: (-1, 1, 1, 486, Decimal("80.00"), None, 0, None),
        7: (None, 0, 2, 458, Decimal("50.00"), None, 0, None),
        8: (None, 0, 0, None, Decimal("0.00"), None, 1, None),
    }


def test_reports(golden):
    ct, ci, c360 = golden["ct"], golden["ci"], golden["c360"]
    converted = reports.service_after_first_purchase(ct, hot_key_rows=2).collect()
    assert [tuple(r) for r in converted] == [(1, dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1))]
    channels = rows(
        reports.campaign_channel_response(golden["raw_campaigns"], ci),
        "channel", "campaigns_in_channel", "total_linked_interactions", "positive_responses", "response_rate_pct",
    )
    assert channels == [("email", 2, 2, 1, Decimal("50.00")), ("print", 1, 0, 0, None), ("sms", 1, 1, 0, Decimal("0.00"))]
    inactive = reports.inactive_customers(c360, ci).collect()
    assert [tuple(r) for r in inactive] == [(5, "fleet", 180)]
    top = rows(reports.top_customers_per_state(c360, ct), "state", "customer_id", "total_purchase_amount", "rank_in_state")
    assert top == [
        ("SP", 1, Decimal("100.00"), 1),
        ("SP", 4, Decimal("100.00"), 1),
        ("SP", 5, Decimal("80.00"), 3),
        ("SP", 6, Decimal("80.00"), 3),
    ]


def test_audit(golden):
    f = features.churn_features(golden["ids"], golden["ci"], golden["ct"])
    report = {r.check_name: r for r in audit.audit_report(golden["c360"], golden["ci"], golden["ct"], f).collect()}
    for name in ("email_unique", "no_orphan_interactions", "no_orphan_transactions", "no_negative_durations",
                 "feature_grain", "revenue_reconciles"):
        assert report[name].passed is True, name
    assert report["revenue_reconciles"].observed == "410.00"
    assert report["converted_customers"].observed == "1"
    assert report["top_response_channel"].observed == "email"
    assert report["inactive_customers"].observed == "1"
    assert report["top_sp_spender"].observed == "1"
    rates = dict(rows(reports.interaction_channel_rates(golden["ci"]), "channel", "response_rate"))
    assert rates == {"email": 1.0, "phone": 0.0, "sms": 0.0}


def test_quality_report(golden):
    t = {k: golden[k] for k in ("raw_customers", "raw_interactions", "raw_transactions", "raw_campaigns")}
    t["raw_interactions"] = t["raw_interactions"].drop("notes", "received_at")
    t["raw_transactions"] = t["raw_transactions"].drop("transaction_id", "received_at")
    t["raw_campaigns"] = t["raw_campaigns"].drop("campaign_name")
    got = rows(quality_report(t), "table_name", "row_count", "null_cells", "orphan_rows")
    assert got == [
        ("raw_campaigns", 4, 0, None),
        ("raw_customers", 8, 4, None),
        ("raw_interactions", 8, 4, 1),
        ("raw_transactions", 15, 1, None),
    ]
