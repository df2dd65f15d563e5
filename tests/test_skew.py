"""The skew-safe join and the day-grain service intervals against brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from crmlens.operators import features, reports
from crmlens.operators.joins import skew_safe_join
from crmlens.sources.tables import RAW_SCHEMAS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_equals_plain_join(spark, how):
    rng = random.Random(7)
    keys = [1] * 300 + [2] * 120 + [None] * 30 + [rng.randint(3, 60) for _ in range(200)]
    left = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, v long")
    right = spark.createDataFrame([(k, f"r{k}") for k in range(1, 40)] + [(None, "null")], "k long, w string")
    expected = sorted(map(tuple, left.join(right, "k", how).collect()), key=repr)
    got = sorted(map(tuple, skew_safe_join(left, right, "k", how, min_rows=100).collect()), key=repr)
    assert got == expected


def brute_force_gaps(rows):
    by_customer: dict[int, list[dt.datetime]] = {}
    for cid, t in rows:
        by_customer.setdefault(cid, []).append(t)
    out = {}
    for cid, times in by_customer.items():
        times.sort()
        gaps = [
            (b - a) // dt.timedelta(days=1) for a, b in zip(times, times[1:])
        ]
        if gaps:
            out[cid] = sum(gaps) / len(gaps)
    return out


def test_day_grain_intervals_match_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2022, 1, 1)
    rows = []
    for cid in range(1, 40):
        for _ in range(rng.randint(1, 25)):
            rows.append((cid, base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 40))))
    rows += [(5, rows[0][1]), (5, rows[0][1])]
    tx = spark.createDataFrame(
        [(i, cid, t, "service", Decimal("1.00"), t) for i, (cid, t) in enumerate(rows)], RAW_SCHEMAS["raw_transactions"]
    )
    got = {r.customer_id: r.avg_days_between_services for r in features.avg_days_between_services(tx).collect()}
    expected = brute_force_gaps(rows)
    assert got.keys() == expected.keys()
    for cid, value in expected.items():
        assert got[cid] == pytest.approx(value)


def test_first_service_after_purchase_hot_customer(spark):
    rng = random.Random(3)
    base = dt.datetime(2020, 1, 1)
    rows = [(1, base, "purchase"), (2, base + dt.timedelta(days=10), "purchase")]
    rows += [(1, base + dt.timedelta(hours=rng.randint(0, 24 * 800)), "service") for _ in range(400)]
    rows += [(2, base + dt.timedelta(hours=rng.randint(0, 24 * 800)), "service") for _ in range(20)]
    tx = spark.createDataFrame(
        [(i, c, t, k, Decimal("1.00"), t) for i, (c, t, k) in enumerate(rows)], RAW_SCHEMAS["raw_transactions"]
    )
    got = {r.customer_id: r.first_service_after_purchase_date
           for r in reports.service_after_first_purchase(tx, hot_key_rows=50).collect()}
    expected = {}
    for cid, fp in ((1, base), (2, base + dt.timedelta(days=10))):
        ok = [t for c, t, k in rows if c == cid and k == "service" and fp < t <= fp + dt.timedelta(days=365)]
        if ok:
            expected[cid] = min(ok)
    assert got == expected


def test_service_gaps_match_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2023, 6, 1)
    rows = []
    for cid in range(1, 15):
        for _ in range(rng.randint(1, 30)):
            rows.append((cid, base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 6))))
    rows += [rows[0], rows[0], rows[3]]
    tx = spark.createDataFrame(
        [(i, cid, t, "service", Decimal("1.00"), t) for i, (cid, t) in enumerate(rows)], RAW_SCHEMAS["raw_transactions"]
    )
    got = [
        (r.customer_id, r.transaction_date, r.previous_service_date, r.gap_days)
        for r in features.service_gaps(tx).collect()
    ]
    expected = []
    by_customer: dict[int, list[dt.datetime]] = {}
    for cid, t in rows:
        by_customer.setdefault(cid, []).append(t)
    for cid, times in by_customer.items():
        times.sort()
        previous = None
        for t in times:
            gap = None if previous is None else (t - previous) // dt.timedelta(days=1)
            expected.append((cid, t, previous, gap))
            previous = t
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
