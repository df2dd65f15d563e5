"""Each audit check fails on a table corrupted the way it guards against."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crmlens.operators import audit, customers, facts, features
from tests.fixtures import golden_tables


@pytest.fixture(scope="module")
def outputs(spark):
    t = golden_tables(spark)
    c360 = customers.customer_360(t["raw_customers"])
    ids = customers.survivors(c360)
    ci = facts.clean_interactions(t["raw_interactions"], ids)
    ct = facts.clean_transactions(t["raw_transactions"], ids)
    f = features.churn_features(ids, ci, ct)
    return c360, ci, ct, f


def verdicts(c360, ci, ct, f):
    return {r.check_name: r.passed for r in audit.audit_report(c360, ci, ct, f).collect() if r.passed is not None}


def test_all_pass_on_clean_outputs(outputs):
    assert set(verdicts(*outputs).values()) == {True}


def test_duplicate_email_fails(outputs):
    c360, ci, ct, f = outputs
    bad = c360.unionByName(c360.where("customer_id = 1").withColumn("customer_id", F.lit(100).cast("long")))
    assert verdicts(bad, ci, ct, f)["email_unique"] is False


def test_null_email_fails(outputs):
    c360, ci, ct, f = outputs
    bad = c360.withColumn("email", F.when(F.col("customer_id") == 8, None).otherwise(F.col("email")))
    assert verdicts(bad, ci, ct, f)["email_unique"] is False


def test_orphans_fail(outputs):
    c360, ci, ct, f = outputs
    v = verdicts(c360.where("customer_id <> 6"), ci, ct, f)
    assert v["no_orphan_interactions"] is False and v["no_orphan_transactions"] is False


def test_negative_duration_fails(outputs):
    c360, ci, ct, f = outputs
    bad = ci.withColumn("duration_seconds", F.lit(-1.0))
    assert verdicts(c360, bad, ct, f)["no_negative_durations"] is False


def test_grain_fails(outputs):
    c360, ci, ct, f = outputs
    assert verdicts(c360, ci, ct, f.where("customer_id <> 7"))["feature_grain"] is False


def test_revenue_gap_fails(outputs):
    c360, ci, ct, f = outputs
    bad = f.withColumn("total_revenue", F.col("total_revenue") + F.lit(Decimal("0.01")))
    row = [r for r in audit.reconcile_revenue(bad, ct).collect()][0]
    assert row.passed is False and row.gap == Decimal("0.06")


def test_every_check_runs_after_a_failure(outputs):
    c360, ci, ct, f = outputs
    rows = audit.audit_report(c360.limit(0), ci, ct, f).collect()
    assert len(rows) == 10


def test_assert_audit_raises_on_request(outputs):
    c360, ci, ct, f = outputs
    assert len(audit.assert_audit(audit.audit_report(c360, ci, ct, f))) == 10
    with pytest.raises(audit.AuditFailed):
        audit.assert_audit(audit.audit_report(c360, ci, ct, f.where("customer_id <> 7")))
