"""Laws the queries must satisfy on the shared test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crmlens.operators import customers, sync
from crmlens.plans import audit, cleaning, features, reports
from crmlens.plans import sync as sync_plans
from crmlens.plans.inputs import raw_inputs


@pytest.fixture(scope="module")
def raw_dir(data_root):
    return f"{data_root}/odd"


def multiset(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_cleaning_loss_adds_up(spark, raw_dir):
    loss = {r.table_name: r for r in cleaning.cleaning_loss_report(spark, raw_dir).collect()}
    for row in loss.values():
        assert row.kept_rows + row.dropped_unknown + row.dropped_dedup_loser == row.raw_rows
    assert loss["raw_interactions"].kept_rows == cleaning.clean_interactions(spark, raw_dir).count()
    assert loss["raw_transactions"].kept_rows == cleaning.clean_transactions(spark, raw_dir).count()


def test_evidence_counts_equal_report_rows(spark, raw_dir):
    converted = audit.converted_customer_count(spark, raw_dir).first().converted_customers
    assert converted == reports.service_after_first_purchase(spark, raw_dir).count()
    inactive = audit.inactive_customer_count(spark, raw_dir).first().inactive_customers
    assert inactive == reports.inactive_customers(spark, raw_dir).count()


def test_duplicate_groups_account_for_removed_rows(spark, raw_dir):
    groups = cleaning.duplicate_email_groups(spark, raw_dir)
    extra = groups.agg(F.sum("customer_count") - F.count(F.lit(1))).first()[0]
    raw = raw_inputs(spark, raw_dir)
    assert extra == raw.customers.count() - raw.c360.count()


def test_master_emails_are_distinct_counting_null_once(spark, raw_dir):
    c360 = cleaning.customer_360(spark, raw_dir)
    assert c360.select("email").distinct().count() == c360.count()


def test_normalisation_is_idempotent(spark, raw_dir):
    raw = raw_inputs(spark, raw_dir)
    once = customers.normalize_contacts(raw.customers)
    twice = customers.normalize_contacts(once)
    assert multiset(once.select("customer_id", "email", "phone")) == multiset(twice.select("customer_id", "email", "phone"))


def test_sync_upsert_is_idempotent_and_keeps_every_id(spark, raw_dir):
    raw = raw_inputs(spark, raw_dir)
    once = sync.customer_sync_upsert(raw.customers, raw.sync)
    again = sync.customer_sync_upsert(once.drop("last_synced_at"), raw.sync)
    assert multiset(once) == multiset(again)
    ids = raw.customers.select("customer_id").union(raw.sync.select("customer_id")).distinct().count()
    assert once.count() == ids


def test_master_after_empty_sync_equals_master(spark, raw_dir):
    raw = raw_inputs(spark, raw_dir)
    rebuilt = sync.customer_360_after_sync(raw.customers, raw.sync.limit(0))
    assert rebuilt.where(F.col("last_synced_at").isNotNull()).count() == 0
    assert multiset(rebuilt.drop("last_synced_at")) == multiset(raw.c360)


def test_shadow_features_restricted_to_survivors_equal_features(spark, raw_dir):
    with_shadows = sync_plans.churn_features_with_shadows(spark, raw_dir)
    official = with_shadows.where(~F.col("is_shadow")).drop("is_shadow")
    assert multiset(official) == multiset(features.churn_features(spark, raw_dir))


def test_results_do_not_depend_on_partitioning(spark, raw_dir):
    raw = raw_inputs(spark, raw_dir)
    expected = multiset(customers.customer_360(raw.customers))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = raw.customers.repartition(7, F.rand(seed=1))
        assert multiset(customers.customer_360(shuffled)) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
