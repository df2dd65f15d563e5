"""Profiles over time against exact counts, and their growth day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crmlens.operators import daily_profile
from crmlens.plans import profiling
from crmlens.sources.tables import read_table


def near(got, exact):
    return abs(got - exact) <= 0.05 * exact


def test_months_equal_exact_counts(spark, data_root):
    raw_dir = f"{data_root}/sf0.01"
    found = {(r.table_name, r.column_name, r.month): r for r in profiling.column_profile_history(spark, raw_dir).collect()}
    n = 0
    for table, columns in (("raw_interactions", ("customer_id", "channel", "notes")), ("raw_transactions", ("transaction_id", "amount"))):
        rows = read_table(spark, raw_dir, table).select(F.trunc("received_at", "month").alias("month"), *columns).toPandas()
        for month, part in rows.groupby("month"):
            for c in columns:
                r = found[table, c, month]
                assert (r.row_count, r.null_count) == (len(part), part[c].isna().sum())
                assert near(r.approx_distinct_count, part[c].nunique()) and near(r.approx_distinct_to_date, rows[rows.month <= month][c].nunique())
        n += rows.month.nunique() * len(read_table(spark, raw_dir, table).columns)
    assert len(found) == n


def test_a_new_day_reads_only_new_rows_and_counts_none_twice(spark, tmp_path):
    # Made-up arrivals: three a day, the last day of the first run goes on in the second.
    at = lambda i: dt.datetime(2024, 1, 1) + dt.timedelta(hours=8 * i)
    facts = lambda numbers: {"facts": spark.createDataFrame([(i, None if i % 2 else "", at(i)) for i in numbers], "id long, note string, received_at timestamp_ntz")}
    path = str(tmp_path / "daily")
    assert daily_profile.read_summaries(spark, path) is None
    daily_profile.add_summaries(spark, facts(range(8)), path)
    for _ in range(2):
        daily_profile.add_summaries(spark, facts(range(6, 15)), path)  # rows of earlier days aren't needed any more
    summaries = daily_profile.read_summaries(spark, path)

    def figures(first, last):
        rows = daily_profile.profile_of_days(summaries, dt.date(2024, 1, first), dt.date(2024, 1, last)).collect()
        return {r.column_name: tuple(r)[2:] for r in rows}

    assert figures(1, 5) == {"id": (15, 0, 15), "note": (15, 7, 1), "received_at": (15, 0, 15)}
    assert figures(2, 3) == {"id": (6, 0, 6), "note": (6, 3, 1), "received_at": (6, 0, 6)}
