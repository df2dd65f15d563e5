"""Approximate distinct counts stay within 5% of the exact profile."""

from __future__ import annotations

from crmlens.operators import profile
from crmlens.plans import profiling


def test_approx_profile_close_to_exact(spark, data_root):
    raw_dir = f"{data_root}/sf0.01"
    exact = {(r.table_name, r.column_name): r for r in profiling.column_profile(spark, raw_dir).collect()}
    approx = {(r.table_name, r.column_name): r for r in profiling.approx_column_profile(spark, raw_dir).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert (a.row_count, a.null_count) == (e.row_count, e.null_count)
        assert abs(a.approx_distinct_count - e.distinct_count) <= 0.05 * e.distinct_count, key


def test_empty_and_all_null_columns_give_zero(spark):
    from crmlens.operators.profile import approx_column_profile, column_profile

    df = spark.createDataFrame([(1, None, None), (2, None, None)], "a long, b string, c double")
    for profile, column in ((approx_column_profile, "approx_distinct_count"), (column_profile, "distinct_count")):
        got = {r.column_name: (r.row_count, r.null_count, r[column]) for r in profile({"t": df}).collect()}
        assert got == {"a": (2, 0, 2), "b": (2, 2, 0), "c": (2, 2, 0)}
        empty = {r.column_name: r[column] for r in profile({"t": df.limit(0)}).collect()}
        assert empty == {"a": 0, "b": 0, "c": 0}


def test_exact_profile_groups_each_column_alone(spark):
    nan = float("nan")
    rows = [(1, 0.0, "a"), (1, -0.0, "A"), (None, nan, ""), (2, nan, None), (2, None, None)]
    df = spark.createDataFrame(rows, "id long, x double, s string")
    found = profile.column_profile({"t": df, "none": df.limit(0)})
    expected = {("t", "id"): (5, 1, 2), ("t", "x"): (5, 1, 2), ("t", "s"): (5, 2, 3), **{("none", c): (0, 0, 0) for c in df.columns}}
    assert {(r.table_name, r.column_name): (r.row_count, r.null_count, r.distinct_count) for r in found.collect()} == expected
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()  # no copy of every row for every column
