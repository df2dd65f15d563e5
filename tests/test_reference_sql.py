"""Every plan with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from crmlens.plans import audit, batch, cleaning, features, profiling, reports, sync
from tests.compare import assert_same

MODULES = (cleaning, features, reports, audit, profiling, sync, batch)
CASES = [
    (module, const[: -len("_SQL")].lower())
    for module in MODULES
    for const in sorted(vars(module))
    if const.endswith("_SQL") and not const.startswith("_")
]
ORDERED = {"inactive_customers": "days_since_last_interaction"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[name for _, name in CASES])
def test_matches_reference_sql(spark, data_root, folder, module, name):
    raw_dir = f"{data_root}/{folder}"
    sql = getattr(module, f"{name.upper()}_SQL")
    df = getattr(module, name)(spark, raw_dir)
    assert_same(df, raw_dir, sql, ordered_by=ORDERED.get(name))
