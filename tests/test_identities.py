"""Customer records of one person. All contacts are made up for the tests."""

from __future__ import annotations

from crmlens.operators.identities import customer_identities


def test_chains_join_and_placeholders_do_not(spark):
    phone = "(11) 9{:04d}-0000".format
    rows = [(i, f"p{i}@x" if i % 2 else f" P{i - 1}@X ", phone(i // 2)) for i in range(1, 41)]  # neighbours share an email or a phone in turn
    rows += [(100 + i, "none@x", "0000") for i in range(11)] + [(200, None, ""), (201, "", None), (202, None, phone(7).replace("-", "."))]
    rows += [(300 + i, "ten@x", None) for i in range(10)]
    found = {r.customer_id: (r.person_id, r.record_count) for r in customer_identities(spark.createDataFrame(rows, "customer_id long, email string, phone string"), hot_key_rows=5).collect()}
    chain = [*range(1, 41), 202]
    assert found == {i: (1, 41) if i in chain else (300, 10) if i >= 300 else (i, 1) for i, _, _ in rows}
