"""The command line runs the nightly jobs against a folder of raw tables."""

from __future__ import annotations

import shutil

import pytest

from crmlens.__main__ import main
from crmlens.operators.audit import AuditFailed
from crmlens.plans import batch, cleaning, incremental
from crmlens.sources.tables import read_latest


def test_refresh_reports_and_audit(spark, data_root, tmp_path):
    raw = f"{data_root}/sf0.001"
    refined, reports = str(tmp_path / "refined"), str(tmp_path / "reports")
    assert main(["refresh", "--raw", raw, "--out", refined]) == 0
    assert batch.read_refined(spark, refined)["churn_features"].count() > 0
    assert main(["reports", "--raw", raw, "--refined", refined, "--out", reports]) == 0
    assert read_latest(spark, f"{reports}/reports/top_customers_per_state").count() > 0
    assert main(["audit", "--raw", raw, "--refined", refined, "--fail-on-error"]) == 0


def test_audit_can_fail_the_run(spark, data_root, tmp_path):
    # The odd tables hold customers without an email; they collapse into one
    # master row, so the email uniqueness check fails by design.
    raw = f"{data_root}/odd"
    refined = str(tmp_path / "refined")
    main(["refresh", "--raw", raw, "--out", refined])
    with pytest.raises(AuditFailed):
        main(["audit", "--raw", raw, "--refined", refined, "--fail-on-error"])
    assert main(["audit", "--raw", raw, "--refined", refined]) == 0


def test_stream_catch_up_run(spark, data_root, tmp_path):
    source = tmp_path / "arrivals"
    source.mkdir()
    shutil.copy(f"{data_root}/sf0.001/raw_transactions.parquet", source / "part-0.parquet")
    out = str(tmp_path / "out")
    raw = f"{data_root}/sf0.001"
    assert main(["stream", "clean-transactions", "--source", str(source), "--raw", raw, "--out", out, "--once"]) == 0
    assert sorted(map(repr, spark.read.parquet(f"{out}/clean_transactions").collect())) == sorted(
        map(repr, cleaning.clean_transactions(spark, raw).collect())
    )


def test_updates_add_what_arrived_since(spark, data_root, tmp_path):
    raw, out = f"{data_root}/sf0.001", str(tmp_path)
    rows = []
    for until in ("2023-01-01", "2024-02-01T12:00:00"):
        assert main(["update", "--raw", raw, "--out", out, "--until", until, "--as-of", "2024-06-01"]) == 0
        rows.append(incremental.read_refined(spark, out)["clean_interactions"].count())
    assert 0 < rows[0] < rows[1]
