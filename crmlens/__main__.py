"""Command line: run the nightly CRM jobs.

    python -m crmlens refresh  --raw RAW_DIR --out REFINED_DIR
    python -m crmlens update   --raw RAW_DIR --out OUT_DIR --until TIME [--as-of TIME]
    python -m crmlens reports  --raw RAW_DIR --refined REFINED_DIR --out REPORTS_DIR
    python -m crmlens audit    --raw RAW_DIR --refined REFINED_DIR [--fail-on-error]
    python -m crmlens sql      --raw RAW_DIR --refined REFINED_DIR "SELECT ..."
    python -m crmlens convert  --csv CSV_DIR --out PARQUET_DIR
    python -m crmlens stream   JOB --source ARRIVALS_DIR --raw RAW_DIR --out OUT_DIR [--once]

JOB is one of clean-interactions, clean-transactions, test-drive-followups,
shadow-profiles, profile-merge or campaign-response. Without --once the stream keeps
running on a one-minute trigger; with it, it processes what has arrived and
stops. Either way it resumes from OUT_DIR/_checkpoints.

Spark settings come from spark-submit or the environment as usual; the
session also needs spark.checkpoint.dir naming a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from dataclasses import replace

from crmlens.config import DEFAULT_CONFIG
from crmlens.operators.audit import assert_audit
from crmlens.plans import batch, conversion, incremental
from crmlens.session import build_session
from crmlens.streaming import runners

STREAMS = {
    "clean-interactions": runners.start_clean_interactions,
    "clean-transactions": runners.start_clean_transactions,
    "test-drive-followups": runners.start_test_drive_followups,
    "shadow-profiles": runners.start_shadow_profiles,
    "profile-merge": runners.start_profile_merge,
    "campaign-response": runners.start_campaign_response,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crmlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load, profile, clean, build features and write the refined layer")
    refresh.add_argument("--raw", required=True)
    refresh.add_argument("--out", required=True)
    refresh.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    update = sub.add_parser("update", help="add the facts received since the last update and bring the churn features up to date")
    update.add_argument("--raw", required=True)
    update.add_argument("--out", required=True)
    update.add_argument("--until", required=True, type=dt.datetime.fromisoformat, help="take facts received before this time")
    update.add_argument("--as-of", type=dt.datetime.fromisoformat, default=None, help="reference date of the features")
    reports = sub.add_parser("reports", help="run the four reports over the refined layer")
    reports.add_argument("--raw", required=True)
    reports.add_argument("--refined", required=True)
    reports.add_argument("--out", required=True)
    audit = sub.add_parser("audit", help="audit the refined layer")
    audit.add_argument("--raw", required=True)
    audit.add_argument("--refined", required=True)
    audit.add_argument("--fail-on-error", action="store_true")
    sql = sub.add_parser("sql", help="run a SQL query over the raw and refined tables and print its result")
    sql.add_argument("--raw", required=True)
    sql.add_argument("--refined", default=None)
    sql.add_argument("query")
    convert = sub.add_parser("convert", help="convert raw CSV exports to Parquet tables")
    convert.add_argument("--csv", required=True)
    convert.add_argument("--out", required=True)
    convert.add_argument("--single-line", action="store_true", help="no field holds a line break, so large files can be split")
    stream = sub.add_parser("stream", help="run a streaming job over arriving raw fact files")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("--source", required=True)
    stream.add_argument("--raw", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--once", action="store_true")
    stream.add_argument("--files-per-trigger", type=int, default=None)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session("crmlens-" + args.command)
    if args.command == "refresh":
        batch.refresh_refined_layer(spark, args.raw, args.out, fmt=args.format)
    elif args.command == "reports":
        batch.crm_reports_batch(spark, args.raw, args.out, refined_dir=args.refined).show(truncate=False)
    elif args.command == "audit":
        report = batch.crm_output_audit(spark, args.raw, refined_dir=args.refined)
        if args.fail_on_error:
            rows = assert_audit(report)
            spark.createDataFrame(rows, report.schema).show(truncate=False)
        else:
            report.show(truncate=False)
    elif args.command == "sql":
        batch.open_views(spark, args.raw, args.refined)
        spark.sql(args.query).show(truncate=False)
    elif args.command == "update":
        config = replace(DEFAULT_CONFIG, as_of=args.as_of) if args.as_of else DEFAULT_CONFIG
        incremental.add_received_facts(spark, args.raw, args.out, args.until, config)
    elif args.command == "convert":
        conversion.parquet_table_conversion(spark, args.csv, args.out, not args.single_line).show(truncate=False)
    elif args.command == "stream":
        query = STREAMS[args.job](
            spark, args.source, args.raw, args.out, available_now=args.once, files_per_trigger=args.files_per_trigger
        )
        query.awaitTermination()
        runners.release_static()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
