"""Loading headed CSV exports: name binding, NULL tokens, quoting and bad values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from crmlens.plans import conversion
from crmlens.sources import csv as csv_source
from crmlens.sources.csv import csv_headers, export_csv, load_raw_csv_tables, read_csv_table
from crmlens.sources.tables import RAW_SCHEMAS, read_latest, read_table

# Made-up export rows: reordered columns, an extra column, every NULL token,
# a quoted comma, a doubled quote, a line break inside a field and a bad date.
CUSTOMERS_CSV = (
    'segment,email,customer_id,extra,phone,created_at,birth_date,state\n'
    'premium," Ana@Example.com ",1,x,"(11) 98765-4321",2020-01-01 10:00:00,1985-03-02,SP\n'
    'standard,"a,b@x.com",2,,n/a,not a date,1990-01-01, SP\n'
    'fleet,"say ""hi""@x.com",3,y,NA,2021-02-03 04:05:06.123456,,sp\n'
    '"multi\nline",NULL,4,z,#N/A,,1900-01-01,<NA>\n'
)

INTERACTIONS_CSV = (
    "interaction_id,customer_id,interaction_date,channel,campaign_id,outcome,duration_seconds,notes,received_at\n"
    "1,1,2024-01-01 00:00:00,email,,interested,-5,,2024-01-01 00:10:00\n"
    "2,abc,2024-01-02 00:00:00,sms,3,None,NaN,\"note, with comma\",2024-01-02 00:10:00\n"
)

TRANSACTIONS_CSV = (
    "transaction_id,customer_id,transaction_date,transaction_type,amount,received_at\n"
    "1,1,2024-01-01 00:00:00,purchase,100.005,2024-01-01 01:00:00\n"
    "2,1,2024-01-02 00:00:00,service,null,2024-01-02 01:00:00\n"
)


def write(folder, name, text):
    (folder / f"{name}.csv").write_text(text, encoding="utf-8")


def test_binding_tokens_and_types(spark, tmp_path):
    write(tmp_path, "raw_customers", CUSTOMERS_CSV)
    df = read_csv_table(spark, str(tmp_path / "raw_customers.csv"), RAW_SCHEMAS["raw_customers"])
    assert df.columns == [f.name for f in RAW_SCHEMAS["raw_customers"].fields] + ["extra"]
    assert [f.dataType for f in df.schema.fields[:7]] == [f.dataType for f in RAW_SCHEMAS["raw_customers"].fields]
    rows = {r.customer_id: r for r in df.collect()}
    assert rows[1].email == " Ana@Example.com " and rows[1].created_at == dt.datetime(2020, 1, 1, 10)
    assert rows[2].email == "a,b@x.com" and rows[2].phone is None and rows[2].created_at is None
    assert rows[2].state == " SP" and rows[2].extra is None
    assert rows[3].email == 'say "hi"@x.com' and rows[3].created_at == dt.datetime(2021, 2, 3, 4, 5, 6, 123456)
    assert rows[4].segment == "multi\nline" and rows[4].email is None and rows[4].state is None
    assert rows[4].birth_date == dt.date(1900, 1, 1)


def test_profile_after_loading_and_parquet_round_trip(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    write(csv_dir, "raw_customers", CUSTOMERS_CSV)
    write(csv_dir, "raw_interactions", INTERACTIONS_CSV)
    write(csv_dir, "raw_transactions", TRANSACTIONS_CSV)
    profile = {r.table_name: (r.row_count, r.null_cells) for r in conversion.raw_csv_load(spark, str(csv_dir)).collect()}
    assert set(profile) == {"raw_customers", "raw_interactions", "raw_transactions"}
    assert profile["raw_interactions"] == (2, 5)
    assert profile["raw_transactions"] == (2, 1)
    tables = load_raw_csv_tables(spark, str(csv_dir))
    assert tables["raw_transactions"].orderBy("transaction_id").first().amount == Decimal("100.01")
    parquet_dir = str(tmp_path / "parquet")
    counts = {r.table_name: r.row_count for r in conversion.parquet_table_conversion(spark, str(csv_dir), parquet_dir).collect()}
    assert counts == {"raw_customers": 4, "raw_interactions": 2, "raw_transactions": 2}
    for name, df in tables.items():
        back = read_latest(spark, f"{parquet_dir}/{name}.parquet")
        assert back.schema == df.schema
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    conversion.parquet_table_conversion(spark, str(csv_dir), parquet_dir)
    assert read_table(spark, parquet_dir, "raw_customers").count() == 4


def test_missing_required_export_fails(spark, tmp_path):
    write(tmp_path, "raw_customers", CUSTOMERS_CSV)
    write(tmp_path, "raw_transactions", TRANSACTIONS_CSV)
    with pytest.raises(FileNotFoundError):
        load_raw_csv_tables(spark, str(tmp_path))


def test_headers_are_read_by_tasks(spark, tmp_path):
    folder = tmp_path / "some customers.csv"
    folder.mkdir()
    write(folder, "part 1%20", "state,customer_id\n" + "SP,1\n" * 50_000)
    write(folder, "part-2", "customer_id,state\n2,RJ\n")
    write(folder, "part-3", "customer_id,state\n")
    write(folder, "part-4", "")
    headers = csv_headers(spark, str(folder))
    assert {k: len(v) for k, v in headers.items()} == {("state", "customer_id"): 1, ("customer_id", "state"): 2}
    for multi_line in (True, False):
        rows = read_csv_table(spark, str(folder), RAW_SCHEMAS["raw_customers"], multi_line).groupBy("customer_id", "state").count().collect()
        assert sorted(map(tuple, rows)) == [(1, "SP", 50_000), (2, "RJ", 1)]


def test_no_task_reads_a_large_file_whole_for_its_header(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_source, "SPLIT_BYTES", 100_000)
    write(tmp_path, "large", "state,customer_id\n" + "SP,1\n" * 200_000)
    write(tmp_path, "small", "customer_id,state\n2,RJ\n")
    write(tmp_path, "empty", "")
    lines = csv_source.first_lines(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() >= 11
    assert sorted(r.value for r in lines.collect()) == ["customer_id,state", "state,customer_id"]


def test_exports_are_split_into_files_of_bounded_size(spark, tmp_path):
    """Each file is later read by one task, as fields may hold line breaks."""
    rows = spark.range(0, 600_001, 1, 1).selectExpr("id campaign_id", "if(id % 100000 = 0, 'two\nlines', 'x') campaign_name")
    path = str(tmp_path / "raw_campaigns.csv")
    export_csv(rows, path)
    assert len(list((tmp_path / "raw_campaigns.csv").glob("part-*"))) == 3
    back = read_csv_table(spark, path, RAW_SCHEMAS["raw_campaigns"]).select("campaign_id", "campaign_name")
    assert back.count() == 600_001 and back.exceptAll(rows).isEmpty()
