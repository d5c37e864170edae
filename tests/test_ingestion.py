"""Tests for ingesting landing files into bronze. The malformed files are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from smeltery.catalog import build_report
from smeltery.jobs import bronze
from smeltery.jobs.incremental import IncrementalSource
from smeltery.jobs.logs import append_log_entry, get_watermark
from smeltery.jobs.run import RunPolicy
from smeltery.operators.schemas import SchemaDriftError
from smeltery.plans.landing_checks import validate_order_files
from smeltery.plans.watermarks import Watermark
from smeltery.sources import archive
from smeltery.sources.csv_files import CsvScan
from smeltery.sources.json_files import read_documents
from smeltery.sources.landing import read_lines
from smeltery.tables import TEXT, build_schema
from tests.comparison import collect_sorted_rows
from tests.sessions import override_conf
from tests.shop import NOW, ORDER_HEADER, PRODUCT_HEADER, make_customer_record

ORDER_CSV_LINE = "O1,C1,P1,2024-12-05,2,5.0,pending"
ARCHIVE_SCHEMA = "file_name string, line_no long, line string"


def make_later_run(run, hours: int = 1):
    return replace(run, run_id=f"after-{hours}", as_of=NOW + timedelta(hours=hours))


def make_product_csv_line(product_id: str, updated_at: str) -> str:
    return f"{product_id},Tray,Kitchen,2.0,S1,{updated_at}"


def count_non_empty_partitions(df) -> int:
    return df.selectExpr("spark_partition_id()").distinct().count()


def get_loaded_product_ids(run) -> list[str]:
    bronze.ingest_products(run)
    return [
        row[0]
        for row in collect_sorted_rows(
            run.warehouse.read("bronze_products", run.run_id)
        )
    ]


def test_small_order_files_are_compacted_on_ingestion(spark, run, landing):
    for day in range(300):
        landing.orders(str(day), ORDER_CSV_LINE)
    assert bronze.ingest_orders(run) == (300, 300, 0)
    data_files = run.warehouse.read("bronze_orders").inputFiles()
    assert len(data_files) <= spark.sparkContext.defaultParallelism


def test_each_file_is_parsed_with_its_own_header(run, landing, caplog):
    landing.orders(
        "1", ORDER_CSV_LINE, "", "O2,C1", "O3,C1,P1,5 Dec,two,free, pending ,surplus"
    )
    header = "Status,status,unit_price,quantity,order_date,product_id,customer_id,order_id,run_id"
    landing.orders(
        "2", '"a,""b""",shipped,1e1,+3,2024-12-06,P2,"",O4,theirs', header=header
    )
    landing.put("orders/returns_1.csv", "not,an,order\n1,2,3\n")

    assert bronze.ingest_orders(run) == (4, 4, 0)
    bronze_df = run.warehouse.read("bronze_orders")
    assert collect_sorted_rows(bronze_df, *ORDER_HEADER.split(","), "source_file") == [
        ("O1", "C1", "P1", date(2024, 12, 5), 2, 5.0, "pending", "orders_1.csv"),
        ("O2", "C1", None, None, None, None, None, "orders_1.csv"),
        ("O3", "C1", "P1", None, None, None, " pending ", "orders_1.csv"),
        ("O4", None, "P2", date(2024, 12, 6), 3, 10.0, "shipped", "orders_2.csv"),
    ]
    extra_values = collect_sorted_rows(
        bronze_df, "Status_extra", "run_id_extra", "run_id", "ingestion_ts"
    )
    assert extra_values[-1] == ('a,"b"', "theirs", "first", NOW)
    assert "extra columns, which are kept: Status, run_id" in caplog.text


def test_ingestion_handles_bom_and_crlf(run, landing):
    landing.put("orders/orders_1.csv", f"\ufeff{ORDER_HEADER}\r\n{ORDER_CSV_LINE}\r\n")
    bronze.ingest_orders(run)
    assert collect_sorted_rows(
        run.warehouse.read("bronze_orders"), "order_id", "status"
    ) == [("O1", "pending")]


def test_file_validation_handles_bom_and_crlf(spark):
    lines = [
        ("orders_1.csv", 1, f"﻿{ORDER_HEADER}\r"),
        ("orders_1.csv", 2, f"{ORDER_CSV_LINE}\r"),
    ]
    validation_df = validate_order_files(spark.createDataFrame(lines, ARCHIVE_SCHEMA))
    assert collect_sorted_rows(validation_df) == [("orders_1.csv", "", "", 1, "ok")]


def test_embedded_carriage_return_does_not_split_row(run, landing):
    landing.orders("1", 'O1,"C\r1",P1,2024-12-05,2,5.0,pending')
    assert bronze.ingest_orders(run) == (1, 1, 0)
    assert collect_sorted_rows(
        run.warehouse.read("bronze_orders"), "customer_id", "quantity"
    ) == [("C\r1", 2)]
    assert collect_sorted_rows(build_report(run, "order_file_check"), "data_lines") == [
        (1,)
    ]


def test_empty_file_fails_with_all_columns_missing(run, landing):
    landing.orders("1", ORDER_CSV_LINE)
    landing.put("orders/orders_2 é.csv", "")
    with pytest.raises(
        SchemaDriftError, match="orders_2 é.csv lacks .*7 missing columns in 1 "
    ):
        bronze.ingest_orders(run)
    verdicts = collect_sorted_rows(
        build_report(run, "order_file_check"), "file_name", "verdict"
    )
    assert verdicts == [("orders_1.csv", "ok"), ("orders_2 é.csv", "stop")]


def test_schema_drift_error_truncates_file_list_and_reports_totals(run, landing):
    for file_index in range(60):
        landing.orders(
            f"{file_index:02}", header=ORDER_HEADER.removesuffix(",unit_price,status")
        )
    with pytest.raises(
        SchemaDriftError, match="49.csv lacks status, unit_price .120 .* 60 files"
    ):
        bronze.ingest_orders(run)


def test_split_file_with_only_blank_lines_adds_no_columns(spark, run, landing):
    landing.orders("1", ORDER_CSV_LINE)
    landing.orders("2", *[" "] * 2_000, header=f"{ORDER_HEADER},never_filled")
    with override_conf(spark, "spark.sql.files.maxPartitionBytes", 1_000):
        bronze.ingest_orders(run)
    assert "never_filled" not in run.warehouse.read("bronze_orders").columns


def test_large_file_is_split_across_partitions_and_only_first_header_is_dropped(
    spark, run, landing
):
    ids = ["order_id" if n % 20 == 0 else f"O{n}" for n in range(400)]
    landing.orders(
        "1", *(ORDER_HEADER.replace("order_id", order_id) for order_id in ids)
    )
    with override_conf(spark, "spark.sql.files.maxPartitionBytes", 4_000):
        bronze.ingest_orders(run)
        assert count_non_empty_partitions(read_lines(spark, [landing.path], "*")) > 5
    bronze_df = run.warehouse.read("bronze_orders")
    assert [row[0] for row in collect_sorted_rows(bronze_df, "order_id")] == sorted(ids)


def test_withhold_policy_skips_and_logs_files_with_missing_columns(run, landing):
    landing.orders("1", ORDER_CSV_LINE)
    landing.orders("2", ORDER_CSV_LINE, header=ORDER_HEADER.replace("quantity", "qty"))
    bronze.ingest_orders(replace(run, policy=RunPolicy(withhold_incomplete_files=True)))
    bronze_df = run.warehouse.read("bronze_orders")
    assert (
        collect_sorted_rows(bronze_df, "source_file") == [("orders_1.csv",)]
        and "qty" not in bronze_df.columns
    )
    rejected_files = collect_sorted_rows(
        run.warehouse.read("rejected_files"), "file_name", "missing_column"
    )
    assert rejected_files == [("orders_2.csv", "quantity")]


def test_customer_ingestion_keeps_new_fields_and_rejects_malformed_files(run, landing):
    address = {"city": "Ulm", "country": "XA", "zip": 89073}
    landing.customers(
        make_customer_record("C1", address=address, vip=True), {"customer_id": "C2"}
    )
    landing.put("customers/cut.json", '[{"customer_id": "C3"}, {"customer_id"')

    assert bronze.ingest_customers(run) == (2, 2, 0)
    bronze_rows = collect_sorted_rows(
        run.warehouse.read("bronze_customers"), "customer_id", "address.zip", "vip"
    )
    assert bronze_rows == [("C1", "89073", "true"), ("C2", None, None)]
    assert collect_sorted_rows(run.warehouse.read("rejected_files"), "file_name") == [
        ("cut.json",)
    ]


def test_json_number_format_is_preserved_and_string_address_becomes_null(run, landing):
    landing.customers(make_customer_record("C1"))
    numeric_fields = (
        '"first_name": 1.50, "last_name": 1e3, "tier": -12345678901234567890.5'
    )
    nested_fields = '"address": {"city": 7.0, "country": " X: 1,"}, "tags": [1.50, "2", {" k": "{"}]'
    string_fields = (
        r'"address": "{\"city\": \"Ulm\"}", "first_name": "\\", "tier": "{1}"'
    )
    landing.put(
        "customers/a", f'[{{"customer_id": "C2", {numeric_fields}, {nested_fields}}}]'
    )
    landing.put("customers/b.JSON", f'[{{"customer_id": "C3", {string_fields}}}]')
    landing.put("customers/empty.json", "")
    landing.put("customers/zero.json", '[{"customer_id": 01}]')

    bronze.ingest_customers(run)
    bronze_df = run.warehouse.read("bronze_customers").filter("customer_id > 'C1'")
    assert collect_sorted_rows(
        bronze_df, "first_name", "last_name", "tier", "address", "tags"
    ) == [
        (
            "1.50",
            "1e3",
            "-12345678901234567890.5",
            ("7.0", " X: 1,"),
            '[1.50,"2",{" k":"{"}]',
        ),
        ("\\", None, "{1}", None, None),
    ]
    unreadable_files = [("empty.json",), ("zero.json",)]
    assert (
        collect_sorted_rows(run.warehouse.read("rejected_files"), "file_name")
        == unreadable_files
    )
    report_df = build_report(run, "customer_field_check")
    assert (
        collect_sorted_rows(report_df.filter("verdict = 'unreadable'"), "file_name")
        == unreadable_files
    )
    assert (
        "address.city"
        in report_df.filter("file_name = 'b.JSON'").first().missing_fields
    )


def test_jsonl_is_split_across_partitions_and_only_malformed_line_is_dropped(
    spark, run, landing
):
    ids = [f"C{n:02}" for n in range(60)]
    lines = [json.dumps(make_customer_record(customer_id)) for customer_id in ids]
    landing.put(
        "customers/all.jsonl", "\n".join([*lines[:30], "", lines[0][:-9], *lines[30:]])
    )
    with override_conf(spark, "spark.sql.files.maxPartitionBytes", 2_000):
        bronze.ingest_customers(run)
        assert count_non_empty_partitions(read_documents(spark, landing.path)) > 3
    bronze_df = run.warehouse.read("bronze_customers")
    assert collect_sorted_rows(bronze_df, "customer_id", "address.city") == [
        (customer_id, "Ulm") for customer_id in ids
    ]
    assert collect_sorted_rows(run.warehouse.read("rejected_files"), "file_name") == [
        ("all.jsonl",)
    ]
    assert collect_sorted_rows(build_report(run, "customer_field_check")) == [
        ("all.jsonl", 60, "", "", "unreadable")
    ]


def test_load_fails_when_required_field_is_missing_from_all_customers(run, landing):
    record = make_customer_record("C1")
    record["e_mail"] = record.pop("email")
    landing.customers(record)
    with pytest.raises(SchemaDriftError, match="snapshot lacks email"):
        bronze.ingest_customers(run)
    assert not run.warehouse.exists("bronze_customers")


def test_loads_only_products_strictly_after_watermark(run, landing):
    landing.products(
        make_product_csv_line("P1", "2025-01-05T08:00:00"),
        make_product_csv_line("undated", ""),
    )
    assert get_loaded_product_ids(run) == ["P1"]
    landing.products(
        make_product_csv_line("at_mark", "2025-01-05T08:00:00"),
        make_product_csv_line("P2", "2025-01-05 08:00:01"),
    )
    assert get_loaded_product_ids(make_later_run(run, 1)) == ["P2"]
    assert get_loaded_product_ids(make_later_run(run, 2)) == []
    watermarks = collect_sorted_rows(
        run.warehouse.read("watermark_log"), "last_watermark"
    )
    assert watermarks == [("2025-01-05 08:00:00",), ("2025-01-05 08:00:01",)]


def test_product_file_is_validated_and_loaded_regardless_of_name(run, landing):
    landing.put(
        "products/all.CSV",
        f"{PRODUCT_HEADER}\n{make_product_csv_line('P1', '2025-01-05 08:00')}",
    )
    assert collect_sorted_rows(build_report(run, "product_file_check"), "verdict") == [
        ("ok",)
    ]
    assert get_loaded_product_ids(run) == ["P1"]


def test_empty_batch_writes_no_files_and_adds_no_columns(run, landing):
    landing.products(
        make_product_csv_line("undated", ",A1"), header=f"{PRODUCT_HEADER},shelf"
    )
    assert bronze.ingest_products(run) == (0, 0, 0)
    bronze_df = run.warehouse.read("bronze_products")
    assert bronze_df.inputFiles() == [] and "shelf" not in bronze_df.columns


def test_incremental_source_prunes_date_partitions_before_watermark(
    spark, run, tmp_path
):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2025-01-02 09:00' AS at, DATE '2025-01-02' AS day"
    )
    df.write.partitionBy("day").parquet(str(tmp_path / "source"))
    (tmp_path / "source/day=2025-01-01").mkdir()
    (tmp_path / "source/day=2025-01-01/broken.parquet").write_text(
        "would fail if it were read"
    )
    source = IncrementalSource("clicks", "clicks", changed_at="at", changed_on="day")
    source_df = spark.read.schema(df.schema).parquet(str(tmp_path / "source"))
    assert (
        source.append_changes(run, source_df, Watermark(datetime(2025, 1, 2, 8), None))
        == 1
    )


@pytest.mark.parametrize("set_back_to", ["2024-01-01T00:00:00", "unreadable"])
def test_manual_watermark_reset_triggers_reload(run, landing, set_back_to):
    landing.products(make_product_csv_line("P1", "2031-01-01T00:00:00"))
    get_loaded_product_ids(run)
    watermark_entry = dict(
        last_watermark=set_back_to, updated_at=NOW + timedelta(days=1)
    )
    append_log_entry(
        run.warehouse, "watermark_log", source_name="products", **watermark_entry
    )
    assert get_loaded_product_ids(make_later_run(run)) == ["P1"]
    assert get_watermark(run.warehouse, "products").value == datetime(2031, 1, 1)


def test_update_time_guard_excludes_future_timestamps_from_watermark(run, landing):
    run = replace(run, policy=RunPolicy(guard_update_times=True))
    invalid_lines = [
        make_product_csv_line("future", "2031-01-01T00:00:00"),
        make_product_csv_line("undated", ""),
    ]
    landing.products(make_product_csv_line("P1", "2025-01-05T08:00:00"), *invalid_lines)
    assert bronze.ingest_products(run) == (3, 3, 2)
    quarantine_df = run.warehouse.read(bronze.PRODUCT_TIME_QUARANTINE)
    assert collect_sorted_rows(quarantine_df, "quarantine_reason") == [
        ("future_updated_at",),
        ("missing_updated_at",),
    ]

    landing.products(make_product_csv_line("P2", "2025-02-01T00:00:00"), *invalid_lines)
    assert get_loaded_product_ids(make_later_run(run)) == ["P2", "future", "undated"]


@pytest.fixture
def unpacked(tmp_path) -> str:
    return str(tmp_path / "unpacked files")


def test_archived_lines_round_trip_with_line_numbers_across_file_splits(
    spark, unpacked
):
    file_names = ("plain.csv", "_hidden", "../out: [é]+%.csv")
    lines = sorted(
        (name, n, f"line {n}" * (n % 3)) for name in file_names for n in range(1, 200)
    )
    archive.write_files(
        archive.build_csv_chunks(spark.createDataFrame(lines, ARCHIVE_SCHEMA)), unpacked
    )
    with override_conf(spark, "spark.sql.files.maxPartitionBytes", 500):
        assert (
            collect_sorted_rows(archive.read_numbered_lines(spark, unpacked)) == lines
        )


def test_large_archived_file_is_written_in_chunks_and_read_as_one_file(spark, unpacked):
    lines = [("a.csv", 1, "id"), *(("a.csv", n, f"{n:02}") for n in range(2, 35))]
    chunks = archive.build_csv_chunks(
        spark.createDataFrame(lines, ARCHIVE_SCHEMA), lines_per_piece=10
    )
    archive.write_files(chunks, unpacked)
    assert len(list(Path(unpacked).glob("*/a.csv"))) == 4
    scan = CsvScan(spark, [unpacked], "*.csv", ["id"])
    records_df = scan.files(scan.headers()).records(
        build_schema(id=TEXT), keep=["file_name"]
    )
    assert collect_sorted_rows(records_df) == [
        (line, name) for name, _, line in lines[1:]
    ]


def test_archived_documents_round_trip_unchanged(spark, unpacked):
    files = [(".a.json", '[\r\n {"name": "Zoë"}\n]'), ("b.json", "not JSON")]
    documents_df = spark.createDataFrame(files, "file_name string, content string")
    archive.write_files(archive.build_document_chunks(documents_df), unpacked)
    assert collect_sorted_rows(read_documents(spark, unpacked)) == files
    with pytest.raises(FileExistsError):
        archive.write_files(archive.build_document_chunks(documents_df), unpacked)
