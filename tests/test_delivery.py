"""Tests for ingesting raw files from disk. All lines, including malformed ones, are synthetic."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, IntegerType, LongType, TimestampNTZType

from lapsewatch.functions import fields
from lapsewatch.functions.digests import row_digest
from lapsewatch.operators.inference import parse_with_inferred_types
from lapsewatch.plans.ingest import load_delivery, quarantine_delivery, upsert_accounts
from lapsewatch.plans.undeclared import load_files_with_inferred_schema, inferred_table
from lapsewatch.queries import ingestion, ingestion_sql
from lapsewatch.runtime import create_literal_df
from lapsewatch.sources.delivery import (
    CUSTOMER_FEED,
    FEEDS,
    IDS_PER_FILE,
    RECEIPT_FEED,
    RETURN_FEED,
    read_feed,
)
from lapsewatch.sources.stored import StoredTable
from lapsewatch.sources.tables import ShopTables
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    index_by_customer,
    run_duckdb_query,
    write_raw_delivery,
    settings,
    stopping_before_finish,
    write_raw_files,
)


def files(tmp_path, folder: str, lines_by_file: dict[str, list[str]]) -> str:
    lines = [
        {"folder": folder, "file_name": file_name, "line_text": line.replace("|", "\t")}
        for file_name, file_lines in lines_by_file.items()
        for line in file_lines
    ]
    return write_raw_files(tmp_path / "raw files", lines)


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            IntegerType(),
            {"007": 7, "-0": 0, "-2147483648": -(2**31)},
            ["+7", " 7", "7 ", "7\n", "7.0", "1e3", "٣", "-", "2147483648"],
        ),
        (LongType(), {"9223372036854775807": 2**63 - 1}, ["9223372036854775808"]),
        (
            DecimalType(18, 2),
            {"5": Decimal(5), "-0.5": Decimal("-0.5"), "9" * 16: Decimal("9" * 16)},
            ["5.", ".5", "5.005", "5,00", "1e2", "1" + "0" * 16],
        ),
        (
            TimestampNTZType(),
            {
                "2016-02-29": datetime(2016, 2, 29),
                "2016-10-16T00:30:00": datetime(2016, 10, 16, 0, 30),
                "2016-01-01 23:59:59.25": datetime(2016, 1, 1, 23, 59, 59, 250_000),
            },
            [
                "2015-02-29",
                "2016-1-1",
                "2016-01",
                "2016-01-01 10:00",
                "2016-01-01T10:00:00Z",
            ],
        ),
    ],
    ids=str,
)
def test_parse_accepts_only_strictly_formatted_values(
    spark, kind, readable, unreadable
):
    df = create_literal_df(
        spark, [(text,) for text in [*readable, *unreadable]], "text string"
    )
    parsed = dict(df.selectExpr("text", fields.parse("text", kind)).collect())
    assert parsed == {**readable, **dict.fromkeys(unreadable)}


def test_raw_file_load_matches_archived_export_lines(
    spark, awkward_dir, tmp_path, output_dir
):
    raw_dir = write_raw_files(
        tmp_path / "raw files", generate_edge_case_tables()["export_lines"]
    )
    loaded = load_delivery(spark, raw_dir, output_dir)
    for actual, sql in [
        (loaded.receipts, ingestion_sql.INGEST_RECEIPT_FILES),
        (loaded.returns, ingestion_sql.INGEST_RETURN_FILES),
        (loaded.sessions, ingestion_sql.INGEST_SESSION_FILES),
        (loaded.rejected(), ingestion_sql.QUARANTINE_EXPORT_LINES),
    ]:
        expected = run_duckdb_query(sql, awkward_dir).drop_columns("line_id")
        assert_same_rows(actual.drop("line_id"), expected)
    assert (
        loaded.sessions.select("line_id").distinct().count() == loaded.sessions.count()
    )


def test_deduplication_keeps_last_line_of_last_file_across_splits(
    spark, tmp_path, output_dir
):
    def make_account_lines(years: range) -> list[str]:
        return [
            f"{customer}|1|F|GB|2016-01-01|{year}|1"
            for year in years
            for customer in (1, 2)
        ]

    raw_dir = files(
        tmp_path,
        "customer",
        {
            "000001_0": [
                *make_account_lines(range(400, 500)),
                r"2|\N|||||",
                "1|broken",
            ],
            "000000_0": make_account_lines(range(400)),
            "day=1/000002_0": make_account_lines(range(900, 901)),
        },
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        loaded = load_delivery(spark, f"file://{raw_dir}", output_dir, [CUSTOMER_FEED])
    assert index_by_customer(loaded.accounts, "year_of_birth") == {1: 499, 2: None}


def test_file_pattern_and_null_token_are_configurable(spark, tmp_path, output_dir):
    raw_dir = files(
        tmp_path,
        "returns",
        {
            "000000_0": ["1|||||||||"],
            "a.tsv": ['2|NA|||||||\\N|a "b\rc \r'],
            "_b.tsv": ["3|||||||||"],
        },
    )
    feed = replace(RETURN_FEED, file_pattern="*.tsv", null_token="NA")
    returns = load_delivery(spark, raw_dir, output_dir, [feed]).returns
    assert index_by_customer(
        returns, "product_id", "return_action", "return_reason"
    ) == {2: (None, r"\N", 'a "b\rc ')}


def test_load_exceeding_reject_threshold_preserves_previous_table(
    spark, tmp_path, output_dir
):
    feed = replace(RECEIPT_FEED, max_rejected_share=0.5)
    raw_dir = files(tmp_path, "receipts", {"000000_0": ["1|||||||", "broken"]})
    loaded = load_delivery(spark, raw_dir, output_dir, [feed])
    files(tmp_path, "receipts", {"000001_0": ["2|||||||", "broken", "broken"]})
    with pytest.raises(ValueError, match="3 of 5 lines"):
        load_delivery(spark, raw_dir, output_dir, [feed])
    assert [row.customer_id for row in loaded.receipts.collect()] == [1]


def test_files_not_matching_pattern_are_never_opened(spark, tmp_path):
    raw_dir = files(
        tmp_path, "receipts", {"000000_0": ["1|||||||"], "corrupt.gz": ["not gzip"]}
    )
    assert read_feed(spark, raw_dir, RECEIPT_FEED).count() == 1


def test_schema_inference_widens_types_to_fit_all_values(spark, tmp_path):
    lines = [
        "1|11|4|x|1|2016-01-01||5",
        "2|12|4.5|1|1|2016-01-02T10:00:00|\\N|0.25",
        "3|cut short",
    ]
    raw_dir = files(tmp_path, "receipts", {"000000_0": lines})
    parsed = parse_with_inferred_types(
        read_feed(spark, raw_dir, RECEIPT_FEED), list("abcdefgh")
    )
    assert " ".join(data_type for _, data_type in parsed.dtypes[:8]) == (
        "bigint bigint double string bigint timestamp_ntz string double"
    )
    assert sorted(parsed.drop("line_id", "file_name").collect()) == [
        (1, 11, 4.0, "x", 1, datetime(2016, 1, 1), None, 5.0, False, None),
        (2, 12, 4.5, "1", 1, datetime(2016, 1, 2, 10), None, 0.25, False, None),
        (3, *[None] * 7, True, "3\tcut short"),
    ]


def test_scan_with_inferred_schema_preserves_all_rows_and_values(spark, awkward_dir):
    counts = run_duckdb_query(
        ingestion_sql.INFER_EXPORT_SCHEMA, awkward_dir
    ).to_pandas()
    counts = counts[counts.folder == "receipts"].set_index("column_name")
    non_null_counts = (
        counts.filter(like="_fields").drop(columns="null_fields").sum(axis=1)
    )
    parsed = ingestion.scan_receipts_by_inferred_types(spark, awkward_dir).toPandas()
    assert (
        parsed[~parsed.is_misfit][non_null_counts.index].count().to_dict()
        == non_null_counts.to_dict()
    )
    assert parsed.is_misfit.any()
    assert len(parsed) == read_feed(spark, awkward_dir, RECEIPT_FEED).count()


def test_loads_directory_or_file_with_merged_inferred_schema(
    spark, tmp_path, output_dir
):
    content = {
        "a.tsv": ["1|2016-01-01", "2|", "stray"],
        "old/b.tsv": ["2.5|x"],
        "c.bak": ["x"] * 9,
    }
    input_dir = files(tmp_path, "50% off", content) + "/50% off"
    report = load_files_with_inferred_schema(spark, input_dir, output_dir, "*.tsv")
    assert sorted(row[1:10] for row in report.collect()) == [
        ("a.tsv", 1, 3, 1, 0, "bigint", "double", 1, 2),
        ("a.tsv", 2, 3, 1, 1, "timestamp", "string", None, None),
        ("old/b.tsv", 1, 1, 0, 0, "double", "double", 2.5, 2.5),
        ("old/b.tsv", 2, 1, 0, 0, "string", "string", None, None),
    ]
    stored = inferred_table(spark, output_dir, "50% off").read().orderBy("line_id")
    assert stored.select("field_1", "line_text").collect() == [
        (1, None),
        (2, None),
        (None, "stray"),
        (2.5, None),
    ]

    load_files_with_inferred_schema(
        spark, f"{input_dir}/a.tsv", output_dir, names=["only word"]
    )
    stored = inferred_table(spark, output_dir, "a.tsv").read()
    malformed_flags = dict(stored.select("only word", "is_misfit").collect())
    assert malformed_flags == {"1": True, "2": True, "stray": False}


def test_dates_are_parsed_with_first_format_that_yields_a_valid_date(
    spark, tmp_path, output_dir
):
    dates = ["03/04/2016 10:00:00", "13/04/2016", "04/04/2016", "20160229"]
    dates += ["2016-01-01", "31/02/2016", ""]
    raw_dir = write_raw_delivery(
        tmp_path / "raw", receipts=[f"1|||||{date}||" for date in dates]
    )
    feed = replace(RECEIPT_FEED, date_formats=("MM/dd/yyyy", "dd/MM/yyyy", "yyyyMMdd"))
    parsed_dates = load_delivery(spark, raw_dir, output_dir, [feed]).date_readings(
        [feed]
    )
    assert [row[2:] for row in sorted(parsed_dates.collect())] == [
        (0, datetime(2016, 3, 4, 10), True, None),
        (1, datetime(2016, 4, 13), False, None),
        (0, datetime(2016, 4, 4), False, None),
        (2, datetime(2016, 2, 29), False, None),
        *[(None, None, None, "bad_value")] * 2,
        (None, None, None, None),
    ]
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        fields.normalize_date_sql("text", "yy-MM-dd")


@pytest.mark.parametrize("split_bytes", [300, 10**8])
def test_line_ids_are_unique_and_encode_line_number(
    spark, tmp_path, output_dir, split_bytes
):
    lines = {
        feed.folder: [f"line {number}" for number in range(1, 101)] for feed in FEEDS
    }
    for file_name in ("000000_0", "000001_0"):
        raw_dir = write_raw_delivery(tmp_path / "raw", file_name, **lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        rejected = quarantine_delivery(spark, raw_dir, output_dir).read().collect()
    assert len({row.line_id for row in rejected}) == 800
    assert all(
        row.line_text == f"line {row.line_id % IDS_PER_FILE}" for row in rejected
    )
    assert {row.line_id // IDS_PER_FILE for row in rejected} == {
        11,
        12,
        13,
        14,
        21,
        22,
        23,
        24,
    }


def test_account_upsert_is_atomic_and_idempotent(spark, awkward_dir, output_dir):
    with stopping_before_finish("output/customer_accounts/version=00000002"):
        upsert_accounts(spark, awkward_dir, output_dir)
    stored = StoredTable(spark, f"{output_dir}/customer_accounts")
    assert_same_rows(
        stored.read(), run_duckdb_query("FROM customer_accounts", awkward_dir)
    )

    merged = upsert_accounts(spark, awkward_dir, output_dir).read()
    assert_same_rows(
        merged, run_duckdb_query(ingestion_sql.UPSERT_CUSTOMER_ACCOUNTS, awkward_dir)
    )

    rerun = upsert_accounts(spark, awkward_dir, output_dir).read()
    assert_same_rows(rerun.drop("merge_action"), merged.drop("merge_action"))
    assert set(index_by_customer(rerun, "merge_action").values()) == {
        "kept",
        "unchanged",
    }


def test_shop_tables_reads_loaded_and_merged_tables_from_output_dir(
    spark, awkward_dir, output_dir
):
    loaded = load_delivery(
        spark, awkward_dir, output_dir, [CUSTOMER_FEED, RECEIPT_FEED]
    )
    shop = ShopTables(spark, output_dir)
    assert_same_rows(shop.receipts, loaded.receipts.drop("line_id"))
    assert_same_rows(shop.accounts, loaded.accounts.drop("line_id"))
    merged = upsert_accounts(spark, awkward_dir, output_dir).read()
    assert_same_rows(shop.accounts, merged.drop("merge_action"))


def test_distinct_rows_have_distinct_digests(spark):
    pairs = [
        (None, ""),
        ("", None),
        ("", ""),
        (None, None),
        ("a,", "b"),
        ("a", ",b"),
        ("0:", None),
    ]
    df = create_literal_df(spark, pairs * 2, "a string, b string")
    assert df.select(row_digest(df.schema)).distinct().count() == len(pairs)
