"""Tests for feature values and publishing jobs, using a hand-computed five-customer dataset."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from lapsewatch.operators.examples import labelled_examples
from lapsewatch.operators.orders import order_features
from lapsewatch.plans.features import (
    FEATURE_TABLES,
    PURCHASE_TABLE,
    SESSION_TABLE,
    FeatureStore,
    backfill_snapshots,
    build_feature_tables,
)
from lapsewatch.plans.refresh import PurchaseRefresh, refresh_purchase_features
from lapsewatch.queries import activity, features, features_sql
from lapsewatch.queries.defaults import SPEC
from lapsewatch.schemas import SESSION_COUNTERS
from lapsewatch.sources.text import read_text
from lapsewatch.spec import FeatureSpec
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    index_by_customer,
    run_duckdb_query,
    make_dataframe,
    append_table_file,
    write_raw_delivery,
    rows,
    settings,
    stopping_before_finish,
    write_shop_tables,
)

ACCOUNTS = rows(
    "customer_id churn_label gender date_created year_of_birth premier",
    (1, 1, "M", datetime(2016, 1, 1), 1980, 1),
    (2, 2, "F", datetime(2016, 12, 30, 18), 1995, 6),
    (3, 1, "U", datetime(2017, 1, 1, 6), 2000, 7),
    (4, 2, "F", datetime(2015, 6, 15), 1970, 2),
    (5, None, None, None, None, None),
)
RECEIPTS = rows(
    "customer_id product_id division_id source_id item_qty receipt_id price",
    (1, 11, 4, 1, 2, 100, Decimal("10.00")),
    (1, 12, 5, 1, 1, 100, Decimal("20.00")),
    (1, 11, 4, 2, 3, 101, Decimal("60.00")),
    (2, 13, 7, 4, 1, 200, Decimal("15.50")),
    (4, 14, 9, 5, 1, 400, Decimal("8.00")),
    (4, 15, 6, 3, 2, None, Decimal("5.00")),
    (5, 16, 6, 3, 0, 500, Decimal("0.00")),
)
RETURNS = rows(
    "customer_id product_id source_id receipt_id return_id",
    (1, 11, 10, 100, 7),
    (1, 12, 11, 100, 8),
    (3, 11, 10, 999, 9),
    (4, 99, 10, 400, 4),
)
SESSIONS = [
    {"customer_id": customer_id, **dict.fromkeys(SESSION_COUNTERS, value)}
    for customer_id, value in [
        (1, 0),
        (1, 4),
        (1, None),
        (2, 5),
        (3, -1),
        (3, 0),
        (5, None),
        (9, 3),
    ]
]


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_shop_tables(
        tmp_path_factory.mktemp("shop"),
        customer_accounts=ACCOUNTS,
        receipt_lines=RECEIPTS,
        return_lines=RETURNS,
        web_sessions=SESSIONS,
    )


def test_tenure_rounds_down_and_unknown_categories_set_no_flag(spark, shop_dir):
    df = features.profile_features(spark, shop_dir)
    assert index_by_customer(
        df, "label", "age", "tenure_days", "male", "female", "premier_6"
    ) == {
        1: (0, 37, 366, 1, 0, 0),
        2: (1, 22, 1, 0, 1, 1),
        3: (0, 17, -1, 0, 0, 0),
        4: (1, 47, 566, 0, 1, 0),
        5: (0, None, None, 0, 0, 0),
    }


def test_line_with_null_receipt_id_counts_in_sums_but_not_as_order(spark, shop_dir):
    values = index_by_customer(
        features.order_features(spark, shop_dir), *SPEC.order_features
    )
    assert values[1] == (90, 30, 45, 60, 2, 6, 3, 3, 3, 2, 1, 0, 0, 2, 1, 0, 0)
    assert values[4] == (13, 8, 8, 8, 1, 3, 1, 1, 1, 0, 0, 1, 0, 0, 0, 1, 0)
    assert values[3] == (None,) * 17


def test_mean_of_equal_orders_has_no_rounding_error(spark):
    lines = [
        {"customer_id": 1, "receipt_id": n, "price": Decimal("0.10")} for n in range(3)
    ]
    accounts_df = make_dataframe(spark, "customer_accounts", ACCOUNTS)
    df = order_features(
        accounts_df, make_dataframe(spark, "receipt_lines", lines), SPEC
    )
    assert index_by_customer(df, "min_order", "mean_order", "max_order")[1] == (
        0.1,
        0.1,
        0.1,
    )


def test_computes_original_and_corrected_return_features(spark, shop_dir):
    df = features.return_features(spark, shop_dir)
    assert index_by_customer(df, *df.columns[1:]) == {
        1: (1, 15, 0.4, 1, 90, 2, 3, 2),
        2: (0, 0, 0, 0, 0, 0, 0, 0),
        3: (1, 9, 0, 0, None, 1, 0, None),
        4: (1, 4, 0.75, 0, 0, 1, 3, 0),
        5: (0, 0, 0, 0, None, 0, 0, 0),
    }


def test_null_counters_count_as_sessions_and_negative_counters_as_nonzero(
    spark, shop_dir
):
    df = features.session_features(spark, shop_dir)
    assert index_by_customer(df, *SPEC.session_features[:5]) == {
        1: (3, 0, 2, 4, 1 / 3),
        2: (1, 5, 5, 5, 1),
        3: (2, -1, -0.5, 0, 0.5),
        5: (1, None, None, None, 0),
    }


def test_missing_feature_policy_drops_zero_fills_or_raises(spark, shop_dir):
    df = features.customer_feature_table(spark, shop_dir)
    assert index_by_customer(labelled_examples(df, SPEC.features), "label") == {
        1: 0,
        2: 1,
    }
    zero_filled = index_by_customer(
        labelled_examples(df, SPEC.features, "zero"), "features"
    )
    assert sorted(zero_filled) == [1, 2, 3]
    assert zero_filled[3][10:27] == [0.0] * 17
    with pytest.raises(Exception, match="customer 3 has missing features"):
        labelled_examples(df, SPEC.features, "error").collect()
    assert (
        labelled_examples(df.filter("customer_id != 3"), SPEC.features, "error").count()
        == 2
    )


def test_feature_spec_determines_output_columns(spark, shop_dir):
    spec = replace(
        SPEC, tiers=(7,), divisions=(9,), counters=SESSION_COUNTERS[:1], corrected=True
    )
    df = features.customer_feature_table(spark, shop_dir, spec)
    assert df.columns == ["customer_id", "churn_label", *spec.features]
    assert index_by_customer(df, "premier_7", "corrected_sum_returns")[3] == (1, 1)
    assert len(SPEC.features) == 69
    with pytest.raises(ValueError, match="source_id_1"):
        FeatureSpec(return_sources=(1,))


def test_sorted_accounts_are_ordered_by_customer_id(spark, awkward_dir):
    ids = [
        row.customer_id
        for row in activity.sorted_accounts(spark, awkward_dir).collect()
    ]
    assert ids == sorted(ids)


def test_export_is_sorted_across_part_files_and_round_trips(
    spark, awkward_dir, output_dir
):
    with settings(spark, CLUSTER_LIKE_CONF):
        store = build_feature_tables(spark, awkward_dir, output_dir, SPEC)
    for name in (PURCHASE_TABLE, SESSION_TABLE):
        df, export_dir = store.table(name).read(), store.export(name).latest_folder()
        files = [
            path.read_text().splitlines()
            for path in sorted(Path(export_dir).glob("part-*"))
        ]
        ids = [int(line.split("\t")[0]) for lines in files for line in lines[1:]]
        assert len(files) > 1
        assert all(lines[0].split("\t") == df.columns for lines in files)
        assert ids == sorted(ids)
        assert sorted(read_text(spark, export_dir, df.schema).collect()) == sorted(
            df.collect()
        )


def test_write_mode_applies_to_table_and_export(spark, shop_dir, output_dir):
    def build_and_read_ages(year: int, mode: str) -> tuple[int, int]:
        spec = FeatureSpec(as_of=date(year, 1, 1))
        store = build_feature_tables(
            spark, shop_dir, output_dir, spec, [PURCHASE_TABLE], mode=mode
        )
        table_df = store.table(PURCHASE_TABLE).read()
        export_df = read_text(
            spark, store.export(PURCHASE_TABLE).latest_folder(), table_df.schema
        )
        return (
            index_by_customer(table_df, "age")[1],
            index_by_customer(export_df, "age")[1],
        )

    assert build_and_read_ages(2017, "error") == (37, 37)
    with pytest.raises(FileExistsError):
        build_and_read_ages(2018, "error")
    assert build_and_read_ages(2018, "ignore") == (37, 37)
    assert build_and_read_ages(2018, "overwrite") == (38, 38)


def test_resume_rebuilds_only_tables_with_changed_inputs_or_spec(
    spark, tmp_path, output_dir
):
    input_dir = write_shop_tables(
        tmp_path / "shop", customer_accounts=ACCOUNTS, web_sessions=SESSIONS
    )

    def resume_and_count_versions(spec: FeatureSpec) -> list[int]:
        store = build_feature_tables(spark, input_dir, output_dir, spec, mode="resume")
        return [
            len(store.table(name).superseded_folders()) + 1 for name in FEATURE_TABLES
        ]

    assert resume_and_count_versions(SPEC) == [1, 1]
    assert resume_and_count_versions(SPEC) == [1, 1]
    append_table_file(input_dir, "web_sessions", SESSIONS)
    assert resume_and_count_versions(SPEC) == [1, 2]
    assert resume_and_count_versions(replace(SPEC, as_of=date(2018, 1, 1))) == [2, 3]


def test_resume_detects_input_change_with_same_file_size(spark, tmp_path, output_dir):
    def resume_and_read_labels() -> dict:
        options = {"from_files": True, "export_text": False, "mode": "resume"}
        store = build_feature_tables(
            spark, raw_dir, output_dir, SPEC, [PURCHASE_TABLE], **options
        )
        return index_by_customer(store.table(PURCHASE_TABLE).read(), "churn_label")

    raw_dir = write_raw_delivery(
        tmp_path / "raw", customer=["7|1|||||"], receipts=[""], returns=[""]
    )
    assert resume_and_read_labels() == {7: 1}
    Path(raw_dir, "customer/000000_0").write_text("7\t2\t\t\t\t\t\n")
    assert resume_and_read_labels() == {7: 2}


def test_resume_writes_missing_or_stale_export_without_rebuilding_table(
    spark, shop_dir, output_dir
):
    def build(year: int, **options) -> FeatureStore:
        spec = FeatureSpec(as_of=date(year, 1, 1))
        return build_feature_tables(
            spark, shop_dir, output_dir, spec, [PURCHASE_TABLE], **options
        )

    assert not build(2017, export_text=False).export(PURCHASE_TABLE).exists()
    assert (
        index_by_customer(
            build(2017, mode="resume").read_export(PURCHASE_TABLE), "age"
        )[1]
        == 37
    )
    with stopping_before_finish("purchase_features_text"):
        build(2018)
    store = build(2018, mode="resume")
    assert index_by_customer(store.read_export(PURCHASE_TABLE), "age")[1] == 38
    assert len(store.table(PURCHASE_TABLE).origins()) == 2


def test_reading_stored_features_rejects_mismatched_as_of_date(
    spark, shop_dir, output_dir
):
    build_feature_tables(spark, shop_dir, output_dir, SPEC, export_text=False)
    assert (
        index_by_customer(features.customer_feature_table(spark, output_dir), "age")[1]
        == 37
    )
    with pytest.raises(ValueError, match="as_of=2017-01-01"):
        features.customer_feature_table(
            spark, output_dir, FeatureSpec(as_of=date(2020, 1, 1))
        )


@pytest.mark.parametrize("bad_id", [None, 1])
def test_null_or_duplicate_customer_id_fails_before_publishing(
    spark, tmp_path, output_dir, bad_id
):
    input_dir = write_shop_tables(
        tmp_path / "shop", customer_accounts=[*ACCOUNTS, {"customer_id": bad_id}]
    )
    with pytest.raises(ValueError, match=f"customer_id {bad_id}"):
        build_feature_tables(spark, input_dir, output_dir, SPEC)
    assert not Path(output_dir).exists()


def test_backfill_overwrites_only_requested_snapshot_dates(
    spark, tmp_path, shop_dir, output_dir
):
    def read_snapshot_keys(table) -> list[tuple[int, int]]:
        return sorted(
            (row.snapshot_date.month, row.customer_id) for row in table.read().collect()
        )

    may, june = date(2016, 5, 1), date(2016, 6, 1)
    table = backfill_snapshots(spark, shop_dir, output_dir, [may, june])
    assert read_snapshot_keys(table) == [(5, 1), (5, 4), (6, 1), (6, 4)]

    single_account_dir = write_shop_tables(
        tmp_path / "smaller", customer_accounts=ACCOUNTS[:1]
    )
    table = backfill_snapshots(spark, single_account_dir, output_dir, [may])
    assert read_snapshot_keys(table) == [(5, 1), (6, 1), (6, 4)]
    assert table.superseded_folders() == []

    table = backfill_snapshots(
        spark, write_shop_tables(tmp_path / "none"), output_dir, [june]
    )
    assert read_snapshot_keys(table) == [(5, 1)]
    assert len(table.superseded_folders()) == 1


def test_refresh_upserts_only_affected_customers_and_is_idempotent(spark, output_dir):
    def apply_batch(batch_id: int, receipts: list[dict], returns: list[dict]) -> None:
        PurchaseRefresh(spark, output_dir, SPEC).apply(
            batch_id,
            make_dataframe(spark, "customer_accounts", ACCOUNTS),
            make_dataframe(spark, "receipt_lines", receipts),
            make_dataframe(spark, "return_lines", returns),
        )

    # The first line of receipt 100 arrives late, after both the second line and its own return.
    apply_batch(0, RECEIPTS[1:], RETURNS[:1])
    apply_batch(1, RECEIPTS[:1], [])
    apply_batch(1, RECEIPTS[:1], [])
    with pytest.raises(ValueError, match="batch 2 must be applied before batch 3"):
        apply_batch(3, RECEIPTS, [])
    table = FeatureStore(spark, output_dir).table(PURCHASE_TABLE)
    values = index_by_customer(
        table.read(), "min_order", "receipts_with_returns", "last_batch"
    )
    assert (len(values), values[1], values[2]) == (5, (30, 1, 1), (15.5, 0, 0))
    assert table.read_batch(1).count() == 1


def test_interrupted_refresh_resumes_from_uncommitted_batch(
    spark, small_data_dir, output_dir
):
    def refresh():
        start_dates = [date(2016, 11, 1), date(2016, 12, 1)]
        return refresh_purchase_features(
            spark, small_data_dir, output_dir, SPEC, start_dates
        )

    with stopping_before_finish("output/purchase_features/version.*batch1"):
        refresh()
    assert FeatureStore(spark, output_dir).table(PURCHASE_TABLE).last_batch() == 0
    expected = run_duckdb_query(features_sql.REFRESH_PURCHASE_FEATURES, small_data_dir)
    assert_same_rows(refresh().read(), expected)
