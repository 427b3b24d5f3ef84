"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from datetime import datetime, timedelta
from functools import partial

import pytest

from lapsewatch.operators.traffic import build_activity_spells
from lapsewatch.plans import scoring
from lapsewatch.plans.features import build_feature_tables
from lapsewatch.plans.ingest import LoadedDelivery, quarantine_table
from lapsewatch.queries import ingestion_sql, streams_sql
from lapsewatch.queries.defaults import SPEC
from lapsewatch.sources import stored
from lapsewatch.sources.pace import TriggerConfig
from lapsewatch.sources.tables import ShopTables
from lapsewatch.streaming.delivery import start_delivery
from lapsewatch.streaming.features import (
    start_customer_scores,
    start_order_features,
    start_purchase_features,
    start_session_features,
)
from lapsewatch.streaming.monitor import start_model_monitor
from lapsewatch.streaming.returns import start_return_matches
from lapsewatch.streaming.traffic import start_activity_periods, start_daily_activity
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    index_by_customer,
    run_duckdb_query,
    append_table_file,
    write_raw_delivery,
    settings,
    stopping_before_finish,
    write_raw_files,
)

ONE_FILE_AT_A_TIME = TriggerConfig(files_per_batch=1)

sessions_job = partial(start_session_features, spec=SPEC)
orders_job = partial(start_order_features, spec=SPEC)


def run_interrupted(spark, tmp_path, start, stop_at: str):
    """Stream shuffled rows in three batches: interrupt the second, add the third, then restart."""
    data_dir = str(tmp_path / "shop")
    output_dir = str(tmp_path / "output")
    tables = generate_edge_case_tables(seed=2)
    append_table_file(data_dir, "customer_accounts", tables.pop("customer_accounts"))

    def write_input_batch(batch_id: int) -> None:
        for table, rows in tables.items():
            append_table_file(data_dir, table, rows[batch_id::3])

    with settings(spark, CLUSTER_LIKE_CONF):
        write_input_batch(0)
        write_input_batch(1)
        with stopping_before_finish(f"output/{stop_at}/version.*batch1"):
            start(spark, data_dir, output_dir, pace=ONE_FILE_AT_A_TIME).finish()
        write_input_batch(2)
        stream = start(spark, data_dir, output_dir, pace=ONE_FILE_AT_A_TIME)
        result_df = stream.finish()
    assert stream.table.last_batch() == 2
    return result_df, data_dir


@pytest.mark.parametrize(
    ("stop_at", "start", "statement"),
    [
        ("session_features", sessions_job, "STREAM_SESSION_FEATURES"),
        ("order_features", orders_job, "STREAM_ORDER_FEATURES"),
        ("order_features/_state/order_history", orders_job, "STREAM_ORDER_FEATURES"),
        ("order_features/_state/order_tally", orders_job, "STREAM_ORDER_FEATURES"),
        ("return_matches", start_return_matches, "STREAM_RETURN_MATCHES"),
        ("return_matches/_state/lines", start_return_matches, "STREAM_RETURN_MATCHES"),
        ("daily_activity", start_daily_activity, "STREAM_DAILY_ACTIVITY"),
        (
            "daily_activity/_state/seen_sessions",
            start_daily_activity,
            "STREAM_DAILY_ACTIVITY",
        ),
        ("model_monitor", start_model_monitor, "STREAM_MODEL_MONITOR"),
    ],
)
def test_restarted_stream_processes_rows_exactly_once(
    spark, tmp_path, stop_at, start, statement
):
    result_df, data_dir = run_interrupted(spark, tmp_path, start, stop_at)
    assert_same_rows(
        result_df, run_duckdb_query(getattr(streams_sql, statement), data_dir)
    )


@pytest.mark.parametrize(
    ("start", "statement"),
    [
        (sessions_job, "STREAM_SESSION_FEATURES"),
        (orders_job, "STREAM_ORDER_FEATURES"),
        (start_return_matches, "STREAM_RETURN_MATCHES"),
        (start_daily_activity, "STREAM_DAILY_ACTIVITY"),
        (start_model_monitor, "STREAM_MODEL_MONITOR"),
    ],
)
def test_small_batches_and_compaction_preserve_results(
    spark, awkward_dir, output_dir, monkeypatch, start, statement
):
    monkeypatch.setattr(stored, "MAX_LIVE_VERSIONS", 1)
    stream = start(spark, awkward_dir, output_dir, pace=ONE_FILE_AT_A_TIME)
    assert_same_rows(
        stream.finish(), run_duckdb_query(getattr(streams_sql, statement), awkward_dir)
    )
    assert len(stream.table.live_folders()) == 1


def test_quarantine_and_ledger_are_compacted(
    spark, awkward_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_LIVE_VERSIONS", 1)
    ledger_df = start_delivery(
        spark, awkward_dir, output_dir, pace=ONE_FILE_AT_A_TIME
    ).finish()
    quarantine = quarantine_table(spark, output_dir)
    assert_same_rows(
        ledger_df, run_duckdb_query(ingestion_sql.DELIVERY_LEDGER, awkward_dir)
    )
    expected_rejects = run_duckdb_query(
        ingestion_sql.QUARANTINE_EXPORT_LINES, awkward_dir
    )
    assert_same_rows(quarantine.read(), expected_rejects)
    assert len(quarantine.live_folders()) == 1


def test_purchase_features_match_batch_after_restart(spark, tmp_path):
    start = partial(start_purchase_features, spec=SPEC)
    result_df, data_dir = run_interrupted(spark, tmp_path, start, "purchase_features")
    expected = run_duckdb_query(streams_sql.STREAM_PURCHASE_FEATURES, data_dir)
    assert_same_rows(result_df.drop("last_batch"), expected)


def test_restarted_delivery_writes_all_outputs_exactly_once(
    spark, tmp_path, output_dir
):
    ledger_df, data_dir = run_interrupted(
        spark, tmp_path, start_delivery, "loaded/return_lines"
    )
    loaded = LoadedDelivery(spark, output_dir)
    for actual_df, statement in [
        (ledger_df, ingestion_sql.DELIVERY_LEDGER),
        (
            quarantine_table(spark, output_dir).read(),
            ingestion_sql.QUARANTINE_EXPORT_LINES,
        ),
        (loaded.accounts, ingestion_sql.SCAN_CUSTOMERS),
        (loaded.receipts, ingestion_sql.SCAN_RECEIPTS),
        (loaded.returns, ingestion_sql.SCAN_RETURNS),
        (loaded.sessions, ingestion_sql.SCAN_SESSIONS),
    ]:
        assert_same_rows(actual_df, run_duckdb_query(statement, data_dir))


def test_raw_files_are_ingested_incrementally(spark, awkward_dir, tmp_path, output_dir):
    lines = generate_edge_case_tables()["export_lines"]
    for is_first in (True, False):
        batch_lines = [
            line for line in lines if (line["file_name"] == "000000_0") == is_first
        ]
        raw_dir = write_raw_files(tmp_path / "raw", batch_lines)
        ledger_df = start_delivery(spark, raw_dir, output_dir).finish()
    # Spark does not list hidden files, so only an archived delivery has ledger entries for them.
    expected_sql = (
        f"FROM ({ingestion_sql.DELIVERY_LEDGER}) WHERE file_name[1] NOT IN ('_', '.')"
    )
    assert_same_rows(ledger_df, run_duckdb_query(expected_sql, awkward_dir))


def test_ingestion_feeds_downstream_stream_with_deduplicated_accounts(
    spark, tmp_path, output_dir
):
    def ingest_and_get_spend(file_name: str, label: int, price: int) -> dict:
        lines = {
            "customer": [f"7|{label}|||||"],
            "receipts": [f"7||||||1|{price}", "broken"],
        }
        raw_dir = write_raw_delivery(tmp_path / "raw", file_name, **lines)
        start_delivery(spark, raw_dir, output_dir).finish()
        return index_by_customer(
            orders_job(spark, output_dir, output_dir).finish(), "sum_orders"
        )

    assert ingest_and_get_spend("000005_0", 1, 20) == {7: 20}
    assert ingest_and_get_spend("000001_0", 2, 5) == {7: 25}
    assert [row[:2] for row in ShopTables(spark, output_dir).accounts.collect()] == [
        (7, 2)
    ]
    assert (
        len(
            {
                row.line_id
                for row in LoadedDelivery(spark, output_dir).receipts.collect()
            }
        )
        == 2
    )
    with pytest.raises(ValueError, match="cannot watch"):
        orders_job(
            spark, output_dir, output_dir, pace=TriggerConfig(interval="1 minute")
        )


def test_activity_spells_are_independent_of_arrival_order(spark, tmp_path):
    periods_df, data_dir = run_interrupted(
        spark, tmp_path, start_activity_periods, "activity_periods"
    )
    expected = run_duckdb_query(streams_sql.STREAM_ACTIVITY_SPELLS, data_dir)
    assert_same_rows(build_activity_spells(periods_df, SPEC.as_of), expected)


def test_late_session_merges_activity_spells_after_replay(spark, tmp_path, output_dir):
    def ingest_and_get_spells(*day_offsets: int) -> list[tuple]:
        start_times = [
            datetime(2016, 1, 1, 12) + timedelta(offset) for offset in day_offsets
        ]
        append_table_file(
            tmp_path,
            "web_sessions",
            [{"customer_id": 1, "start_time": ts} for ts in start_times],
        )
        periods_df = start_activity_periods(spark, str(tmp_path), output_dir).finish()
        return [
            row[3:]
            for row in sorted(build_activity_spells(periods_df, SPEC.as_of).collect())
        ]

    assert ingest_and_get_spells(0, 60) == [(1, True, False), (1, False, True)]
    # Simulate a failure after the table write but before Spark commits the batch to the checkpoint.
    for commit_file in (
        tmp_path / "output/activity_periods/_progress/commits"
    ).iterdir():
        commit_file.unlink()
    assert ingest_and_get_spells(30) == [(3, False, True)]


def test_streaming_scores_match_batch_after_restart(spark, awkward_dir, output_dir):
    build_feature_tables(spark, awkward_dir, output_dir, SPEC, export_text=False)
    scoring.train_model(spark, output_dir, SPEC)
    start = partial(
        start_customer_scores, spark, awkward_dir, output_dir, SPEC, ONE_FILE_AT_A_TIME
    )
    with stopping_before_finish("live_scores/version.*batch1"):
        start().finish()
    batch_df = scoring.score_customers(spark, output_dir).read()
    assert_same_rows(
        start().finish().drop("session_count"), batch_df.drop("missing_features")
    )


@pytest.mark.parametrize("start", [start_daily_activity, start_delivery])
def test_stream_fails_fast_on_missing_input(spark, tmp_path, output_dir, start):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        start(spark, str(tmp_path / "mistyped"), output_dir)


def test_stream_rejects_sink_with_batches_from_another_job(
    spark, awkward_dir, output_dir
):
    stored.StoredTable(spark, f"{output_dir}/model_monitor").add(spark.range(1), 0)
    with pytest.raises(FileExistsError, match="did not write"):
        start_model_monitor(spark, awkward_dir, output_dir)


def test_running_stream_picks_up_new_files(spark, tmp_path, output_dir):
    append_table_file(
        tmp_path, "customer_accounts", [{"customer_id": 1}, {"customer_id": 2}]
    )
    append_table_file(
        tmp_path, "web_sessions", [{"customer_id": 1}, {"customer_id": 2}]
    )
    stream = sessions_job(
        spark, str(tmp_path), output_dir, pace=TriggerConfig(interval="1 second")
    )
    try:
        stream.query.processAllAvailable()
        append_table_file(tmp_path, "web_sessions", [{"customer_id": 1}])
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert sorted(row[:2] for row in stream.table.read().collect()) == [(1, 2), (2, 1)]
    assert stream.table.read_batch(1).count() == 1
