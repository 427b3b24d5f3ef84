"""Tests for incremental ingestion and rescoring of raw deliveries. All input is synthetic."""

import pytest

from lapsewatch.plans import scoring
from lapsewatch.plans.deliveries import IncrementalShop
from lapsewatch.queries import features_sql, ingestion_sql, modelling
from lapsewatch.queries.defaults import SPEC
from tests.support import (
    assert_same_rows,
    index_by_customer,
    run_duckdb_query,
    write_raw_delivery,
    stopping_before_finish,
)


def with_delivered_rows(sql: str) -> str:
    """Wrap `sql` in CTEs so that it reads both the stored and the newly delivered rows."""
    ingest_queries = {
        "receipt_lines": ingestion_sql.INGEST_RECEIPT_FILES,
        "return_lines": ingestion_sql.INGEST_RETURN_FILES,
        "web_sessions": ingestion_sql.INGEST_SESSION_FILES,
    }
    merged_queries = {
        table: f"FROM {table} UNION ALL SELECT * EXCLUDE (line_id) FROM ({query})"
        for table, query in ingest_queries.items()
    }
    merged_queries["customer_accounts"] = ingestion_sql.UPSERT_CUSTOMER_ACCOUNTS
    merged_ctes = ", ".join(
        f"all_{table} AS ({query})" for table, query in merged_queries.items()
    )
    alias_ctes = ", ".join(f"{table} AS (FROM all_{table})" for table in merged_queries)
    return f"WITH {merged_ctes} FROM (WITH {alias_ctes} FROM ({sql}))"


def test_deliveries_are_applied_exactly_once_across_failures_and_replays(
    spark, awkward_dir, tmp_path, output_dir
):
    def open_shop() -> IncrementalShop:
        return IncrementalShop(spark, awkward_dir, output_dir, SPEC)

    open_shop().start()
    scoring.train_model(spark, output_dir, SPEC)
    before = index_by_customer(
        scoring.score_customers(spark, output_dir).read(), "probability"
    )
    lines = {"customer": ["777|1|||||"], "receipts": [""], "returns": [""]}
    second_dir = write_raw_delivery(
        tmp_path / "raw", websessions=["777" + "|" * 15], **lines
    )

    for failure_point in (
        "deliveries/loaded/return_lines",
        "output/delivery_scores/version",
    ):
        with stopping_before_finish(failure_point):
            open_shop().apply(awkward_dir)
    with pytest.raises(ValueError, match="must be applied first"):
        open_shop().apply(second_dir)
    scores = open_shop().apply(awkward_dir).read()

    features = run_duckdb_query(
        with_delivered_rows(features_sql.CUSTOMER_FEATURE_TABLE), awkward_dir
    )
    assert_same_rows(open_shop().features.combined(), features)
    returns = run_duckdb_query(with_delivered_rows("FROM return_lines"), awkward_dir)
    assert_same_rows(open_shop().returns, returns)
    rejected = run_duckdb_query(ingestion_sql.QUARANTINE_EXPORT_LINES, awkward_dir)
    assert_same_rows(open_shop().delivered.rejected(), rejected)
    rescored = scoring.score_customers(spark, output_dir).read()
    assert_same_rows(scores.drop("previous_probability"), rescored)
    assert index_by_customer(scores.dropna(), "previous_probability") == before

    after = index_by_customer(scores, "probability")
    open_shop().apply(second_dir)
    latest = index_by_customer(
        open_shop().apply(awkward_dir).read(), "previous_probability", "probability"
    )
    assert latest.pop(777)[0] is None
    assert latest == {customer: (score, score) for customer, score in after.items()}


def test_score_new_delivery_scores_every_merged_account_with_a_session(
    spark, small_data_dir
):
    columns = (
        "customer_id, sum_orders, count_orders, receipts_with_returns, session_count"
    )
    sql = with_delivered_rows(
        f"SELECT {columns} FROM ({features_sql.CUSTOMER_FEATURE_TABLE})"
    )
    scored = modelling.score_new_delivery(spark, small_data_dir).dropna(
        subset="probability"
    )
    assert_same_rows(
        scored.select(*columns.split(", ")), run_duckdb_query(sql, small_data_dir)
    )
