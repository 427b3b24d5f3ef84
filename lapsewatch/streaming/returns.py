"""Streaming join of returns to purchases, regardless of arrival order or delay."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.orders import RECEIPT_KEY
from lapsewatch.operators.returns import LINE_KEY, with_line_key
from lapsewatch.operators.skew import hot_keys, salted_join
from lapsewatch.plans.history import TimeOrderedRows
from lapsewatch.runtime import run_concurrently
from lapsewatch.sources.pace import TriggerConfig
from lapsewatch.sources.stored import StoredTable
from lapsewatch.sources.tables import ShopTables
from lapsewatch.streaming.runner import Stream, held, start

RETURN_PERIOD_DAYS = 60


def start_return_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    period_days: int = RETURN_PERIOD_DAYS,
) -> Stream:
    """Start a stream that appends purchase lines matched to their returns within `period_days`.

    Each match is written exactly once, by the micro-batch in which its second line arrives.
    """
    shop = ShopTables(spark, data_dir)
    matches_table = StoredTable(spark, f"{output_dir}/return_matches")
    history = TimeOrderedRows(matches_table.state("lines"), "day")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with held(batch) as new_df:
            if not matches_table.has_batch(batch_id):
                history_df = history.recall(new_df, RECEIPT_KEY, period_days)
                matches_table.add(
                    _find_new_matches(new_df, history_df, period_days), batch_id
                )
            history.remember(new_df, batch_id)

    common_exprs = (
        *RECEIPT_KEY,
        "product_id",
        "signal_date",
        "unix_date(to_date(signal_date)) AS day",
    )
    purchases_df = shop.stream("receipt_lines", pace).selectExpr(*common_exprs, "price")
    returns_df = (
        shop.stream("return_lines", pace)
        .filter("return_id IS NOT NULL")
        .selectExpr(*common_exprs, "return_id", "item_qty AS returned_qty")
    )
    lines_df = purchases_df.unionByName(returns_df, allowMissingColumns=True)
    return start(
        lines_df.dropna(subset=[*RECEIPT_KEY, "signal_date"]),
        matches_table,
        process_batch,
        pace,
    )


def _find_new_matches(
    new_df: DataFrame, history_df: DataFrame, period_days: int
) -> DataFrame:
    """Return the purchase-return matches that have at least one side in `new_df`."""
    combined_df = new_df.unionByName(history_df)
    hot_purchase_keys, hot_return_keys = run_concurrently(
        new_df.sparkSession,
        [
            partial(hot_keys, select_side(combined_df), LINE_KEY)
            for select_side in (_select_purchases, _returns)
        ],
    )
    join = partial(
        salted_join,
        keys=LINE_KEY,
        hot_left=hot_purchase_keys,
        hot_right=hot_return_keys,
    )
    return (
        join(_select_purchases(new_df), _returns(combined_df))
        .unionByName(join(_select_purchases(history_df), _returns(new_df)))
        .filter(
            f"returned_at BETWEEN bought_at AND bought_at + INTERVAL {period_days:d} DAYS"
        )
        .select(
            *RECEIPT_KEY,
            "product_id",
            "return_id",
            "bought_at",
            "returned_at",
            "price",
            "returned_qty",
        )
    )


def _select_purchases(lines: DataFrame) -> DataFrame:
    return with_line_key(lines.filter("return_id IS NULL")).selectExpr(
        *LINE_KEY, "product_id", "signal_date AS bought_at", "price"
    )


def _returns(lines: DataFrame) -> DataFrame:
    return with_line_key(lines.filter("return_id IS NOT NULL")).selectExpr(
        *LINE_KEY, "return_id", "signal_date AS returned_at", "returned_qty"
    )
