"""Streaming jobs that incrementally update per-customer features and scores.

Lifetime features must include all late-arriving data, so there is no watermark.
"""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.feature_table import combine_features
from lapsewatch.operators.narrowing import build_key_filter
from lapsewatch.operators.sessions import compute_session_statistics
from lapsewatch.plans.features import (
    PURCHASE_TABLE,
    SESSION_TABLE,
    FeatureStore,
    prepare_incremental_write,
)
from lapsewatch.plans.refresh import PurchaseRefresh
from lapsewatch.plans.scoring import load_model
from lapsewatch.plans.tallies import OrderAggregate
from lapsewatch.sources.pace import TriggerConfig
from lapsewatch.sources.stored import StoredTable
from lapsewatch.sources.tables import ShopTables
from lapsewatch.spec import ORDER_SETTINGS, SESSION_SETTINGS, FeatureSpec
from lapsewatch.streaming.runner import Stream, held, start, start_upserts


def start_session_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    spec: FeatureSpec,
    pace: TriggerConfig = TriggerConfig(),
) -> Stream:
    """Maintain the session features used for training. Streaming state is one row per visitor."""
    shop = ShopTables(spark, data_dir)

    def filter_known_customers(updates: DataFrame) -> DataFrame:
        accounts = shop.accounts.transform(
            build_key_filter(updates.select("customer_id"))
        )
        return updates.join(accounts, "customer_id", "left_semi")

    statistics = compute_session_statistics(shop.stream("web_sessions", pace), spec)
    table = prepare_incremental_write(
        FeatureStore(spark, output_dir).table(SESSION_TABLE), spec, SESSION_SETTINGS
    )
    return start_upserts(statistics, table, pace, filter_known_customers)


def start_customer_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    spec: FeatureSpec,
    pace: TriggerConfig = TriggerConfig(),
) -> Stream:
    """Rescore customers whenever new sessions change their session features.

    Uses the saved model and the stored purchase features in `output_dir`, without retraining.
    """
    model = load_model(spark, output_dir)
    purchase_table = FeatureStore(spark, output_dir).table(PURCHASE_TABLE)

    def rescore(updates: DataFrame) -> DataFrame:
        purchase_df = purchase_table.read().transform(
            build_key_filter(updates.select("customer_id"))
        )
        features = combine_features(purchase_df, updates)
        return model.score_table(features, "session_count").drop("missing_features")

    sessions = ShopTables(spark, data_dir).stream("web_sessions", pace)
    scores_table = StoredTable(spark, f"{output_dir}/live_scores", key=["customer_id"])
    return start_upserts(
        compute_session_statistics(sessions, spec), scores_table, pace, rescore
    )


def start_purchase_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    spec: FeatureSpec,
    pace: TriggerConfig = TriggerConfig(),
) -> Stream:
    """Maintain the purchase features used for training, refreshing them on each micro-batch."""
    shop = ShopTables(spark, data_dir)
    refresh = PurchaseRefresh(spark, output_dir, spec)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df) as lines:
            receipt_lines = lines.filter("NOT is_return")
            return_lines = lines.filter("is_return")
            refresh.apply(batch_id, shop.accounts, receipt_lines, return_lines)

    receipts = shop.stream("receipt_lines", pace)
    returns = shop.stream("return_lines", pace)
    lines = (
        receipts.selectExpr("*", "false AS is_return")
        .unionByName(
            returns.selectExpr("*", "true AS is_return"), allowMissingColumns=True
        )
        .drop("signal_date", "return_action", "return_reason")
    )
    return start(lines, refresh.features, process_batch, pace)


def start_order_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    spec: FeatureSpec,
    pace: TriggerConfig = TriggerConfig(),
) -> Stream:
    """Maintain the order features, allowing a receipt's lines to span micro-batches.

    A late line changes its receipt's total, and a streaming minimum cannot retract the old value.
    Each batch is therefore merged into a stored aggregate that tracks the previous receipt totals.
    """
    shop = ShopTables(spark, data_dir)
    features = StoredTable(spark, f"{output_dir}/order_features", key=["customer_id"])
    features = prepare_incremental_write(features, spec, ORDER_SETTINGS)
    order_aggregate = OrderAggregate(features, spec)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not features.has_batch(batch_id):
            order_aggregate.apply(batch_id, batch_df)
            key_filter = build_key_filter(order_aggregate.customers_in(batch_id))
            updates = order_aggregate.statistics(key_filter)
            features.add(
                updates.join(key_filter(shop.accounts), "customer_id", "left_semi"),
                batch_id,
            )

    lines = shop.stream("receipt_lines", pace).drop("product_id", "signal_date")
    return start(lines, features, process_batch, pace)
