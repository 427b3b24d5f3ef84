"""Incrementally update features and scores from a raw delivery without reprocessing history."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.accounts import merge_accounts, require_unique_ids
from lapsewatch.operators.feature_table import assemble_purchase_features
from lapsewatch.operators.parsing import select_accepted_rows
from lapsewatch.plans.features import (
    PURCHASE_TABLE,
    SESSION_TABLE,
    FeatureStore,
    prepare_incremental_write,
)
from lapsewatch.plans.ingest import LoadedDelivery
from lapsewatch.plans.scoring import load_model
from lapsewatch.plans.tallies import OrderAggregate, ReturnAggregate, SessionAggregate
from lapsewatch.runtime import run_concurrently
from lapsewatch.sources.delivery import FEEDS, Feed, describe_feed_source, read_feed
from lapsewatch.sources.stored import StoredTable
from lapsewatch.sources.tables import Shop, ShopTables
from lapsewatch.spec import ACTIVITY_SETTINGS, FeatureSpec


class IncrementalShop(Shop):
    """The base tables in `data_dir` combined with all deliveries applied so far.

    The base tables are never copied or modified. Delivered rows, rejected lines and merged
    accounts are stored under `deliveries` in `output_dir`, next to the feature tables and model.
    `spec.as_of` may change between deliveries; all other settings must stay the same.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str, spec: FeatureSpec
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.spec = spec
        self.features = FeatureStore(spark, output_dir)
        self.scores = StoredTable(spark, f"{output_dir}/delivery_scores")
        self.delivered = LoadedDelivery(spark, f"{output_dir}/deliveries")
        self._first = ShopTables(spark, data_dir)
        accounts = StoredTable(spark, f"{output_dir}/deliveries/customer_accounts")
        self._accounts = prepare_incremental_write(accounts, spec, ACTIVITY_SETTINGS)
        self._orders, self._returns, self._sessions = (
            agg_cls(accounts, spec)
            for agg_cls in (OrderAggregate, ReturnAggregate, SessionAggregate)
        )

    def read(self, table: str) -> DataFrame:
        base_df = self._first.read(table)
        if not self._accounts.has_batch(1):
            return base_df
        if table == "customer_accounts":
            return self._accounts.read().select(base_df.columns)
        return base_df.union(self.delivered.read(table).select(base_df.columns))

    def start(self) -> FeatureStore:
        """Aggregate the base tables and publish their features, unless already initialized."""
        if not self._accounts.exists():
            base_tables = self._first
            require_unique_ids(base_tables.accounts)
            self._tally(
                0, base_tables.receipts, base_tables.returns, base_tables.sessions
            )
            self._publish_features(base_tables.accounts)
            self._accounts.replace(base_tables.accounts, 0)
        return self.features

    def apply(
        self, delivery_dir: str, feeds: Sequence[Feed] = FEEDS, name: str | None = None
    ) -> StoredTable:
        """Ingest the four raw feeds, update both feature tables and score with the saved model.

        A delivery is identified by `name`, or else by its file names, sizes and timestamps.
        Reapplying a completed delivery is a no-op, and an interrupted one is resumed. Each score
        includes the `previous_probability` that the same model predicted before the delivery.
        """
        model = load_model(self.spark, self.output_dir)
        fingerprint = "\n".join(
            describe_feed_source(self.spark, delivery_dir, feed) for feed in feeds
        )
        self.start()
        batch_id = self._number_of(name or fingerprint)
        if self.scores.has_batch(batch_id):
            return self.scores

        previous_scores = self.scores.state("previous")
        if not previous_scores.has_batch(batch_id):
            previous_df = model.score_table(self.features.combined())
            previous_df = previous_df.selectExpr(
                "customer_id", "probability AS previous_probability"
            )
            previous_scores.replace(previous_df, batch_id)

        def load_feed(feed: Feed) -> tuple[str, DataFrame]:
            lines = read_feed(self.spark, delivery_dir, feed)
            parsed_df = self.delivered.append(lines, feed, batch_id, latest_only=True)
            return feed.table, select_accepted_rows(parsed_df, feed)

        incoming = dict(
            run_concurrently(self.spark, [partial(load_feed, feed) for feed in feeds])
        )
        self._tally(
            batch_id,
            incoming["receipt_lines"],
            incoming["return_lines"],
            incoming["web_sessions"],
        )
        if not self._accounts.has_batch(batch_id):
            merged_df = merge_accounts(
                self._accounts.read(), incoming["customer_accounts"]
            )
            self._accounts.replace(merged_df, batch_id)
        self._publish_features(self._accounts.read())
        scored_df = model.score_table(self.features.combined())
        self.scores.replace(
            scored_df.join(previous_scores.read(), "customer_id", "left"), batch_id
        )
        return self.scores

    def _number_of(self, delivery_id: str) -> int:
        registry = self.scores.state("register")
        delivery_ids = registry.origins()
        if delivery_id in delivery_ids:
            return delivery_ids.index(delivery_id) + 1
        if delivery_ids and not self.scores.has_batch(len(delivery_ids)):
            raise ValueError(
                f"this delivery was stopped and must be applied first:\n{delivery_ids[-1]}"
            )
        with registry.new_version(origin=delivery_id):
            return len(delivery_ids) + 1

    def _tally(
        self,
        batch_id: int,
        receipts: DataFrame,
        returns: DataFrame,
        sessions: DataFrame,
    ) -> None:
        tasks = [
            partial(self._orders.apply, batch_id, receipts),
            partial(self._returns.apply, batch_id, receipts, returns),
            partial(self._sessions.apply, batch_id, sessions),
        ]
        run_concurrently(self.spark, tasks)

    def _publish_features(self, accounts: DataFrame) -> None:
        """Fully rewrite both tables from the aggregates so that all rows share one as-of date."""
        order_stats = self._orders.statistics()
        return_stats = self._returns.statistics()
        tables = {
            PURCHASE_TABLE: assemble_purchase_features(
                accounts, order_stats, return_stats, self.spec
            ),
            SESSION_TABLE: self._sessions.statistics().join(
                accounts, "customer_id", "left_semi"
            ),
        }
        publish = partial(self.features.publish, origin=self.spec.to_json())
        run_concurrently(
            self.spark, [partial(publish, name, df) for name, df in tables.items()]
        )
