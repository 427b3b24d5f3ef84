"""Incrementally refresh the purchase features from batches of receipt and return lines.

The feature values alone are not enough state for an update: a late line changes its receipt total,
which can change a minimum, and a return may arrive before its purchase. Each batch is therefore
merged into stored aggregates, from which the affected customers' features are recomputed.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import start_of_day
from lapsewatch.operators.feature_table import assemble_purchase_features
from lapsewatch.operators.narrowing import build_key_filter
from lapsewatch.plans.features import (
    PURCHASE_TABLE,
    FeatureStore,
    prepare_incremental_write,
)
from lapsewatch.plans.tallies import OrderAggregate, ReturnAggregate
from lapsewatch.runtime import run_concurrently
from lapsewatch.sources.stored import StoredTable
from lapsewatch.sources.tables import ShopTables
from lapsewatch.spec import PURCHASE_SETTINGS, FeatureSpec


class PurchaseRefresh:
    """The stored purchase features and their underlying incremental aggregates.

    Raises:
        FileExistsError: if the table came from a full build and so has no stored aggregates.
        ValueError: if earlier batches were applied with a different `spec`.
    """

    def __init__(self, spark: SparkSession, output_dir: str, spec: FeatureSpec) -> None:
        self.spark = spark
        self.spec = spec
        self._store = FeatureStore(spark, output_dir)
        table = self._store.table(PURCHASE_TABLE)
        if table.was_built_whole():
            raise FileExistsError(
                f"{table.path} was built whole and cannot take batches;"
                " apply all earlier lines as batch 0 in another output folder"
            )
        self.features = prepare_incremental_write(table, spec, PURCHASE_SETTINGS)
        self._orders = OrderAggregate(table, spec)
        self._returns = ReturnAggregate(table, spec)

    def apply(
        self,
        batch_id: int,
        accounts: DataFrame,
        receipts: DataFrame,
        returns: DataFrame,
    ) -> None:
        """Merge one batch of lines. Batch IDs must be consecutive, starting at 0.

        Batch 0 writes all accounts. Later batches upsert only the customers they contain, so other
        customers keep their stored label. Any existing text export is kept in sync.

        Each table tracks its committed batches and the features are written last, so a retried
        or accidentally replayed batch runs only the steps that have not completed.
        """
        next_batch_id = self.features.last_batch() + 1
        if batch_id > next_batch_id:
            raise ValueError(
                f"batch {next_batch_id} must be applied before batch {batch_id}"
            )
        if batch_id == next_batch_id:
            tasks = [
                partial(self._orders.apply, batch_id, receipts),
                partial(self._returns.apply, batch_id, receipts, returns),
            ]
            run_concurrently(self.spark, tasks)
            self._publish(batch_id, accounts)
        self._store.update_export(PURCHASE_TABLE, start=False)

    def _publish(self, batch_id: int, accounts: DataFrame) -> None:
        key_filter = None
        if batch_id > 0:
            customers = self._orders.customers_in(batch_id).union(
                self._returns.customers_in(batch_id)
            )
            key_filter = build_key_filter(customers.distinct())
            accounts = key_filter(accounts)
        order_stats = self._orders.statistics(key_filter)
        return_stats = self._returns.statistics(key_filter)
        features_df = assemble_purchase_features(
            accounts, order_stats, return_stats, self.spec
        )
        write_features = self.features.add if batch_id > 0 else self.features.replace
        write_features(features_df.withColumn("last_batch", F.lit(batch_id)), batch_id)
        self.features.compact()


def refresh_purchase_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    spec: FeatureSpec,
    batch_starts: Sequence[date],
) -> StoredTable:
    """Apply the lines in `data_dir` in date-range batches, resuming at the first incomplete batch.

    Batch 0 is everything before the first of `batch_starts`; null dates go into the last batch.
    """
    shop = ShopTables(spark, data_dir)
    refresh = PurchaseRefresh(spark, output_dir, spec)
    for batch_id, (start, end) in enumerate(
        pairwise([None, *sorted(batch_starts), None])
    ):
        in_batch = _date_range_predicate(start, end)
        refresh.apply(
            batch_id,
            shop.accounts,
            shop.receipts.filter(in_batch),
            shop.returns.filter(in_batch),
        )
    return refresh.features


def _date_range_predicate(start: date | None, end: date | None) -> Column:
    event_time = F.col("signal_date")
    start_filter = event_time >= start_of_day(start) if start else F.lit(True)
    return (
        start_filter & (event_time < start_of_day(end))
        if end
        else start_filter | event_time.isNull()
    )
