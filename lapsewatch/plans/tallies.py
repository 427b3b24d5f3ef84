"""Incremental aggregates whose update cost scales with the batch rather than the full history.

Each aggregate has one row per customer. A companion table holds per-receipt summaries sorted by
ID, where a batch looks up only its own receipts. Each table tracks its committed batches, so a
retried or accidentally replayed batch runs only the steps that have not completed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators import tallies
from lapsewatch.operators.narrowing import KeyFilter, build_key_filter
from lapsewatch.operators.orders import RECEIPT_KEY, compute_receipt_totals
from lapsewatch.operators.returns import select_matchable_lines, compute_return_counts
from lapsewatch.plans.history import TimeOrderedRows
from lapsewatch.runtime import materialize
from lapsewatch.sources.stored import StoredTable
from lapsewatch.spec import FeatureSpec


class _IncrementalAggregate:
    """A per-customer aggregate stored in the state folder of `parent_table`."""

    name: str

    def __init__(self, parent_table: StoredTable, spec: FeatureSpec) -> None:
        self.spec = spec
        self.table = parent_table.state(f"{self.name}_tally", key=["customer_id"])
        self._receipts = TimeOrderedRows(
            parent_table.state(f"{self.name}_history"), "receipt_id"
        )

    def customers_in(self, batch_id: int) -> DataFrame:
        return self.table.read_batch(batch_id).select("customer_id")

    def _record(self, df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Append a batch to history. Return its stored rows and prior rows for its receipts."""
        self._receipts.remember(df.withColumn("batch", F.lit(batch_id)), batch_id)
        batch_df = self._receipts.table.read_batch(batch_id)
        if not self.table.exists():
            return batch_df, batch_df.limit(0)
        return batch_df, self._receipts.recall(batch_df, RECEIPT_KEY).filter(
            F.col("batch") < batch_id
        )

    def _merged(self, deltas_df: DataFrame) -> DataFrame:
        if not self.table.exists():
            return deltas_df
        deltas_df = materialize(deltas_df)
        stored_df = self.table.read(build_key_filter(deltas_df.select("customer_id")))
        return tallies.merge_aggregates(stored_df, deltas_df)

    def _store(self, df: DataFrame, batch_id: int) -> None:
        self.table.add(df, batch_id)
        self.table.compact()


class OrderAggregate(_IncrementalAggregate):
    name = "order"

    def apply(self, batch_id: int, receipts: DataFrame) -> None:
        if self.table.has_batch(batch_id):
            return
        batch_df, history_df = self._record(
            compute_receipt_totals(receipts, self.spec), batch_id
        )
        merged_df = self._merged(
            tallies.compute_order_deltas(batch_df, history_df, self.spec)
        )
        if self.table.exists():
            merged_df = self._with_true_extremes(materialize(merged_df))
        self._store(merged_df.drop(*tallies.RETRACTED_MIN_MAX_COLUMNS), batch_id)

    def statistics(self, key_filter: KeyFilter | None = None) -> DataFrame:
        return tallies.finalize_order_statistics(self.table.read(key_filter), self.spec)

    def _with_true_extremes(self, df: DataFrame) -> DataFrame:
        """Recompute a customer's min/max from history only if a receipt that set either changed."""
        stale_df = df.filter(tallies.HAS_STALE_MIN_MAX)
        if stale_df.isEmpty():
            return df
        receipts = self._receipts.table.read(
            build_key_filter(stale_df.select("customer_id"))
        )
        min_max_df = tallies.compute_order_min_max(receipts)
        recomputed_df = stale_df.drop(*tallies.MIN_MAX_COLUMNS).join(
            min_max_df, "customer_id"
        )
        return df.filter(f"NOT {tallies.HAS_STALE_MIN_MAX}").unionByName(recomputed_df)


class ReturnAggregate(_IncrementalAggregate):
    name = "return"

    def apply(self, batch_id: int, receipts: DataFrame, returns: DataFrame) -> None:
        if self.table.has_batch(batch_id):
            return
        batch_df, history_df = self._record(
            select_matchable_lines(receipts, returns), batch_id
        )
        newly_returned_df = tallies.find_newly_returned_receipts(batch_df, history_df)
        deltas_df = compute_return_counts(
            returns.filter("customer_id IS NOT NULL"), self.spec, newly_returned_df
        )
        self._store(self._merged(deltas_df), batch_id)

    def statistics(self, key_filter: KeyFilter | None = None) -> DataFrame:
        return self.table.read(key_filter)


class SessionAggregate(_IncrementalAggregate):
    name = "session"

    def apply(self, batch_id: int, sessions: DataFrame) -> None:
        if not self.table.has_batch(batch_id):
            self._store(
                self._merged(tallies.compute_session_deltas(sessions, self.spec)),
                batch_id,
            )

    def statistics(self, key_filter: KeyFilter | None = None) -> DataFrame:
        return tallies.finalize_session_statistics(
            self.table.read(key_filter), self.spec
        )
