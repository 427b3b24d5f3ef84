"""Batch history for jobs that must handle arbitrarily late data without dropping rows.

Without a watermark, Spark's streaming joins and deduplication would keep every row in the state
store indefinitely. This module stores those rows in sorted Parquet files instead, so each batch
reads only the ranges and shuffles only the keys that it can match.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.narrowing import build_key_filter, build_range_predicate
from lapsewatch.sources.stored import StoredTable


@dataclass(frozen=True)
class TimeOrderedRows:
    """Rows sorted by an integer column that increases over time, such as a day or sequential ID."""

    table: StoredTable
    order: str

    def remember(self, df: DataFrame, batch_id: int) -> None:
        self.table.add(df.sortWithinPartitions(self.order), batch_id)
        self.table.compact(self._sorted)

    def recall(
        self, df: DataFrame, keys: Sequence[str], tolerance: int = 0
    ) -> DataFrame:
        """Return stored rows matching `df` on `keys` and within `tolerance` on the sort column."""
        if not self.table.exists():
            return df.limit(0)
        in_range_df = self.table.read().filter(
            build_range_predicate(df, self.order, tolerance)
        )
        return in_range_df.transform(build_key_filter(df.select(*keys).distinct()))

    def _sorted(self, df: DataFrame) -> DataFrame:
        repartitioned_df = df.repartitionByRange(self.order, F.xxhash64(*df.columns))
        return repartitioned_df.sortWithinPartitions(self.order)
