"""Helpers for streaming into a stored table with exactly-once semantics.

Spark replays the last micro-batch after a restart. Each table records its committed batch IDs and
skips duplicates, so a replay completes any missing writes without duplicating rows.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.sources.pace import TriggerConfig
from lapsewatch.sources.stored import StoredTable

_MIN_PARTITION_ROWS = 10_000

# State grows with the number of customers, so use RocksDB to keep it off the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Stream:
    """A started streaming query and its output table, which can be read at any time."""

    query: StreamingQuery
    table: StoredTable

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the table's contents."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
    pace: TriggerConfig,
) -> Stream:
    """Start a query that passes each micro-batch and its ID to `process_batch` to write `table`.

    The checkpoint is stored inside the table directory so that the two stay in sync.
    """
    checkpoint_dir = f"{table.path}/_progress"
    if table.was_built_whole() or (
        table.exists() and not table.files.exists(checkpoint_dir)
    ):
        raise FileExistsError(f"{table.path} holds rows that this stream did not write")

    def process_and_compact(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id)
        table.compact()

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_and_compact)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    with _apply_default_conf(stream_df.sparkSession, _STATE_DEFAULTS):
        return Stream(writer.start(), table)


def start_upserts(
    aggregate_df: DataFrame,
    table: StoredTable,
    pace: TriggerConfig,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Stream:
    """Start a stream that upserts an aggregate's updated groups after applying `transform`."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch: Spark commits aggregation state only if the batch is fully
        # consumed, which would not happen on a replay or in a join with an empty table.
        with held(batch) as updates_df:
            table.add(transform(updates_df), batch_id)

    return start(aggregate_df, table, upsert_batch, pace)


def accumulate_totals(table: StoredTable, increments_df: DataFrame) -> DataFrame:
    """Add a batch's increments to the stored totals for its keys and return the rows to upsert."""
    if not table.exists():
        return increments_df
    metric_cols = [name for name in increments_df.columns if name not in table.key]
    return (
        increments_df.withColumn("is_touched", F.lit(True))
        .unionByName(
            table.read().select(*increments_df.columns), allowMissingColumns=True
        )
        .groupBy(*table.key)
        .agg(
            F.count("is_touched").alias("touches"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
        .filter("touches > 0")
        .drop("touches")
    )


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist and materialize a micro-batch for reuse within the block, then unpersist it.

    Small batches are coalesced to avoid writing many small files.
    """
    try:
        yield batch.coalesce(batch.persist().count() // _MIN_PARTITION_ROWS + 1)
    finally:
        batch.unpersist()


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` the user has not set. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
