"""Load a raw delivery into typed tables and upsert its accounts into the stored accounts table."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from lapsewatch import schemas
from lapsewatch.operators.accounts import merge_accounts
from lapsewatch.operators.parsing import (
    select_accepted_rows,
    deduplicate_by_key,
    parse_lines,
    parsed_schema,
    read_rejected,
    rejected_lines,
    time_column,
)
from lapsewatch.runtime import run_concurrently, create_literal_df
from lapsewatch.sources.delivery import (
    CUSTOMER_FEED,
    FEEDS,
    Feed,
    describe_feed_source,
    read_feed,
)
from lapsewatch.sources.stored import StoredTable
from lapsewatch.sources.tables import LOADED, Shop, ShopTables


@dataclass(frozen=True)
class LoadedDelivery(Shop):
    """The typed tables loaded from a delivery into an output folder.

    Each table is partitioned into `outcome=accepted` and `outcome=rejected`, so a single pass
    over the raw text both writes the valid rows and quarantines the invalid lines.
    """

    spark: SparkSession
    output_dir: str

    def stored(self, feed: Feed) -> StoredTable:
        path = f"{self.output_dir}/{LOADED}/{feed.table}"
        return StoredTable(
            self.spark, path, partition_by="outcome", schema=parsed_schema(feed)
        )

    def read(self, table: str) -> DataFrame:
        feed = {feed.table: feed for feed in FEEDS}[table]
        return select_accepted_rows(self.stored(feed).read(), feed)

    def rejected(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        feed_dfs = (rejected_lines(self.stored(feed).read()) for feed in feeds)
        return reduce(DataFrame.unionByName, feed_dfs)

    def date_readings(self, feeds: Sequence[Feed]) -> DataFrame:
        """Return the date parsing result for each line of feeds loaded with `date_formats`."""
        feed_dfs = (
            self.stored(feed)
            .read()
            .selectExpr(
                "line_id",
                "folder",
                "date_format",
                f"{time_column(feed)} AS parsed_time",
                "is_ambiguous",
                "reason",
            )
            for feed in feeds
        )
        return reduce(DataFrame.unionByName, feed_dfs)

    def append(
        self, lines: DataFrame, feed: Feed, batch_id: int, latest_only: bool = False
    ) -> DataFrame:
        """Idempotently append the batch's lines that belong to `feed` and return the parsed rows.

        With `latest_only`, deduplicate the batch by key, keeping the latest line.
        """
        table = self.stored(feed)
        parsed_df = parse_lines(lines.filter(feed.reads_file()), feed)
        table.add(
            deduplicate_by_key(parsed_df, feed) if latest_only else parsed_df, batch_id
        )
        return table.read_batch(batch_id)


def load_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    mode: str = "overwrite",
) -> LoadedDelivery:
    """Load each feed's folder using its schema, file pattern and null token."""
    delivery = LoadedDelivery(spark, output_dir)
    origins = {feed: describe_feed_source(spark, data_dir, feed) for feed in feeds}

    def load_feed(feed: Feed) -> None:
        parsed_df = parse_lines(read_feed(spark, data_dir, feed), feed)
        deduped_df = deduplicate_by_key(parsed_df, feed)
        with delivery.stored(feed).replacing(deduped_df, origins[feed]) as (
            stored_df,
            folder,
        ):
            if feed.max_rejected_share < 1:
                _check_reject_rate(stored_df, feed, folder)

    pending_feeds = [
        feed
        for feed in feeds
        if delivery.stored(feed).should_write(mode, origins[feed])
    ]
    run_concurrently(spark, [partial(load_feed, feed) for feed in pending_feeds])
    return delivery


def load_lines(
    lines: DataFrame, output_dir: str, feeds: Sequence[Feed] = FEEDS
) -> LoadedDelivery:
    """Append archived lines to the typed tables as a new batch, without deduplicating accounts."""
    delivery = LoadedDelivery(lines.sparkSession, output_dir)
    batch_id = min(delivery.stored(feed).last_batch() for feed in feeds) + 1
    run_concurrently(
        delivery.spark,
        [partial(delivery.append, lines, feed, batch_id) for feed in feeds],
    )
    return delivery


def _check_reject_rate(parsed_df: DataFrame, feed: Feed, folder: str) -> None:
    counts = Counter(dict(parsed_df.groupBy("outcome").count().collect()))
    if counts["rejected"] > feed.max_rejected_share * counts.total():
        raise ValueError(
            f"{counts['rejected']} of {counts.total()} lines of {feed.folder!r} were rejected;"
            f" they are in {folder}"
        )


def quarantine_delivery(
    spark: SparkSession, data_dir: str, output_dir: str, feeds: Sequence[Feed] = FEEDS
) -> StoredTable:
    """Write all invalid lines to a single quarantine table without loading the valid ones."""
    rejected_dfs = (
        read_rejected(read_feed(spark, data_dir, feed), feed) for feed in feeds
    )
    quarantine = quarantine_table(spark, output_dir)
    quarantine.replace(reduce(DataFrame.unionByName, rejected_dfs))
    return quarantine


def quarantine_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/quarantine")


def upsert_accounts(
    spark: SparkSession, data_dir: str, output_dir: str, feed: Feed = CUSTOMER_FEED
) -> StoredTable:
    """Upsert the delivered customer files into the stored accounts table.

    The first run seeds the table from the accounts in `data_dir`, falling back to those loaded into
    `output_dir` and then to an empty table. Each merge writes a new version, so an interrupted run
    leaves the previous version intact and can be retried.
    """
    accounts = StoredTable(spark, f"{output_dir}/customer_accounts")
    if not accounts.exists():
        shops = (ShopTables(spark, folder) for folder in (data_dir, output_dir))
        seed_dfs = (shop.accounts for shop in shops if shop.serves(feed.table))
        accounts.replace(
            next(seed_dfs, create_literal_df(spark, [], schemas.ACCOUNTS.toDDL()))
        )
    updates_df = load_delivery(spark, data_dir, output_dir, [feed]).accounts
    accounts.replace(merge_accounts(accounts.read(), updates_df))
    return accounts
