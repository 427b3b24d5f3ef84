"""Build and publish the feature tables used for training and scoring."""

from collections.abc import Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.accounts import require_unique_ids
from lapsewatch.operators.feature_table import combine_features, purchase_features
from lapsewatch.operators.history import SNAPSHOT_SCHEMA, feature_snapshots
from lapsewatch.operators.running import with_running_totals
from lapsewatch.operators.sessions import session_features
from lapsewatch.plans.ingest import load_delivery
from lapsewatch.runtime import run_concurrently
from lapsewatch.sources.delivery import FEEDS, Feed, describe_feed_source
from lapsewatch.sources.stored import PartitionedTable, StoredTable, VersionedFolder
from lapsewatch.sources.tables import ShopTables
from lapsewatch.sources.text import export_sort_key, read_text, write_text
from lapsewatch.spec import PURCHASE_SETTINGS, SESSION_SETTINGS, FeatureSpec

PURCHASE_TABLE = "purchase_features"
SESSION_TABLE = "session_features"
FEATURE_TABLES = (PURCHASE_TABLE, SESSION_TABLE)

_INPUTS = {
    PURCHASE_TABLE: ("customer_accounts", "receipt_lines", "return_lines"),
    SESSION_TABLE: ("customer_accounts", "web_sessions"),
}


class FeatureStore:
    """Access to the two feature tables and their text exports in an output folder."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self._tables = {
            name: StoredTable(spark, f"{output_dir}/{name}", key=["customer_id"])
            for name in FEATURE_TABLES
        }

    def table(self, name: str) -> StoredTable:
        return self._tables[name]

    def is_complete(self) -> bool:
        return all(table.exists() for table in self._tables.values())

    def export(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.output_dir}/{name}_text")

    def publish(
        self, name: str, df: DataFrame, origin: str, create_export: bool = False
    ) -> None:
        """Overwrite a table, then refresh its text export."""
        self.table(name).replace(df, origin=origin)
        self.update_export(name, create_export)

    def update_export(self, name: str, start: bool = True) -> None:
        """Rewrite a table's text export if it is stale. With `start`, also create it if missing.

        Each export records the table version it was written from.
        """
        table = self.table(name)
        export = self.export(name)
        version = table.latest_folder().rpartition("/")[2]
        if export.latest_origin() != version if export.exists() else start:
            with export.new_version(origin=version) as folder:
                write_text(table.read(), folder, sort_by="customer_id")

    def read_export(self, name: str) -> DataFrame:
        """Read a table's text export using the table's schema."""
        schema = self.table(name).read().schema
        return read_text(self.spark, self.export(name).latest_folder(), schema)

    def read_numbered_export(self, name: str) -> DataFrame:
        """Read a text export and add `export_position`, the 1-based row number in the export."""
        df = self.read_export(name)
        helper_cols = {
            "export": F.lit(0),
            "place": export_sort_key(),
            "lines": F.lit(1),
        }
        numbered_df = with_running_totals(
            df.withColumns(helper_cols), ["export"], ["place"], sums=["lines"]
        )
        return numbered_df.selectExpr(
            *df.columns, "lines_before + 1 AS export_position"
        )

    def combined(self, spec: FeatureSpec | None = None) -> DataFrame:
        """Join both feature tables, returning all features for every account with a session.

        Raises ValueError if `spec` is given and the tables were built with a different one.
        """
        if spec:
            require_matching_spec(self.table(PURCHASE_TABLE), spec, PURCHASE_SETTINGS)
            require_matching_spec(self.table(SESSION_TABLE), spec, SESSION_SETTINGS)
        return combine_features(
            self.table(PURCHASE_TABLE).read(), self.table(SESSION_TABLE).read()
        )


def read_stored_spec(table: StoredTable) -> FeatureSpec | None:
    """Return the spec recorded by the table's latest write, or None if there is none."""
    first_line = table.latest_origin().partition("\n")[0] if table.exists() else ""
    return FeatureSpec.from_json(first_line) if first_line.startswith("{") else None


def require_matching_spec(
    table: StoredTable, spec: FeatureSpec, settings: Sequence[str]
) -> None:
    """Raise ValueError if the table's stored spec differs from `spec` in any of `settings`."""
    stored_spec = read_stored_spec(table) or spec
    for name in settings:
        if (actual := getattr(stored_spec, name)) != (expected := getattr(spec, name)):
            raise ValueError(
                f"{table.path} was built with {name}={actual}, not {expected}"
            )


def prepare_incremental_write(
    table: StoredTable, spec: FeatureSpec, settings: Sequence[str]
) -> StoredTable:
    """Prepare the table for writes with `spec`. `settings` must match to keep rows consistent."""
    require_matching_spec(table, spec, settings)
    table.origin = spec.to_json()
    return table


def build_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    spec: FeatureSpec,
    tables: Sequence[str] = FEATURE_TABLES,
    *,
    from_files: bool = False,
    feeds: Sequence[Feed] = FEEDS,
    export_text: bool = True,
    mode: str = "overwrite",
) -> FeatureStore:
    """Compute feature tables and write each as Parquet and as text sorted by customer.

    Args:
        data_dir: location of the typed input tables or, with `from_files`, a raw delivery.
        spec: the as-of date and the other feature settings.
        tables: which of the two tables to build. Only their inputs are read.
        feeds: feed definitions for reading a raw delivery.
        export_text: whether to create missing text exports, even for tables that are not rebuilt.
            Existing exports are always kept up to date.
        mode: behaviour when a table and its export exist: "overwrite" both, raise an "error",
            "ignore" that table, or "resume", which skips it only if it was built with this `spec`
            from the same, unmodified files.

    Raises:
        ValueError: if an account ID is null or duplicated. Nothing is published in that case.
    """
    store, shop = FeatureStore(spark, output_dir), ShopTables(spark, data_dir)
    feeds_by_table = {feed.table: feed for feed in feeds}

    @cache
    def describe_source(source: str) -> str:
        if from_files:
            return describe_feed_source(spark, data_dir, feeds_by_table[source])
        return shop.describe(source)

    origins = {
        name: "\n".join([spec.to_json(), *map(describe_source, _INPUTS[name])])
        for name in tables
    }
    pending_tables = [
        name for name in tables if store.table(name).should_write(mode, origins[name])
    ]
    for skipped_table in set(tables).difference(pending_tables):
        store.update_export(skipped_table, export_text)
    if not pending_tables:
        return store
    if from_files:
        required_feeds = [
            feed
            for feed in feeds
            if any(feed.table in _INPUTS[name] for name in pending_tables)
        ]
        load_mode = "overwrite" if mode == "overwrite" else "resume"
        shop = load_delivery(spark, data_dir, output_dir, required_feeds, load_mode)
    require_unique_ids(shop.accounts)

    builders = {
        PURCHASE_TABLE: lambda: purchase_features(
            shop.accounts, shop.receipts, shop.returns, spec
        ),
        SESSION_TABLE: lambda: session_features(shop.accounts, shop.sessions, spec),
    }

    def publish(name: str) -> None:
        store.publish(name, builders[name](), origins[name], export_text)

    run_concurrently(spark, [partial(publish, name) for name in pending_tables])
    return store


def backfill_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str, dates: Sequence[date]
) -> PartitionedTable:
    """Write feature snapshots for `dates`, overwriting only those partitions."""
    shop = ShopTables(spark, data_dir)
    table = PartitionedTable(
        spark,
        f"{output_dir}/feature_snapshots",
        partition_by="snapshot_date",
        schema=SNAPSHOT_SCHEMA,
    )
    snapshots_df = feature_snapshots(
        shop.accounts, shop.receipts, shop.returns, shop.sessions, dates
    )
    table.replace_partitions(snapshots_df, dates)
    return table
