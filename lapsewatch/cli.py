"""The command line: `python -m lapsewatch <command> --data-dir ... --output-dir ...`."""

import inspect
import logging
from argparse import (
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.dates import month_starts
from lapsewatch.functions.labels import DEFAULT_SEED
from lapsewatch.models.classifiers import MODEL_KINDS
from lapsewatch.operators.examples import MISSING_POLICIES
from lapsewatch.plans import ingest, scoring
from lapsewatch.plans.deliveries import IncrementalShop
from lapsewatch.plans.experiments import TrainingConfig, run_experiment
from lapsewatch.plans.features import (
    FEATURE_TABLES,
    PURCHASE_TABLE,
    FeatureStore,
    backfill_snapshots,
    build_feature_tables,
    read_stored_spec,
)
from lapsewatch.plans.refresh import PurchaseRefresh
from lapsewatch.plans.undeclared import load_files_with_inferred_schema
from lapsewatch.queries.catalog import QUERIES
from lapsewatch.runtime import build_session
from lapsewatch.sources.delivery import CUSTOMER_FEED, FEEDS, NULL_TOKEN, Feed
from lapsewatch.sources.pace import TriggerConfig
from lapsewatch.sources.stored import WRITE_MODES, StoredTable
from lapsewatch.sources.tables import ShopTables
from lapsewatch.spec import FeatureSpec
from lapsewatch.streaming import delivery, features, monitor, returns, traffic

STREAMS = {
    "delivery": delivery.start_delivery,
    "session-features": features.start_session_features,
    "purchase-features": features.start_purchase_features,
    "order-features": features.start_order_features,
    "customer-scores": features.start_customer_scores,
    "return-matches": returns.start_return_matches,
    "daily-activity": traffic.start_daily_activity,
    "activity-periods": traffic.start_activity_periods,
    "model-monitor": monitor.start_model_monitor,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lapsewatch").setLevel(logging.INFO)
    options.run(build_session(), options)


def _validate_raw_files(spark: SparkSession, options: Namespace) -> None:
    """Validate raw files and quarantine invalid lines, without loading any tables."""
    feeds = _select_feeds(options)
    quarantine = ingest.quarantine_delivery(
        spark, options.data_dir, options.output_dir, feeds
    )
    _show_line_counts(quarantine.read())


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load raw files into typed tables and quarantine invalid lines."""
    feeds = _select_feeds(options)
    loaded = ingest.load_delivery(
        spark, options.data_dir, options.output_dir, feeds, options.mode
    )
    for feed in feeds:
        _show_line_counts(loaded.stored(feed).read())


def _load_with_inferred_schema(spark: SparkSession, options: Namespace) -> None:
    """Load any tab-separated file or folder into a table with an inferred schema."""
    read_args = (options.file_pattern, options.names, options.null_token)
    load_files_with_inferred_schema(
        spark, options.path, options.output_dir, *read_args
    ).show()


def _merge_accounts(spark: SparkSession, options: Namespace) -> None:
    """Upsert delivered customer files into the accounts table."""
    (feed,) = _select_feeds(options, [CUSTOMER_FEED])
    ingest.upsert_accounts(spark, options.data_dir, options.output_dir, feed)


def _build_features(spark: SparkSession, options: Namespace) -> None:
    """Build the feature tables and their text exports."""
    build_feature_tables(
        spark,
        options.data_dir,
        options.output_dir,
        _build_feature_spec(options),
        options.tables,
        from_files=options.from_files,
        feeds=_select_feeds(options),
        mode=options.mode,
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Write any missing or stale text exports of the stored feature tables."""
    for name in options.tables:
        FeatureStore(spark, options.output_dir).update_export(name)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Merge the data folder's receipts and returns into the purchase features, as one batch."""
    shop = ShopTables(spark, options.data_dir)
    spec = _build_feature_spec(options, _load_feature_spec(spark, options.output_dir))
    refresh = PurchaseRefresh(spark, options.output_dir, spec)
    refresh.apply(options.batch, shop.accounts, shop.receipts, shop.returns)


def _build_snapshots(spark: SparkSession, options: Namespace) -> None:
    """Backfill feature snapshots for the given dates, by default the last twelve month starts."""
    dates = options.dates or month_starts(date.today(), 12)
    backfill_snapshots(spark, options.data_dir, options.output_dir, dates)


def _run_experiment(spark: SparkSession, options: Namespace) -> None:
    """Train a model, score the held-out customers and report evaluation metrics."""
    run_experiment(
        spark,
        options.data_dir,
        options.output_dir,
        _build_feature_spec(options),
        _build_training_config(options),
        from_files=options.from_files,
        feeds=_select_feeds(options),
        mode=options.mode,
    )


def _train(spark: SparkSession, options: Namespace) -> None:
    """Fit a model to the stored feature tables and save it."""
    scoring.train_model(
        spark,
        options.output_dir,
        _build_feature_spec(options),
        _build_training_config(options),
    )


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score all customers in the stored feature tables with the saved model."""
    scoring.score_customers(spark, options.output_dir)


def _process_delivery(spark: SparkSession, options: Namespace) -> None:
    """Ingest a raw delivery, update both feature tables and score with the saved model."""
    spec = _build_feature_spec(
        options,
        replace(_load_feature_spec(spark, options.output_dir), as_of=date.today()),
    )
    shop = IncrementalShop(spark, options.data_dir, options.output_dir, spec)
    shop.apply(options.delivery_dir, _select_feeds(options), options.name)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    start_stream = STREAMS[options.name]
    trigger = TriggerConfig(options.interval, options.files_per_batch)
    spec = _build_feature_spec(options, _load_feature_spec(spark, options.output_dir))
    kwargs = _filter_supported_kwargs(
        start_stream, spec=spec, feeds=_select_feeds(options)
    )
    stream = start_stream(
        spark, options.data_dir, options.output_dir, pace=trigger, **kwargs
    )
    stream.query.awaitTermination()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query, save the result under the query's name and show the first rows."""
    query = QUERIES[options.name]
    result = StoredTable(spark, f"{options.output_dir}/queries/{options.name}")
    spec = _build_feature_spec(options, _load_feature_spec(spark, options.data_dir))
    result.replace(
        query(spark, options.data_dir, **_filter_supported_kwargs(query, spec=spec))
    )
    result.read().show()


def _show_line_counts(lines: DataFrame) -> None:
    statuses = lines.selectExpr("folder", "coalesce(reason, 'accepted') AS verdict")
    statuses.groupBy("folder", "verdict").count().orderBy("folder", "verdict").show()


def _select_feeds(options: Namespace, feeds: Sequence[Feed] = FEEDS) -> list[Feed]:
    provided = {
        name: value for name, value in vars(options).items() if value is not None
    }
    overridable = ("file_pattern", "null_token", "max_rejected_share")
    overrides = {name: provided[name] for name in overridable if name in provided}
    overrides["date_formats"] = tuple(provided.get("date_formats", ()))
    selected_folders = provided.get("folders", [feed.folder for feed in feeds])
    return [
        replace(feed, **overrides) for feed in feeds if feed.folder in selected_folders
    ]


def _build_feature_spec(
    options: Namespace, base: FeatureSpec | None = None
) -> FeatureSpec:
    overrides = {name: vars(options)[name] for name in ("as_of", "corrected")}
    return replace(
        base or FeatureSpec(), **{k: v for k, v in overrides.items() if v is not None}
    )


def _load_feature_spec(spark: SparkSession, store_dir: str) -> FeatureSpec:
    """Load the purchase features' stored spec, or the default, for commands that build on them."""
    return (
        read_stored_spec(FeatureStore(spark, store_dir).table(PURCHASE_TABLE))
        or FeatureSpec()
    )


def _filter_supported_kwargs(func: Callable, **kwargs: object) -> dict[str, object]:
    parameters = inspect.signature(func).parameters
    return {name: value for name, value in kwargs.items() if name in parameters}


def _build_training_config(options: Namespace) -> TrainingConfig:
    return TrainingConfig(
        options.model, options.balance, options.missing, seed=options.seed
    )


def _build_parser() -> ArgumentParser:
    data, folders, files, raw, spec, mode, training = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    data.add_argument(
        "--data-dir", required=True, help="folder of input tables or raw files"
    )
    folders.add_argument(
        "--folders", nargs="+", choices=[feed.folder for feed in FEEDS]
    )
    files.add_argument("--file-pattern", help="glob for the names of the files to read")
    files.add_argument("--null-token", help="text that stands for null")
    files.add_argument(
        "--date-formats", nargs="+", metavar="FORMAT", help="such as dd/MM/yyyy"
    )
    raw.add_argument(
        "--from-files", action="store_true", help="start from the raw files"
    )
    spec.add_argument("--as-of", type=date.fromisoformat, metavar="DATE")
    spec.add_argument(
        "--corrected", action=BooleanOptionalAction, help="corrected return features"
    )
    mode.add_argument("--mode", choices=WRITE_MODES, default="overwrite")
    training.add_argument("--model", choices=MODEL_KINDS, default="logistic")
    training.add_argument(
        "--balance", action="store_true", help="thin the stayers to 1:1"
    )
    training.add_argument("--missing", choices=MISSING_POLICIES, default="drop")
    training.add_argument("--seed", type=int, default=DEFAULT_SEED)

    parser = ArgumentParser(
        prog="lapsewatch", description="Customer-retention jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        subparser.add_argument(
            "--output-dir", required=True, help="folder of the stored outputs"
        )
        subparser.set_defaults(run=run)
        return subparser

    add_command("check", _validate_raw_files, data, folders, files)
    load = add_command("load", _load, data, folders, files, mode)
    load.add_argument(
        "--max-rejected-share", type=float, help="fail above this share, 0 to 1"
    )
    infer = add_command("infer", _load_with_inferred_schema)
    infer.add_argument("path", help="a file, or a folder of files")
    infer.add_argument(
        "--names", nargs="+", default=(), help="column names, which set the width"
    )
    infer.add_argument("--file-pattern", default="*")
    infer.add_argument("--null-token", default=NULL_TOKEN)
    add_command("merge-accounts", _merge_accounts, data, files)
    build = add_command("features", _build_features, data, raw, files, spec, mode)
    for subparser in (build, add_command("export", _export)):
        subparser.add_argument(
            "--tables", nargs="+", choices=FEATURE_TABLES, default=FEATURE_TABLES
        )
    refresh = add_command("refresh", _refresh, data, spec)
    refresh.add_argument(
        "--batch", type=int, required=True, help="its number: 0, 1, 2 and so on"
    )
    snapshots = add_command("snapshots", _build_snapshots, data)
    snapshots.add_argument(
        "--dates", nargs="+", type=date.fromisoformat, metavar="DATE"
    )
    experiment = add_command(
        "experiment", _run_experiment, data, raw, files, spec, training
    )
    experiment.add_argument(
        "--mode", choices=WRITE_MODES, default="resume", help="of the features"
    )
    add_command("train", _train, spec, training)
    add_command("score", _score)
    deliver = add_command("deliver", _process_delivery, data, files, spec)
    deliver.add_argument(
        "--delivery-dir", required=True, help="folder of the four raw folders"
    )
    deliver.add_argument(
        "--name", help="identifies the delivery; by default its files do"
    )
    stream = add_command("stream", _run_stream, data, files, spec)
    _add_choice_argument(stream, STREAMS)
    stream.add_argument(
        "--interval", help='such as "10 minutes"; without it, catch up and end'
    )
    stream.add_argument(
        "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
    )
    _add_choice_argument(add_command("query", _run_query, data, spec), QUERIES)
    return parser


def _add_choice_argument(parser: ArgumentParser, jobs: Mapping[str, Callable]) -> None:
    """Add a positional argument that selects a job, and list each job's summary in the help."""
    parser.add_argument(
        "name", choices=jobs, metavar="name", help="one of those listed below"
    )
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in jobs.items()
    }
    parser.epilog = "\n".join(
        f"{name}\n    {summary}" for name, summary in summaries.items()
    )
    parser.formatter_class = RawDescriptionHelpFormatter
