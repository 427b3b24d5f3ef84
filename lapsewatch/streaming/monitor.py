"""Streaming model monitoring: daily metrics per scoring run, updated as scores are logged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.accounts import labelled_accounts
from lapsewatch.operators.narrowing import build_key_filter
from lapsewatch.operators.skew import lookup_join
from lapsewatch.sources.pace import TriggerConfig
from lapsewatch.sources.stored import StoredTable
from lapsewatch.sources.tables import ShopTables
from lapsewatch.streaming.runner import Stream, accumulate_totals, start


def daily_run_counts(scores: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count total, failed, flagged, evaluated (labelled) and correct scores per run and day."""
    return (
        lookup_join(scores, labelled_accounts(accounts), ["customer_id"], "left")
        .groupBy("run_name", F.expr("to_date(scored_at) AS score_date"))
        .agg(
            F.expr("count(*) AS score_rows"),
            F.expr("count(*) - count_if(prediction IN (0, 1)) AS failed"),
            F.expr("count_if(prediction = 1) AS flagged"),
            F.expr("count_if(prediction IN (0, 1) AND label IS NOT NULL) AS evaluated"),
            F.expr("count_if(prediction = label) AS correct"),
        )
    )


def start_model_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> Stream:
    """Maintain `daily_run_counts` and accuracy. Late scores update the day they were scored on."""
    shop = ShopTables(spark, data_dir)
    metrics = StoredTable(
        spark, f"{output_dir}/model_monitor", key=["run_name", "score_date"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accounts = shop.accounts.transform(
            build_key_filter(batch_df.select("customer_id").distinct())
        )
        totals = accumulate_totals(metrics, daily_run_counts(batch_df, accounts))
        metrics.add(
            totals.withColumn("accuracy", F.try_divide("correct", "evaluated")),
            batch_id,
        )

    scores = shop.stream("past_scores", pace).drop("probability")
    return start(scores, metrics, process_batch, pace)
