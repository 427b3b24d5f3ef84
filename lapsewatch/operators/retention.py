"""Churn reporting: churn rates, cohort retention, spend at risk and outreach shortlists."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.dates import start_of_day
from lapsewatch.functions.numbers import sum_money
from lapsewatch.operators.accounts import SEGMENT_DIMENSIONS, labelled_accounts


def compute_customer_spend(receipts: DataFrame) -> DataFrame:
    """Compute the exact total `spend` of each customer with a purchase."""
    return receipts.groupBy("customer_id").agg(F.sum("price").alias("spend"))


def build_shortlist(
    scores: DataFrame,
    accounts: DataFrame,
    receipts: DataFrame,
    year: int,
    per_country: int = 100,
) -> DataFrame:
    """Return the top customers per country, ranked by churn probability times spend in `year`.

    Spark optimises the rank filter into a per-task top-k, so a skewed country does not shuffle
    all of its customers to a single task.
    """
    churn_scores = (
        scores.filter("probability BETWEEN 0 AND 1")
        .groupBy("customer_id")
        .agg(F.max("probability").alias("probability"))
    )
    purchased_at = F.col("signal_date")
    in_year = (purchased_at >= start_of_day(date(year, 1, 1))) & (
        purchased_at < start_of_day(date(year + 1, 1, 1))
    )
    annual_spend = (
        compute_customer_spend(receipts.filter(in_year))
        .filter("spend > 0")
        .selectExpr("customer_id", "CAST(spend AS DOUBLE) AS spend")
    )
    rank_window = Window.partitionBy("shipping_country").orderBy(
        F.desc("spend_at_risk"), "customer_id"
    )
    return (
        churn_scores.join(annual_spend, "customer_id")
        .join(accounts, "customer_id")
        .withColumn("spend_at_risk", F.expr("probability * spend"))
        .select(
            "customer_id",
            "shipping_country",
            F.row_number().over(rank_window).alias("list_rank"),
            "probability",
            "spend",
            "spend_at_risk",
        )
        .filter(F.col("list_rank") <= per_country)
    )


def compute_churn_by_segment(accounts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute churn rate and spend over a cube of gender, country and tier.

    `rolled_up` is the grouping ID, a bitmask of the dimensions a row is not grouped by:
    4 for gender, 2 for country and 1 for tier.
    """
    # The cube expands each input row eightfold, so pre-aggregate accounts to the finest grain.
    segment_totals = (
        labelled_accounts(accounts, *SEGMENT_DIMENSIONS)
        .join(compute_customer_spend(receipts), "customer_id", "left")
        .groupBy(*SEGMENT_DIMENSIONS, "label")
        .agg(F.count("*").alias("accounts"), F.sum("spend").alias("amount"))
    )
    return (
        segment_totals.cube(*SEGMENT_DIMENSIONS)
        .agg(
            F.expr("CAST(grouping_id() AS INT) AS rolled_up"),
            F.expr("sum(accounts) AS customers"),
            F.expr("sum(accounts * label) AS leavers"),
            sum_money("amount").alias("spend"),
            sum_money(F.expr("if(label = 1, amount, NULL)")).alias("leaver_spend"),
        )
        .selectExpr(
            "rolled_up",
            *SEGMENT_DIMENSIONS,
            "customers",
            "leavers",
            "leavers / customers AS churn_rate",
            "spend",
            "leaver_spend",
        )
    )


def cohort_retention(accounts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute the share of each monthly signup cohort that purchases in each month from signup."""
    customer_cohorts = accounts.filter("date_created IS NOT NULL").selectExpr(
        "customer_id", "trunc(date_created, 'month') AS cohort_month"
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    by_customer_month = receipts.groupBy(
        "customer_id", F.expr("trunc(signal_date, 'month') AS month")
    )
    activity = (
        by_customer_month.agg(F.sum("price").alias("amount"))
        .join(customer_cohorts, "customer_id")
        .filter("month >= cohort_month")
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("buyers"), sum_money("amount").alias("spend"))
    )
    return activity.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
        " AS months_since",
        "cohort_size",
        "buyers",
        "buyers / cohort_size AS retention",
        "spend",
    )
