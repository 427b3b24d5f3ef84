"""Business reports and data quality checks on model inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import audits, history, retention, returns, traffic
from lapsewatch.queries.defaults import SPEC, reporting_year
from lapsewatch.sources.tables import ShopTables
from lapsewatch.spec import FeatureSpec


def retention_shortlist(
    spark: SparkSession,
    data_dir: str,
    spec: FeatureSpec = SPEC,
    run_name: str = "boosted_plain",
) -> DataFrame:
    """Return the top 100 customers per country by churn probability times last year's spend."""
    tables = ShopTables(spark, data_dir)
    scores = tables.scores.filter(F.col("run_name") == run_name)
    return retention.build_shortlist(
        scores, tables.accounts, tables.receipts, reporting_year(spec)
    )


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and churned spend by gender, country and tier, with all subtotals."""
    tables = ShopTables(spark, data_dir)
    return retention.compute_churn_by_segment(tables.accounts, tables.receipts)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly signup cohort that purchases in each month since signup."""
    tables = ShopTables(spark, data_dir)
    return retention.cohort_retention(tables.accounts, tables.receipts)


def repurchase_survival(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Estimate Kaplan-Meier repurchase curves per tier to show when inactivity indicates churn."""
    tables = ShopTables(spark, data_dir)
    return history.repurchase_survival(tables.accounts, tables.receipts, spec.as_of)


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate and most common return reason."""
    tables = ShopTables(spark, data_dir)
    return returns.product_return_rates(tables.receipts, tables.returns)


def browsing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly session conversion funnel for churned and retained customers."""
    tables = ShopTables(spark, data_dir)
    return traffic.browsing_funnel(tables.accounts, tables.sessions)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers for each day with traffic."""
    return traffic.estimate_active_customers(ShopTables(spark, data_dir).sessions)


def approx_heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bots and shared accounts: customers with at least 0.2% of identified sessions."""
    return traffic.find_heavy_visitors(ShopTables(spark, data_dir).sessions)


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, null keys, unknown customers and invalid timestamps in activity tables."""
    tables = ShopTables(spark, data_dir)
    return audits.audit_input_quality(
        tables.accounts, tables.receipts, tables.returns, tables.sessions
    )


def code_domain_audit(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """List the categorical codes in the data and flag those the features do not cover."""
    tables = ShopTables(spark, data_dir)
    return audits.audit_code_domains(
        tables.accounts, tables.receipts, tables.returns, spec
    )


def session_counter_drift(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Compute each session counter's monthly distribution drift (PSI) against the previous year."""
    sessions = ShopTables(spark, data_dir).sessions
    return audits.compute_counter_drift(sessions, reporting_year(spec), spec.counters)
