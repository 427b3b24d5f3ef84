"""Line-level views that join accounts, purchases, returns and sessions."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import retention, returns, traffic
from lapsewatch.operators.accounts import of_known_customers
from lapsewatch.operators.skew import hot_keys, lookup_join, salted_join
from lapsewatch.sources.tables import ShopTables


def sorted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts sorted by ascending customer ID, matching the text export order."""
    return ShopTables(spark, data_dir).accounts.orderBy("customer_id")


def accounts_with_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with its exact total spend, which is null if it has no priced lines."""
    tables = ShopTables(spark, data_dir)
    return tables.accounts.join(
        retention.compute_customer_spend(tables.receipts), "customer_id", "left"
    )


def customer_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join receipt lines to account attributes, dropping lines from unknown customers."""
    tables = ShopTables(spark, data_dir)
    return lookup_join(tables.receipts, tables.accounts, ["customer_id"])


def customer_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join accounts to their return lines, keeping accounts with no returns."""
    tables = ShopTables(spark, data_dir)
    skewed_keys = hot_keys(tables.returns, ["customer_id"])
    return salted_join(
        tables.accounts, tables.returns, ["customer_id"], "left", hot_right=skewed_keys
    )


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions of known customers."""
    tables = ShopTables(spark, data_dir)
    return of_known_customers(tables.sessions, tables.accounts)


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join receipt lines to their return lines, keeping lines that were never returned."""
    tables = ShopTables(spark, data_dir)
    return returns.match_returns(tables.accounts, tables.receipts, tables.returns)


def returned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, receipt and return IDs of receipt lines matched to a return ID."""
    joined_df = match_returns(spark, data_dir)
    return joined_df.filter("return_id IS NOT NULL").select(
        "customer_id", "receipt_id", "return_id"
    )


def unmatched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find return lines with no matching purchase and report which join key failed to match."""
    tables = ShopTables(spark, data_dir)
    return returns.unmatched_returns(tables.accounts, tables.receipts, tables.returns)


def browsing_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's browsing activity in the prior 7 days and last session at order time."""
    tables = ShopTables(spark, data_dir)
    return traffic.browsing_before_purchase(tables.receipts, tables.sessions)
