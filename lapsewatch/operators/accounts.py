"""Operations on the account table: validation, labels, profile features and upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.functions.dates import whole_days_until
from lapsewatch.functions.labels import binary_churn_label
from lapsewatch.operators.skew import lookup_join
from lapsewatch.spec import GENDER_FLAGS, FeatureSpec

SEGMENT_DIMENSIONS = ("gender", "shipping_country", "premier")


def require_unique_ids(accounts: DataFrame) -> None:
    """Raise ValueError on a null or duplicate `customer_id`, which would multiply feature rows."""
    counts = accounts.groupBy("customer_id").count()
    violation = counts.filter("customer_id IS NULL OR count > 1").first()
    if violation is not None:
        raise ValueError(
            "account ids must be filled and unique, but"
            f" {violation['count']} account(s) have customer_id {violation.customer_id}"
        )


def labelled_accounts(accounts: DataFrame, *columns: str) -> DataFrame:
    """Select `customer_id`, `label` and `columns` for accounts with a non-null churn label."""
    return accounts.filter("churn_label IS NOT NULL").select(
        "customer_id", binary_churn_label(), *columns
    )


def of_known_customers(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Filter activity rows to those whose `customer_id` exists in `accounts`."""
    return lookup_join(
        rows, accounts.select("customer_id"), ["customer_id"], "left_semi"
    )


def profile_features(accounts: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return each account's `churn_label`, one-hot encoded tier and gender, age and tenure.

    A null or unknown tier or gender encodes as all zeros. Age is the as-of year minus the birth
    year and is not validated.
    """
    encoded = accounts.selectExpr(
        "*",
        *(f"CAST(premier <=> {tier} AS INT) AS premier_{tier}" for tier in spec.tiers),
        *(
            f"CAST(gender <=> '{code}' AS INT) AS {flag}"
            for flag, code in GENDER_FLAGS.items()
        ),
        f"try_subtract({spec.as_of.year}, year_of_birth) AS age",
    ).withColumn("tenure_days", whole_days_until(F.col("date_created"), spec.as_of))
    return encoded.select("customer_id", "churn_label", *spec.profile_features)


def merge_accounts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` accounts into `existing` by `customer_id`, replacing matched rows in full.

    `merge_action` records the outcome: 'inserted', 'updated', 'unchanged' or 'kept'.
    """
    attributes = F.struct(
        *(name for name in schemas.ACCOUNTS.names if name != "customer_id")
    )
    return (
        existing.select("customer_id", attributes.alias("old"))
        .join(
            incoming.select("customer_id", attributes.alias("new")),
            "customer_id",
            "full",
        )
        .selectExpr(
            "customer_id",
            "coalesce(new, old) AS details",
            # Struct equality treats null fields as equal.
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN new IS NULL THEN 'kept'
                    WHEN old = new THEN 'unchanged'
                    ELSE 'updated' END AS merge_action""",
        )
        .select("customer_id", "details.*", "merge_action")
    )
