"""Data quality audits of the input tables, to be reviewed before building features."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import start_of_day
from lapsewatch.functions.digests import row_digest
from lapsewatch.operators.skew import hot_keys, salted_join
from lapsewatch.runtime import run_concurrently
from lapsewatch.schemas import SESSION_COUNTERS
from lapsewatch.spec import GENDER_FLAGS, CHURNED_CODE, RETAINED_CODE, FeatureSpec

# Lower bounds of the drift buckets: 0, 1, 2-3, 4-7, 8-15, 16+. Negatives and nulls each get their own.
DRIFT_EDGES = (0, 1, 2, 4, 8, 16)


def audit_input_quality(
    accounts: DataFrame, receipts: DataFrame, returns: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Count duplicates, invalid keys, invalid timestamps and negative amounts per activity table."""
    tables = [
        ("receipt_lines", receipts, "signal_date", ["item_qty", "price"]),
        ("return_lines", returns, "signal_date", ["item_qty"]),
        ("web_sessions", sessions, "start_time", SESSION_COUNTERS),
    ]
    checks = [partial(_audit_table, accounts, *table) for table in tables]
    return reduce(
        DataFrame.unionByName, run_concurrently(accounts.sparkSession, checks)
    )


def _audit_table(
    accounts: DataFrame, name: str, table: DataFrame, time: str, amounts: Sequence[str]
) -> DataFrame:
    # Deduplicate on a digest of the full row to avoid shuffling free-text columns.
    distinct_rows = table.groupBy(
        row_digest(table.schema).alias("digest"),
        "customer_id",
        F.col(time).alias("time"),
        F.expr(" OR ".join(f"{amount} < 0" for amount in amounts)).alias("is_negative"),
    ).agg(F.count("*").alias("copies"))
    account_lookup = accounts.selectExpr(
        "customer_id", "date_created", "true AS has_account"
    )
    skewed_keys = hot_keys(table, ["customer_id"])
    checks = {
        "null_customer_rows": "customer_id IS NULL",
        "unknown_customer_rows": "customer_id IS NOT NULL AND has_account IS NULL",
        "null_time_rows": "time IS NULL",
        "before_account_rows": "time < date_created",
        "negative_rows": "is_negative",
    }
    return salted_join(
        distinct_rows, account_lookup, ["customer_id"], "left", hot_left=skewed_keys
    ).selectExpr(
        f"'{name}' AS table_name",
        "coalesce(sum(copies), 0) AS total_rows",
        "coalesce(sum(copies - 1), 0) AS repeated_rows",
        *(
            f"coalesce(sum(if({condition}, copies, 0)), 0) AS {metric}"
            for metric, condition in checks.items()
        ),
        "min(time) AS first_time",
        "max(time) AS last_time",
    )


def audit_code_domains(
    accounts: DataFrame, receipts: DataFrame, returns: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Report the frequency of each categorical code and whether the feature definitions list it."""
    account_codes = {
        "churn_label": (RETAINED_CODE, CHURNED_CODE),
        "gender": tuple(GENDER_FLAGS.values()),
        "premier": spec.tiers,
    }
    receipt_codes = {"division_id": spec.divisions, "source_id": spec.payment_sources}
    return (
        _count_code_usage("customer_accounts", accounts, account_codes)
        .unionByName(_count_code_usage("receipt_lines", receipts, receipt_codes))
        .unionByName(
            _count_code_usage(
                "return_lines", returns, {"source_id": spec.return_sources}
            )
        )
    )


def _count_code_usage(
    name: str, table: DataFrame, known_codes: Mapping[str, Sequence]
) -> DataFrame:
    code_structs = ", ".join(
        f"named_struct('column_name', '{column}', 'code', CAST({column} AS STRING), 'is_listed',"
        f" array_contains(array({', '.join(map(repr, values))}), {column}) <=> true)"
        for column, values in known_codes.items()
    )
    return (
        table.selectExpr("customer_id", f"inline(array({code_structs}))")
        .groupBy("column_name", "code", "is_listed")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT customer_id) AS customers"),
        )
        .selectExpr(
            f"'{name}' AS table_name",
            "*",
            "row_count / sum(row_count) OVER (PARTITION BY column_name) AS share",
        )
    )


def compute_counter_drift(
    sessions: DataFrame, year: int, counters: Sequence[str] = SESSION_COUNTERS
) -> DataFrame:
    """Compute each counter's monthly population stability index in `year` against the prior year.

    Bucket proportions use add-one (Laplace) smoothing, so the index is defined for empty buckets.
    """
    bucket_count = len(DRIFT_EDGES) + 2

    def build_bucket_sql(counter: str) -> str:
        when_clauses = " ".join(
            f"WHEN {counter} < {edge} THEN {i}" for i, edge in enumerate(DRIFT_EDGES, 1)
        )
        return f"CASE WHEN {counter} IS NULL THEN 0 {when_clauses} ELSE {bucket_count - 1} END"

    start_time = F.col("start_time")
    in_date_range = (start_time >= start_of_day(date(year - 1, 1, 1))) & (
        start_time < start_of_day(date(year + 1, 1, 1))
    )
    shares_sql = ", ".join(
        f"(sum(if(bucket = {i}, count, 0)) + 1) / (sum(count) + {bucket_count})"
        for i in range(bucket_count)
    )
    # A null month_start marks the baseline period. Pre-aggregate by bucket combination to avoid
    # unpivoting every session.
    distributions = (
        sessions.filter(in_date_range)
        .selectExpr(
            f"if(year(start_time) = {year}, trunc(start_time, 'month'), NULL) AS month_start",
            *(f"{build_bucket_sql(counter)} AS {counter}" for counter in counters),
        )
        .groupBy("month_start", *counters)
        .count()
        .unpivot(["month_start", "count"], list(counters), "counter_name", "bucket")
        .groupBy("month_start", "counter_name")
        .agg(F.expr("sum(count) AS sessions"), F.expr(f"array({shares_sql}) AS shares"))
    )
    return (
        distributions.selectExpr(
            "*",
            """max(if(month_start IS NULL, struct(sessions, shares), NULL))
               OVER (PARTITION BY counter_name) AS baseline""",
        )
        .dropna(subset=["month_start", "baseline"])
        .selectExpr(
            "month_start",
            "counter_name",
            "sessions",
            "baseline.sessions AS baseline_sessions",
            """aggregate(zip_with(shares, baseline.shares, (m, b) -> (m - b) * ln(m / b)),
                         0D, (total, term) -> total + term) AS psi""",
        )
    )
