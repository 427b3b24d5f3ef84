"""The binary churn label and deterministic, hash-based customer sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.spec import CHURNED_CODE

DEFAULT_SEED = 42


def binary_churn_label(churned_code: int = CHURNED_CODE) -> Column:
    """Return `label`: 1 if `churn_label` equals `churned_code`, otherwise 0 (including null)."""
    return F.expr(f"CAST(churn_label <=> {churned_code:d} AS INT) AS label")


def customer_sampling_hash(salt: str, seed: int) -> Column:
    """Return a 32-bit hash of `salt`, `seed` and `customer_id`.

    Unlike `rand` or `randomSplit`, it is stable across repartitioning and task retries, and any
    engine with MD5 can reproduce it. Different salts give independent samples.
    """
    digest = F.md5(F.concat_ws(":", F.lit(f"{salt}:{seed}"), "customer_id"))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def draw(salt: str, seed: int) -> Column:
    """Scale `customer_sampling_hash` to a uniform value in [0, 1)."""
    return customer_sampling_hash(salt, seed) / 2.0**32
