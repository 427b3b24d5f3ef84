"""Salted joins for skewed data, where a hot key such as the guest account dominates a table.

Aggregations do not need salting because they combine rows before the shuffle. Joins on raw rows
do: adaptive query execution (AQE) splits a skewed join only if neither side has just been
aggregated on the join key, and it never splits the right side of a left join.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.runtime import shuffle_partitions

HOT_ROWS_SETTING = "spark.lapsewatch.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000

# Any key outside the top 1,000 holds under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 32


@dataclass(frozen=True)
class HotKeys:
    """Expressions for whether a row's key `is_hot` and how many `salts` it needs (1 if not hot)."""

    is_hot: Column
    salts: Column


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect keys with very high row counts, returning None if there are none.

    Counts are estimated from a small sample of the key columns. They affect only how work is
    distributed, never the results.
    """
    row_threshold = int(
        rows.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
    )
    sample_threshold = min(row_threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    hot_key_counts = (
        rows.select(*keys)
        .sample(sample_threshold / row_threshold, seed=0)
        .groupBy(*keys)
        .count()
        .filter(f"count >= {sample_threshold}")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(key_hash, "count")
        .collect()
    )
    if not hot_key_counts:
        return None
    # Use just enough salts that no salted key is still hot. Powers of two limit the CASE branches.
    hashes_by_salt_count = defaultdict(list)
    max_salts = shuffle_partitions(rows.sparkSession)
    for hash_value, count in hot_key_counts:
        hashes_by_salt_count[
            min(1 << (count // sample_threshold).bit_length(), max_salts)
        ].append(hash_value)
    cases = [
        F.when(key_hash.isin(hashes), salt_count)
        for salt_count, hashes in hashes_by_salt_count.items()
    ]
    return HotKeys(
        key_hash.isin([hash_value for hash_value, _ in hot_key_counts]),
        F.coalesce(*cases, F.lit(1)),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Perform `left.join(right, keys, how)`, salting hot keys to spread them across partitions.

    Args:
        how: "inner" or "left". "left_semi" and "left_anti" are also supported without `hot_right`.
        hot_left: `hot_keys` of the left side, or of a DataFrame it is derived from.
        hot_right: `hot_keys` of the right side. For a left join, these must be computed from
            exactly that DataFrame.
    """
    salt_columns = []
    if hot_left is not None:
        left, right = _salt_hot_keys(left, right, hot_left, "_left_salt")
        salt_columns.append("_left_salt")
    if hot_right is None:
        return left.join(right, [*keys, *salt_columns], how).drop(*salt_columns)

    if how not in ("inner", "left"):
        raise ValueError(f"the right side of a {how} join cannot be split")
    # Null join keys never match, so avoid shuffling them or replicating left rows for them.
    keys_not_null = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    non_null_hot_keys = HotKeys(
        hot_right.is_hot & keys_not_null,
        F.when(keys_not_null, hot_right.salts).otherwise(1),
    )
    right = right.filter(keys_not_null).withColumn("_found", F.lit(True))
    right, left = _salt_hot_keys(right, left, non_null_hot_keys, "_right_salt")
    salt_columns.append("_right_salt")
    # A key that is hot on the right always has a match there, so drop unmatched left replicas.
    joined = left.join(right, [*keys, *salt_columns], how).filter(
        F.col("_found") | ~non_null_hot_keys.is_hot
    )
    return joined.drop(*salt_columns, "_found")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join raw rows to a table with one row per key, salting the keys that are hot in `rows`."""
    return salted_join(rows, lookup, keys, how, hot_left=hot_keys(rows, keys))


def _salt_hot_keys(
    skewed_df: DataFrame, other_df: DataFrame, skewed_keys: HotKeys, salt_column: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot-key rows of `skewed_df` and replicate those of `other_df` once per salt.

    The salt is derived from the source partition ID. Unlike a row hash, it separates exact
    duplicates, and unlike a random number, it is stable across task retries.
    """
    row_salt = F.spark_partition_id() % skewed_keys.salts
    exploded_salts = F.explode(F.sequence(F.lit(0), skewed_keys.salts - 1))
    return skewed_df.withColumn(salt_column, row_salt), other_df.withColumn(
        salt_column, exploded_salts
    )
