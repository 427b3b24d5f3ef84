"""Filters that prune a large stored table to the keys affected by a batch."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.skew import lookup_join
from lapsewatch.runtime import materialize

BROADCAST_KEYS_SETTING = "spark.lapsewatch.maxBroadcastKeys"
DEFAULT_BROADCAST_KEYS = 2_000_000

# A Bloom filter has one 64-bit word for every four keys, within these bounds.
_FILTER_WORDS = (1 << 10, 1 << 23)
_BITS_PER_KEY = 4
_MAX_RANGES = 48

KeyFilter = Callable[[DataFrame], DataFrame]


def build_key_filter(keys: DataFrame) -> KeyFilter:
    """Return a function that semi-joins a table to `keys`, which must be distinct.

    Keys are counted up front, as adaptive execution would only learn their count after shuffling
    the table. Small key sets are broadcast, so the table is filtered during the scan with no
    shuffle. For larger sets, a broadcast Bloom filter prunes rows before a salted shuffle join.
    Key columns must be fixed-width, such as ids and digests.
    """
    limit = int(
        keys.sparkSession.conf.get(BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS))
    )
    if (num_keys := keys.count()) <= limit:
        return lambda df: df.join(F.broadcast(keys), keys.columns, "left_semi")
    bloom_filter = build_bloom_filter(keys, num_keys)
    return lambda df: lookup_join(bloom_filter(df), keys, keys.columns, "left_semi")


def build_bloom_filter(keys: DataFrame, num_keys: int) -> KeyFilter:
    """Return a scan-time Bloom filter for `keys`, sized for `num_keys`. Allows false positives."""
    min_words, max_words = _FILTER_WORDS
    key_hash = F.xxhash64(*(F.col(key.name).cast(key.dataType) for key in keys.schema))
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % min(
        max(num_keys // 4, min_words), max_words
    )
    offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    words = materialize(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return lambda df: df.join(F.broadcast(words), might_contain, "left_semi")


def build_range_predicate(df: DataFrame, column: str, reach: int = 0) -> Column:
    """Build a predicate covering every value of an integer column in `df`, plus or minus `reach`.

    The predicate is a small set of ranges that Parquet can use to skip files and pages. An outlier
    gets its own range, so the values in between can still be skipped.
    """
    min_value, max_value = df.select(F.min(column), F.max(column)).first()
    if min_value is None:
        return F.lit(False)
    bucket = F.floor(
        (F.col(column).cast("double") - min_value)
        * (_MAX_RANGES / (max_value - min_value + 1))
    )
    ranges = (
        df.dropna(subset=column)
        .groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return reduce(
        or_,
        (F.col(column).between(low - reach, high + reach) for _, low, high in ranges),
    )
