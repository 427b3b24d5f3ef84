"""Running sums and maxima over ordered groups of any size.

A window function sorts each group in a single task. This module range-partitions large groups
instead, applies the window within each partition, then adds offsets from preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.numbers import null_to_zero
from lapsewatch.operators.skew import HotKeys
from lapsewatch.runtime import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add aggregates over the preceding rows in each group. Intended for a few large groups.

    Each column C in `sums` adds `C_before` and the group-wide `C_total`, both defaulting to 0.
    Each column in `maxima` adds `C_before`, defaulting to null. Ties are ordered arbitrarily.
    """
    # Break ties by source partition ID so that many identical rows can still span several ranges.
    partitioned = materialize(
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_range")
        .withColumn("_range", F.spark_partition_id())
    ).withColumn("_piece", F.struct("_range", *keys))

    partition_aggregates = partitioned.groupBy("_range", *keys).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
    )
    sum_columns = [
        f"{name}_{suffix}" for name in sums for suffix in ("before", "total")
    ]
    max_columns = [f"{name}_before" for name in maxima]
    # Only a partition's first and last groups can span other partitions, so this has at most two
    # rows per shuffle partition regardless of data size.
    offsets = (
        _with_window_aggregates(partition_aggregates, keys, ["_range"], sums, maxima)
        .withColumn("_pieces", F.count("*").over(Window.partitionBy(*keys)))
        .filter("_pieces > 1")
        .withColumns(
            {
                f"{name}_total": F.col(f"{name}_total") - null_to_zero(name)
                for name in sums
            }
        )
        .select(
            F.struct("_range", *keys).alias("_piece"),
            F.struct(*sum_columns, *max_columns).alias("_elsewhere"),
        )
    )
    return (
        _with_window_aggregates(partitioned, ["_range", *keys], order_by, sums, maxima)
        .join(F.broadcast(offsets), "_piece", "left")
        .withColumns(
            {
                name: F.col(name) + null_to_zero(f"_elsewhere.{name}")
                for name in sum_columns
            }
        )
        .withColumns(
            {name: F.greatest(name, f"_elsewhere.{name}") for name in max_columns}
        )
        .select(*df.columns, *sum_columns, *max_columns)
    )


def with_skew_aware_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    skewed_keys: HotKeys | None,
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add the `with_running_totals` columns for many small groups and a few skewed ones.

    Only `skewed_keys`, as detected by `skew.hot_keys`, incur the cost of range partitioning.
    All other groups need a single shuffle.
    """
    if skewed_keys is None:
        return _with_window_aggregates(df, keys, order_by, sums, maxima)
    return _with_window_aggregates(
        df.filter(~skewed_keys.is_hot), keys, order_by, sums, maxima
    ).unionByName(
        with_running_totals(
            df.filter(skewed_keys.is_hot), keys, order_by, sums=sums, maxima=maxima
        )
    )


def _with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(
            null_to_zero(F.sum(name).over(preceding_window)).alias(f"{name}_before")
            for name in sums
        ),
        *(
            null_to_zero(F.sum(name).over(full_window)).alias(f"{name}_total")
            for name in sums
        ),
        *(
            F.max(name).over(preceding_window).alias(f"{name}_before")
            for name in maxima
        ),
    )
