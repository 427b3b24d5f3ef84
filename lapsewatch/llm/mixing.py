"""Mix sources to target weights with hash-based sampling, using only DataFrame functions.

Each document gets a deterministic sampling hash (`draw`). A source whose target is 1.4 times its
word count contributes every document once, plus a second copy of those with a hash below a
threshold. The threshold comes from a histogram of word counts by hash prefix; only the bucket that
crosses the budget is refined. Documents are never sorted, and each source is within half a document
of its target, plus rounding. All budgets use the same hashes, so a smaller mix is a subset of every
larger one.

Null text counts as zero words, a null source is treated as a regular source, and a row with a null
id is hashed by its text. Duplicate rows each count; they share a hash, so they are included or
excluded together. A source with no words or no weight contributes nothing. Empty input returns no
rows. Other columns pass through unchanged, regardless of their names.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.columns import WORD_PATTERN
from lapsewatch.llm.scratch import Scratch, store
from lapsewatch.runtime import broadcast_if_small

DRAW_BITS = 60
BUCKET_BITS = 10


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. `thresholds` has one row per source and budget, `sizes` one per document."""

    sizes: DataFrame
    thresholds: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def decisions(self, budget: float = 1.0) -> DataFrame:
        """Return each document's `size`, source size and target, `copies` and words `taken`."""
        return self._with_copies(self.sizes, budget).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "source",
            "copies",
        )

    def apply(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Resample `docs`, returning the planned number of copies of each row."""
        hashed_df = docs.select(
            F.struct("*").alias("row"), _source_column(), _sampling_hash(self.seed)
        )
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return (
            self._with_copies(hashed_df, budget).select("row", repeats).select("row.*")
        )

    def _with_copies(self, hashed_df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(f"this mix was planned for the budgets {self.budgets}")
        thresholds = self.thresholds.filter(F.col("budget") == budget)
        copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")
        return _join_by_source(hashed_df, thresholds).withColumn(
            "copies", copies.cast("int")
        )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]), source_index % len(cycle)
    )
    return docs.select(_source_column()).distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Compute sampling thresholds for each budget, given as a fraction of all words in `docs`.

    Each budget is split across sources by `weights` (`source`, `weight`). A source is capped at
    `max_epochs` times its word count; any shortfall is redistributed to the others by weight.
    """
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    if not budgets or budgets[0] < 0 or max_epochs < 1:
        raise ValueError("a mix needs budgets of 0 or more and at least one epoch")
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes = store(
        docs.select(
            "doc_id", _source_column(), n_words.alias("size"), _sampling_hash(seed)
        ),
        "mix-sizes",
    )
    with Scratch(docs.sparkSession, "mixing") as scratch:
        targets = scratch.store(
            _compute_targets(sizes, weights, budgets, max_epochs), "targets"
        )
        partial_epoch_thresholds = _find_thresholds(sizes, targets, scratch)
        thresholds = targets.join(partial_epoch_thresholds, "goal", "left").fillna(
            0, ["threshold"]
        )
        thresholds = store(thresholds.drop("goal", "remaining"), "mix-thresholds")
    return MixPlan(sizes, thresholds, budgets, seed)


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _sampling_hash(seed: int) -> Column:
    hashed = F.xxhash64(F.lit(seed), "doc_id", "text")
    return F.shiftrightunsigned(hashed, 64 - DRAW_BITS).alias("draw")


def _join_by_source(df: DataFrame, per_source_df: DataFrame) -> DataFrame:
    lookup_df = broadcast_if_small(
        per_source_df.withColumnRenamed("source", "other_source")
    )
    return df.join(lookup_df, F.col("source").eqNullSafe(F.col("other_source"))).drop(
        "other_source"
    )


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute the target per source and budget, split into full `epochs` and `remaining` words."""
    source_weights = weights.select(_source_column(), F.col("weight").cast("double"))
    sources = (
        sizes.select("source", "size")
        .unionByName(source_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.max("weight"), F.lit(0.0)).alias("weight"),
        )
        .filter(F.col("source_size").isNotNull())
        .withColumn("budget", F.explode(F.lit(list(budgets))))
    )
    size = F.col("source_size")
    weight = F.col("weight")

    # Water-filling: sources reach their cap in order of size / weight. Each row assumes the earlier
    # sources are capped and computes a level (words per unit weight) for the rest. The actual level
    # is the maximum of these.
    budget_window = Window.partitionBy("budget")
    asc_window = budget_window.orderBy(
        F.try_divide(size, weight).asc_nulls_last(), F.col("source").asc()
    )
    desc_window = budget_window.orderBy(
        F.try_divide(size, weight).desc_nulls_first(), F.col("source").desc()
    )
    capped_words = max_epochs * (F.sum(size).over(asc_window) - size)
    remaining_budget = F.col("budget") * F.sum(size).over(budget_window) - capped_words
    level = F.coalesce(F.max("level").over(budget_window), F.lit(0.0))
    target_words = F.round("target").cast("long")
    divisor = F.greatest(size, F.lit(1))
    return (
        sources.withColumn(
            "level", F.try_divide(remaining_budget, F.sum(weight).over(desc_window))
        )
        .withColumn(
            "target", F.least(level * weight, (max_epochs * size).cast("double"))
        )
        .select(
            F.monotonically_increasing_id().alias("goal"),
            "source",
            "budget",
            "source_size",
            "target",
            F.call_function("div", target_words, divisor).alias("epochs"),
            (target_words % divisor).alias("remaining"),
        )
    )


def _find_thresholds(
    sizes: DataFrame, targets: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find the hash threshold that best matches each `goal`'s nonzero `remaining` word count."""
    boundaries = targets.filter(F.col("remaining") > 0).select(
        "goal", "source", "remaining", F.lit(0).alias("bucket")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("goal").orderBy("bucket")
    ) - F.col("words")
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        histogram = (
            _join_by_source(sizes.filter(F.col("size") > 0), boundaries)
            .filter(F.shiftright("draw", shift + BUCKET_BITS) == F.col("bucket"))
            .groupBy(
                "goal",
                "source",
                "remaining",
                F.shiftright("draw", shift).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
        )
        boundary_buckets = histogram.withColumn(
            "remaining", F.col("remaining") - preceding_words
        ).filter(F.col("remaining").between(0, F.col("words") - 1))
        boundaries = scratch.store(boundary_buckets, "boundaries")
        if boundaries.filter(F.col("lowest") < F.col("highest")).isEmpty():
            break
    round_up = (2 * F.col("remaining") >= F.col("words")).cast("long")
    return boundaries.select("goal", (F.col("lowest") + round_up).alias("threshold"))
