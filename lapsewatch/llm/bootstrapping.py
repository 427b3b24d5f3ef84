"""Pattern-based bootstrapping of trusted values from a seed set, using only DataFrames."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.scratch import Scratch


@dataclass(frozen=True)
class Bootstrap:
    """Iteratively propagates confidence over the bipartite graph of patterns and values.

    Seeds have confidence 1. A pattern's confidence is the mean over its distinct values, smoothed
    by adding one to the denominator. A pattern that meets `min_confidence` and has at least
    `min_support` trusted values propagates its confidence to all its values. Smoothing makes
    confidence decay with each hop, which limits semantic drift from the seeds.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    min_support: int = 3

    def trusted_values(
        self, occurrences: DataFrame, seeds: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return `value` and `confidence` for the seeds and the values discovered from them.

        `occurrences` has `pattern` and `value` columns; duplicate pairs count once.
        """
        edges = scratch.store(
            occurrences.select("pattern", "value").distinct(), "edges"
        )
        seed_scores = seeds.select("value", F.lit(1.0).alias("confidence"))
        trusted = scratch.store(seed_scores.distinct(), "values")
        for _ in range(self.iterations):
            patterns = scratch.store(self.reliable_patterns(edges, trusted), "patterns")
            propagated = edges.join(patterns, "pattern").select("value", "confidence")
            max_scores = (
                propagated.unionByName(trusted).groupBy("value").max("confidence")
            )
            trusted = scratch.store(max_scores.toDF("value", "confidence"), "values")
        return trusted

    def reliable_patterns(self, edges: DataFrame, trusted: DataFrame) -> DataFrame:
        """Return `pattern`, `support` and `confidence` for patterns that meet both thresholds."""
        # Decimal sums are independent of row order, so the threshold check is deterministic.
        confidence_sum = F.sum(F.col("confidence").cast("decimal(7,6)")).cast("double")
        return (
            edges.join(trusted, "value", "left")
            .groupBy("pattern")
            .agg(
                F.count("confidence").alias("support"),
                (confidence_sum / (F.count("*") + 1)).alias("confidence"),
            )
            .filter(F.col("support") >= self.min_support)
            .filter(F.col("confidence") >= self.min_confidence)
        )
