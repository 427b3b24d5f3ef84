"""Labelled examples, deterministic train/test splitting, and class balancing.

An example has `customer_id`, `label` (1 churned, 0 retained) and `features`, an array of doubles.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.labels import DEFAULT_SEED, draw, binary_churn_label

MISSING_POLICIES = ("drop", "zero", "error")
TRAIN_SHARE = 0.7


def feature_array(features: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles, preserving nulls."""
    return F.expr(f"array({', '.join(f'CAST({name} AS DOUBLE)' for name in features)})")


def count_missing(features: Sequence[str]) -> Column:
    """Count how many of the named columns are null in each row."""
    return len(features) - F.size(F.array_compact(feature_array(features)))


def assemble_features(
    df: DataFrame, features: Sequence[str], missing: str = "drop"
) -> DataFrame:
    """Add the `features` array column to a feature table.

    `missing` controls how null features are handled: "drop" the row, fill with "zero", or raise an
    "error" when the row is evaluated.
    """
    if missing == "drop":
        df = df.dropna(subset=list(features))
    elif missing == "zero":
        df = df.fillna(0, subset=list(features))
    elif missing == "error":
        error_message = F.expr(
            "concat('customer ', customer_id, ' has missing features')"
        )
        df = df.filter(
            F.assert_true(count_missing(features) == 0, error_message).isNull()
        )
    else:
        raise ValueError(f"missing must be one of {MISSING_POLICIES}, not {missing!r}")
    return df.withColumn("features", feature_array(features))


def labelled_examples(
    df: DataFrame, features: Sequence[str], missing: str = "drop"
) -> DataFrame:
    """Build one example per feature table row with a non-null `churn_label`."""
    assembled = assemble_features(
        df.filter("churn_label IS NOT NULL"), features, missing
    )
    return assembled.select("customer_id", binary_churn_label(), "features")


def with_train_test_split(
    examples: DataFrame, train_fraction: float = TRAIN_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `subset` ('train' or 'test'), assigned deterministically from the customer and seed."""
    subset = F.when(draw("split", seed) < train_fraction, "train").otherwise("test")
    return examples.withColumn("subset", subset)


def label_counts(examples: DataFrame) -> Counter:
    """Count the examples per label."""
    return Counter(dict(examples.groupBy("label").count().collect()))


def undersampling_filter(counts: Counter, seed: int = DEFAULT_SEED) -> Column:
    """Build a predicate from `label_counts` that keeps all positives and about as many negatives.

    All rows are kept if negatives are not the majority or there are no positives.
    """
    positives, negatives = counts[1], counts[0]
    if not 0 < positives < negatives:
        return F.lit(True)
    return (F.col("label") == 1) | (draw("sample", seed) < positives / negatives)


def balance_classes(train: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Undersample negatives to roughly the number of positives. Reads `train` twice."""
    return train.filter(undersampling_filter(label_counts(train), seed))


def class_counts(split_examples: DataFrame, sample_filter: Column) -> DataFrame:
    """Compute each label's count and share in the 'all', 'train', 'balanced' and 'test' stages.

    Args:
        split_examples: examples with a `subset` column.
        sample_filter: the `undersampling_filter` for the training subset.
    """
    balanced = F.when((F.col("subset") == "train") & sample_filter, "balanced")
    stages = F.explode(F.array(F.lit("all"), "subset", balanced))
    return (
        split_examples.select(stages.alias("stage"), "label")
        .filter("stage IS NOT NULL")
        .groupBy("stage", "label")
        .agg(F.count("*").alias("examples"))
        .selectExpr("*", "examples / sum(examples) OVER (PARTITION BY stage) AS share")
    )


def index_labels(examples: DataFrame) -> DataFrame:
    """Index labels by descending frequency, breaking ties by ascending label.

    This matches Spark's `StringIndexer`. The models here train directly on `label`; the mapping
    is for decoding predictions from pipelines that train on the index.
    """
    by_frequency = Window.orderBy(F.desc("examples"), "label")
    counts = examples.groupBy("label").agg(F.count("*").alias("examples"))
    return counts.withColumn("label_index", F.row_number().over(by_frequency) - 1)
