"""Train/test datasets for fitting and evaluating models."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.labels import DEFAULT_SEED
from lapsewatch.operators.examples import (
    TRAIN_SHARE,
    class_counts,
    undersampling_filter,
    label_counts,
    with_train_test_split,
)
from lapsewatch.runtime import new_temp_path

VECTOR = "vector"


def with_vector(examples: DataFrame) -> DataFrame:
    """Add a `pyspark.ml` vector column built from the `features` array."""
    return examples.withColumn(VECTOR, array_to_vector("features"))


@dataclass(frozen=True)
class Dataset:
    """Examples with a `subset` column, materialized because training reads them repeatedly."""

    examples: DataFrame
    features: Sequence[str]
    seed: int = DEFAULT_SEED

    @classmethod
    def split(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        train_share: float = TRAIN_SHARE,
        seed: int = DEFAULT_SEED,
    ) -> "Dataset":
        """Split the examples into train and test and store them as Parquet partitioned by `subset`.

        Partition pruning lets training skip test rows; column pruning lets label counts skip features.
        """
        spark = examples.sparkSession
        split_df = with_train_test_split(examples, train_share, seed)
        path = new_temp_path(spark, "examples")
        split_df.write.parquet(path, partitionBy="subset")
        return cls(spark.read.schema(split_df.schema).parquet(path), features, seed)

    def train(self, balance: bool = False) -> DataFrame:
        """Return the training examples; `balance` undersamples non-churners to match churners."""
        train_df = self.examples.filter("subset = 'train'").drop("subset")
        return train_df.filter(self._kept_by_balancing) if balance else train_df

    def test(self) -> DataFrame:
        """Return the held-out test examples, which are never balanced."""
        return self.examples.filter("subset = 'test'").drop("subset")

    def with_features(self, features: Sequence[str]) -> "Dataset":
        """Return a dataset with the same customers and split, restricted to `features`."""
        elements_sql = ", ".join(
            f"features[{self.features.index(name)}]" for name in features
        )
        examples = self.examples.withColumn(
            "features", F.expr(f"array({elements_sql})")
        )
        return Dataset(examples, features, self.seed)

    def class_counts(self) -> DataFrame:
        return class_counts(self.examples, self._kept_by_balancing)

    @cached_property
    def train_counts(self) -> Counter:
        """The number of training examples per label, before class balancing."""
        return label_counts(self.train())

    @property
    def _kept_by_balancing(self) -> Column:
        return undersampling_filter(self.train_counts, self.seed)
