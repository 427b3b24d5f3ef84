"""Categorical encoding of features with at most two distinct values, for the tree models."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorIndexer, VectorIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models.dataset import VECTOR, with_vector
from lapsewatch.runtime import create_literal_df

INDEXED_VECTOR = "indexed_vector"
CATEGORY_SCHEMA = (
    "slot int, feature string, is_categorical boolean, value_0 double, value_1 double"
)


def fit_indexer(examples: DataFrame) -> VectorIndexerModel:
    """Fit an indexer that detects binary features in one pass. Unseen values get an extra category."""
    indexer = VectorIndexer(
        inputCol=VECTOR, outputCol=INDEXED_VECTOR, maxCategories=2, handleInvalid="keep"
    )
    return indexer.fit(with_vector(examples))


def encode_categories(indexer: VectorIndexerModel, examples: DataFrame) -> DataFrame:
    """Replace categorical feature values with category indices, leaving other features unchanged."""
    indexed = indexer.transform(with_vector(examples))
    return indexed.withColumn("features", vector_to_array(INDEXED_VECTOR)).select(
        *examples.columns
    )


def build_category_table(
    spark: SparkSession, indexer: VectorIndexerModel, features: Sequence[str]
) -> DataFrame:
    """Return the values encoded as 0 and 1 per feature. Zero, or else the smaller value, maps to 0."""
    category_maps = indexer.categoryMaps
    rows = []
    for slot, name in enumerate(features):
        values = {code: value for value, code in category_maps.get(slot, {}).items()}
        rows.append((slot, name, bool(values), values.get(0), values.get(1)))
    return create_literal_df(spark, rows, CATEGORY_SCHEMA)
