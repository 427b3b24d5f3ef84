"""Jobs that publish tables derived from the labelled examples."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from lapsewatch.models import categories, segments
from lapsewatch.plans.reports import write_report
from lapsewatch.runtime import materialize, create_literal_df
from lapsewatch.sources.stored import StoredTable


def publish_indexed_examples(
    examples: DataFrame, features: Sequence[str], output_dir: str
) -> DataFrame:
    """Write the examples with their binary features indexed, and return the category mapping."""
    spark = examples.sparkSession
    examples = materialize(examples)
    table = StoredTable(spark, f"{output_dir}/indexed_examples")
    if examples.isEmpty():
        table.replace(examples)
        return create_literal_df(spark, [], categories.CATEGORY_SCHEMA)
    indexer = categories.fit_indexer(examples)
    table.replace(categories.encode_categories(indexer, examples))
    return categories.build_category_table(spark, indexer, features)


def publish_segments(
    examples: DataFrame, features: Sequence[str], output_dir: str
) -> StoredTable:
    """Write each customer's behavioural segment and a report of the segment profiles."""
    spark = examples.sparkSession
    table = StoredTable(spark, f"{output_dir}/segments")
    with table.replacing(segments.segment_customers(examples, features)) as (
        segments_df,
        folder,
    ):
        write_report(
            spark, folder, {"segments": partial(segments.segment_profiles, segments_df)}
        )
    return table
