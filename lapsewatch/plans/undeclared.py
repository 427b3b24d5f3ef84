"""Load tab-separated files with an inferred schema, without dropping any lines."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import inference
from lapsewatch.runtime import broadcast_if_small, run_concurrently, materialize
from lapsewatch.sources.delivery import NULL_TOKEN, read_files
from lapsewatch.sources.stored import StoredTable

_FILE_KEY = ["folder", "file_name"]
_FIELD_KEY = [*_FILE_KEY, "field_position"]
_COLUMN_KEY = ["folder", "field_position"]


def inferred_table(spark: SparkSession, output_dir: str, folder: str) -> StoredTable:
    """Return the target table for the files in `folder`."""
    # The prefix and URL encoding prevent hidden folder names and path traversal.
    return StoredTable(spark, f"{output_dir}/undeclared/table-{quote(folder, safe='')}")


def load_files_with_inferred_schema(
    spark: SparkSession,
    path: str,
    output_dir: str,
    file_pattern: str = "*",
    names: Sequence[str] = (),
    null_token: str = NULL_TOKEN,
) -> DataFrame:
    """Run `load_lines_with_inferred_schema` on a file, or on all matching files in a folder tree."""
    lines = read_files(spark, path, file_pattern)
    return load_lines_with_inferred_schema(lines, output_dir, names, null_token)


def load_lines_with_inferred_schema(
    lines: DataFrame,
    output_dir: str,
    names: Sequence[str] = (),
    null_token: str = NULL_TOKEN,
) -> DataFrame:
    """Write one typed table per folder and return a profile comparing each file with its schema.

    `names` defines the columns. If omitted, the most common field count is used and the columns
    are named `field_1` and so on. Lines with a different field count are also stored; see
    `inference.parse_with_column_types`.
    """
    profile_df = materialize(_profile_files(lines, len(names), null_token))
    types_df = materialize(
        profile_df.groupBy(*_COLUMN_KEY)
        .agg(*(F.sum(name).alias(name) for name in inference.TYPE_COUNT_COLUMNS))
        .selectExpr(*_COLUMN_KEY, f"{inference.INFERRED_TYPE_EXPR} AS table_type")
    )
    columns_by_folder = defaultdict(list)
    for folder, position, data_type in sorted(types_df.collect()):
        columns_by_folder[folder].append(
            (names[position - 1] if names else f"field_{position}", data_type)
        )

    def write_table(folder: str) -> None:
        folder_lines = lines.filter(F.col("folder") == folder)
        table = inferred_table(lines.sparkSession, output_dir, folder)
        table.replace(
            inference.parse_with_column_types(
                folder_lines, columns_by_folder[folder], null_token
            )
        )

    run_concurrently(
        lines.sparkSession,
        [partial(write_table, folder) for folder in columns_by_folder],
    )
    range_types = {"number": "'bigint', 'double'", "time": "'timestamp'"}
    return profile_df.join(types_df, _COLUMN_KEY).selectExpr(
        *_FIELD_KEY,
        "total_lines",
        "misfit_lines",
        "coalesce(null_fields, 0) AS null_fields",
        f"{inference.INFERRED_TYPE_EXPR} AS file_type",
        "table_type",
        *(
            f"if(table_type IN ({sql_types}), {bound}_{name}, NULL) AS {bound}_{name}"
            for name, sql_types in range_types.items()
            for bound in ("min", "max")
        ),
    )


def _profile_files(lines: DataFrame, num_columns: int, null_token: str) -> DataFrame:
    """Count total and malformed lines per file, and profile each field of the well-formed lines."""
    line_counts = materialize(
        lines.groupBy(*_FILE_KEY, inference.field_count().alias("fields")).count()
    )
    width = (
        F.lit(num_columns)
        if num_columns
        else F.max_by("fields", F.struct("count", "fields"))
    )
    counts_by_width = line_counts.groupBy("folder", "fields").agg(
        F.sum("count").alias("count")
    )
    widths = broadcast_if_small(
        materialize(counts_by_width.groupBy("folder").agg(width.alias("width")))
    )
    valid_lines = lines.join(widths, "folder").filter(
        inference.field_count() == F.col("width")
    )
    field_stats = inference.profile_values(
        inference.explode_fields(valid_lines, null_token), *_FIELD_KEY
    )
    return (
        line_counts.join(widths, "folder")
        .groupBy(*_FILE_KEY, "width")
        .agg(
            F.expr("sum(count) AS total_lines"),
            F.expr("sum(if(fields = width, 0, count)) AS misfit_lines"),
        )
        .withColumn("field_position", F.expr("explode(sequence(1, width))"))
        .join(field_stats, _FIELD_KEY, "left")
    )
