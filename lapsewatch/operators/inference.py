"""Schema inference for tab-separated data, based on a full scan of the values."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from lapsewatch.functions import fields
from lapsewatch.sources.delivery import NULL_TOKEN, Feed

TYPE_COUNT_COLUMNS = [
    f"{dtype}_fields" for dtype in ("null", "integer", "number", "timestamp", "text")
]

# Metadata columns added by `parse_with_column_types`.
LINE_COLUMNS = ("line_id", "file_name", "is_misfit", "line_text")

# SQL expression for the narrowest type that fits all values counted in `TYPE_COUNT_COLUMNS`.
INFERRED_TYPE_EXPR = """
    CASE WHEN text_fields > 0 THEN 'string'
         WHEN timestamp_fields > 0
             THEN if(integer_fields + number_fields = 0, 'timestamp', 'string')
         WHEN number_fields > 0 THEN 'double'
         WHEN integer_fields > 0 THEN 'bigint'
         ELSE 'string' END"""


def field_count() -> Column:
    return F.size(F.split("line_text", "\t"))


def explode_fields(lines: DataFrame, null_token: str = NULL_TOKEN) -> DataFrame:
    """Return one row per field: `folder`, `file_name`, `field_position` (1-based) and `value`."""
    return lines.select(
        "folder", "file_name", F.posexplode(F.split("line_text", "\t"))
    ).select(
        "folder",
        "file_name",
        (F.col("pos") + 1).alias("field_position"),
        _null_if_missing(F.col("col"), null_token).alias("value"),
    )


def profile_values(values: DataFrame, *keys: str) -> DataFrame:
    """Compute the `TYPE_COUNT_COLUMNS` and the numeric and timestamp ranges for each group.

    Each value is counted once, under the narrowest matching type.
    """
    type_sql = f"""CASE WHEN value IS NULL THEN 'null'
                    WHEN {fields.parse("value", LongType())} IS NOT NULL THEN 'integer'
                    WHEN {fields.matches("value", fields.NUMBER)} THEN 'number'
                    WHEN {fields.parse("value", TimestampNTZType())} IS NOT NULL THEN 'timestamp'
                    ELSE 'text' END"""
    cast_exprs = {
        "number": "if(kind IN ('integer', 'number'), try_cast(value AS double), NULL)",
        "time": "if(kind = 'timestamp', try_cast(value AS timestamp_ntz), NULL)",
    }
    aggregates = [
        *(
            f"count_if(kind = '{name.removesuffix('_fields')}') AS {name}"
            for name in TYPE_COUNT_COLUMNS
        ),
        *(
            f"{f}({sql}) AS {f}_{name}"
            for name, sql in cast_exprs.items()
            for f in ("min", "max")
        ),
    ]
    return (
        values.selectExpr("*", f"{type_sql} AS kind")
        .groupBy(*keys)
        .agg(*map(F.expr, aggregates))
    )


def infer_column_types(feeds: Sequence[tuple[Feed, DataFrame]]) -> DataFrame:
    """Infer column types for each (feed, lines) pair, mapping fields to columns by position.

    Lines whose field count does not match the feed's schema are ignored.
    """

    def explode_named_fields(feed: Feed, lines: DataFrame) -> DataFrame:
        values = explode_fields(
            lines.filter(field_count() == len(feed.schema)), feed.null_token
        )
        name = F.element_at(F.lit(feed.schema.names), F.col("field_position"))
        return values.withColumn("column_name", name)

    keys = ("folder", "field_position", "column_name")
    values = reduce(
        DataFrame.unionByName, (explode_named_fields(*pair) for pair in feeds)
    )
    type_sql = f"{INFERRED_TYPE_EXPR} AS inferred_type"
    return profile_values(values, *keys).selectExpr(
        *keys, *TYPE_COUNT_COLUMNS, type_sql
    )


def parse_with_inferred_types(
    lines: DataFrame, names: Sequence[str], null_token: str = NULL_TOKEN
) -> DataFrame:
    """Parse lines into the named columns, inferring types from lines with a matching field count.

    No value in those lines is rejected: a column with even one unparseable value stays a string.
    """
    values = explode_fields(lines.filter(field_count() == len(names)), null_token)
    profile = profile_values(values, "field_position")
    types = dict(profile.selectExpr("field_position", INFERRED_TYPE_EXPR).collect())
    columns = [
        (name, types.get(pos, "string")) for pos, name in enumerate(names, start=1)
    ]
    return parse_with_column_types(lines, columns, null_token)


def parse_with_column_types(
    lines: DataFrame, columns: Sequence[tuple[str, str]], null_token: str = NULL_TOKEN
) -> DataFrame:
    """Parse each line into the (name, inferred type) `columns`, plus the `LINE_COLUMNS`.

    A line with the wrong field count is flagged `is_misfit` and keeps its `line_text`. Its fields
    are mapped by position, with nulls for those that are missing or fail to cast.
    """
    names = [name.lower() for name, _ in columns]
    if len({*names, *LINE_COLUMNS}) < len(names) + len(LINE_COLUMNS):
        raise ValueError(
            f"column names must differ from each other and from {LINE_COLUMNS}"
        )

    def cast_field(pos: int, name: str, dtype: str) -> Column:
        text = _null_if_missing(F.get("parts", pos), null_token)
        return text.try_cast(dtype.replace("timestamp", "timestamp_ntz")).alias(name)

    is_malformed = F.size("parts") != len(columns)
    return lines.withColumn("parts", F.split("line_text", "\t")).select(
        *(cast_field(pos, *column) for pos, column in enumerate(columns)),
        "line_id",
        "file_name",
        is_malformed.alias("is_misfit"),
        F.when(is_malformed, F.col("line_text")).alias("line_text"),
    )


def _null_if_missing(text: Column, null_token: str) -> Column:
    return F.when(~text.isin("", null_token), text)
