"""Parse raw delivery lines into typed rows, recording a reason for each rejected line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from lapsewatch.functions import fields
from lapsewatch.sources.delivery import Feed

REJECTED_COLUMNS = (
    "line_id",
    "folder",
    "file_name",
    "line_text",
    "reason",
    "bad_field",
)

_PARSE_RESULT_SCHEMA = (
    "line_id bigint, folder string, file_name string, line_text string,"
    " reason string, bad_field int, outcome string"
)
_DATE_SCHEMA = "date_format int, is_ambiguous boolean"


def parsed_schema(feed: Feed) -> StructType:
    """Return the storage schema for the output of `parse_lines`."""
    metadata_ddl = (
        f"{_DATE_SCHEMA}, {_PARSE_RESULT_SCHEMA}"
        if feed.date_formats
        else _PARSE_RESULT_SCHEMA
    )
    return StructType([*feed.schema, *StructType.fromDDL(metadata_ddl)])


def time_column(feed: Feed) -> str:
    """Return the name of the feed's only timestamp column."""
    (name,) = (
        column.name for column in feed.schema if column.dataType == TimestampNTZType()
    )
    return name


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each line into typed fields and an `outcome` of 'accepted' or 'rejected'.

    A rejected line keeps its `line_text` and gets the first `reason` that applies: 'field_count',
    'bad_value' (with the 1-based position in `bad_field`) or 'missing_id'.

    A feed with `date_formats` also gets `date_format`, the 0-based index of the format used, and
    `is_ambiguous`, which is true if a later format would have produced a different valid date.
    """
    num_fields = len(feed.schema)
    raw_cols = [f"_text_{position}" for position in range(num_fields)]
    bad_field_cases = " ".join(
        f"WHEN {raw} IS NOT NULL AND {column.name} IS NULL THEN {position}"
        for position, (raw, column) in enumerate(zip(raw_cols, feed.schema), start=1)
        if column.dataType != StringType()
    )
    is_key_missing = f"{feed.key} IS NULL" if feed.key else "false"
    split_lines = _split_fields(lines, feed).selectExpr(
        "*",
        f"size(_fields) = {num_fields} AS _complete",
        *(
            f"{_null_if_missing(f'get(_fields, {i})')} AS {raw}"
            for i, raw in enumerate(raw_cols)
        ),
    )
    parse_exprs = {
        c.name: fields.parse(raw, c.dataType) for raw, c in zip(raw_cols, feed.schema)
    }
    date_metadata_cols = []
    if feed.date_formats:
        raw_time_col = raw_cols[feed.schema.names.index(time_column(feed))]
        split_lines = _parse_timestamps(
            split_lines, f"if(_complete, {raw_time_col}, NULL)", feed.date_formats
        )
        parse_exprs[time_column(feed)] = "_time"
        date_metadata_cols = ["date_format", "is_ambiguous"]
    return (
        split_lines.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in parse_exprs.items())
        )
        .selectExpr(
            "*", f"CASE WHEN NOT _complete THEN NULL {bad_field_cases} END AS bad_field"
        )
        .selectExpr(
            "*",
            f"""CASE WHEN NOT _complete THEN 'field_count'
                     WHEN bad_field IS NOT NULL THEN 'bad_value'
                     WHEN {is_key_missing} THEN 'missing_id' END AS reason""",
        )
        .selectExpr(
            *feed.schema.names,
            *date_metadata_cols,
            "line_id",
            "folder",
            "file_name",
            "if(reason IS NULL, NULL, line_text) AS line_text",
            "reason",
            "bad_field",
            "if(reason IS NULL, 'accepted', 'rejected') AS outcome",
        )
    )


def deduplicate_by_key(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate accepted lines by key, keeping the last delivered. Rejected lines are kept."""
    if feed.key is None:
        return parsed
    dedup_key = F.expr(f"if(reason IS NULL, {feed.key}, line_id)")
    latest = F.max_by(F.struct(*parsed.columns), "line_id")
    return (
        parsed.groupBy("outcome", dedup_key).agg(latest.alias("line")).select("line.*")
    )


def select_accepted_rows(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return the typed columns and `line_id` of each accepted line."""
    return parsed.filter("outcome = 'accepted'").select("line_id", *feed.schema.names)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text, file name and rejection reason."""
    return parsed.filter("outcome = 'rejected'").select(*REJECTED_COLUMNS)


def read_accepted(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse raw lines and return the accepted rows, to read a delivery without loading it."""
    return _filter_by_outcome(
        parse_lines(lines, feed), "accepted", ["line_id", *feed.schema.names]
    )


def read_rejected(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse raw lines and return the rejected ones, to validate a delivery without loading it."""
    return _filter_by_outcome(parse_lines(lines, feed), "rejected", REJECTED_COLUMNS)


def _parse_timestamps(
    df: DataFrame, text_sql: str, date_formats: Sequence[str]
) -> DataFrame:
    """Parse `text_sql` into `_time` with the first matching format; add `_DATE_SCHEMA` columns."""
    normalized = ", ".join(
        fields.normalize_date_sql(text_sql, fmt) for fmt in date_formats
    )
    candidates = f"transform(array({normalized}), form -> {fields.parse('form', TimestampNTZType())})"
    return df.selectExpr("*", f"{candidates} AS _readings").selectExpr(
        "*",
        "get(array_compact(_readings), 0) AS _time",
        "array_min(transform(_readings, (time, i) -> if(time IS NULL, NULL, i))) AS date_format",
        "array_min(_readings) != array_max(_readings) AS is_ambiguous",
    )


def _filter_by_outcome(
    parsed: DataFrame, outcome: str, columns: Sequence[str]
) -> DataFrame:
    # Use a generator to avoid predicate pushdown, which would repeat the parsing for every field.
    row = f"struct({', '.join(columns)})"
    return parsed.selectExpr(f"inline(if(outcome = '{outcome}', array({row}), NULL))")


def _split_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    return lines.withColumns(
        {"_fields": F.split("line_text", "\t"), "_null_token": F.lit(feed.null_token)}
    )


def _null_if_missing(field: str) -> str:
    return f"if({field} IN ('', _null_token), NULL, {field})"
