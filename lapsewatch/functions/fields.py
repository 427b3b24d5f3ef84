"""SQL expressions for strict parsing of raw text fields.

Spark's casts accept padding, plus signs, time zone suffixes and partial dates, and round decimals.
Each field is therefore validated against a regex first; the cast then checks the range.
"""

import re

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

INTEGER = r"-?[0-9]+"
NUMBER = rf"{INTEGER}(?:\.[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
TIMESTAMP = rf"{_DATE}(?:[ T]{_TIME})?"


def matches(column: str, pattern: str) -> str:
    """Return a SQL predicate that checks whether `column` fully matches the regex `pattern`."""
    return rf"{column} RLIKE r'^{pattern}\z'"


def parse(column: str, dtype: DataType) -> str:
    """Return SQL that parses `column` as `dtype`, yielding null for invalid values."""
    if isinstance(dtype, StringType):
        return column
    if isinstance(dtype, IntegralType):
        pattern = INTEGER
    elif isinstance(dtype, DecimalType):
        pattern = (
            rf"{INTEGER}(?:\.[0-9]{{1,{dtype.scale}}})?" if dtype.scale else INTEGER
        )
    elif isinstance(dtype, TimestampNTZType):
        pattern = TIMESTAMP
    else:
        raise TypeError(f"raw files have no written form for {dtype.simpleString()}")
    return f"CASE WHEN {matches(column, pattern)} THEN try_cast({column} AS {dtype.simpleString()}) END"


def normalize_date_sql(column: str, date_format: str) -> str:
    """Return SQL that rewrites the leading date in `column` from `date_format` to yyyy-MM-dd.

    Values in any other format become null. `date_format` must contain `yyyy`, `MM` and `dd` once
    each, in any order, with or without separators.
    """
    parts = re.findall("yyyy|MM|dd", date_format)
    if sorted(parts) != ["MM", "dd", "yyyy"] or re.sub(
        "yyyy|MM|dd|[-/. ]", "", date_format
    ):
        raise ValueError(
            f"{date_format!r} must be yyyy, MM and dd, with any of '-/. ' between"
        )
    pattern = re.sub(
        "yyyy|MM|dd", lambda m: f"([0-9]{{{len(m[0])}}})", re.escape(date_format)
    )
    replacement = "-".join(f"${parts.index(part) + 1}" for part in ("yyyy", "MM", "dd"))
    return f"if({column} RLIKE r'^{pattern}', regexp_replace({column}, r'^{pattern}', '{replacement}'), NULL)"
