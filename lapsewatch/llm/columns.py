"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def row_key(*extra_columns: str) -> Column:
    """Return a 16-byte surrogate key that distinguishes documents even with null or duplicate ids.

    Rows share a key only if they match on id, text and `extra_columns`.
    """
    content_hash = F.xxhash64("text", F.isnull("text"), *extra_columns)
    return F.unhex(
        F.md5(F.concat_ws(":", F.col("doc_id").cast("string"), content_hash))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name
