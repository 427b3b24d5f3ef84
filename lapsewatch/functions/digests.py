"""Fixed-size hash keys for rows that have no id."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def row_digest(schema: StructType) -> Column:
    """Return a null-safe SHA-256 digest of all columns in a flat schema.

    Strings are length-prefixed, so their content cannot be mistaken for a separator or a null.
    """
    string_exprs = (
        (
            f"concat(octet_length({column.name}), ':', {column.name})"
            if isinstance(column.dataType, StringType)
            else f"CAST({column.name} AS STRING)"
        )
        for column in schema
    )
    fields_sql = ", ".join(f"coalesce({expr}, '')" for expr in string_exprs)
    return F.expr(f"unhex(sha2(concat_ws(',', {fields_sql}), 256))")
