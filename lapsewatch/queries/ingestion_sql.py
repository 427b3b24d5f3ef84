"""DuckDB SQL equivalents of the queries in `ingestion`."""

from lapsewatch import schemas
from lapsewatch.queries import features_sql

_FOLDER_SCHEMAS = {
    "customer": schemas.ACCOUNTS,
    "receipts": schemas.RECEIPTS,
    "returns": schemas.RETURNS,
    "websessions": schemas.SESSIONS,
}

_TYPE_PATTERNS = {
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "decimal(18,2)": r"-?\d+(\.\d\d?)?",
    "timestamp": r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?",
}

_SPLIT_LINES = r"""
SELECT *, [nullif(nullif(field, ''), '\N') FOR field IN string_split(line_text, chr(9))] AS fields,
       NOT contains(file_name, '/')
       AND if(folder = 'websessions', file_name[1] NOT IN ('_', '.'), file_name[1] = '0')
       AND folder IN ('customer', 'receipts', 'returns', 'websessions') AS is_read
FROM export_lines
"""


def _safe_cast_sql(expr: str, data_type: str) -> str:
    if data_type == "string":
        return expr
    valid_condition = f"regexp_full_match({expr}, '{_TYPE_PATTERNS[data_type]}')"
    if data_type == "timestamp":
        valid_condition += f" AND {expr} >= '0001'"
    return f"if({valid_condition}, try_cast({expr} AS {data_type}), NULL)"


def _validated_lines_sql(folder: str) -> str:
    columns = list(enumerate(_FOLDER_SCHEMAS[folder], start=1))
    cast_exprs = ", ".join(
        f"{_safe_cast_sql(f'fields[{i}]', c.dataType.simpleString().removesuffix('_ntz'))} AS {c.name}"
        for i, c in columns
    )
    cast_failures = ", ".join(
        f"fields[{i}] IS NOT NULL AND {c.name} IS NULL" for i, c in columns
    )
    return f"""
SELECT *, CASE WHEN len(fields) <> {len(columns)} THEN 'field_count'
               WHEN bad_field IS NOT NULL THEN 'bad_value'
               WHEN folder = 'customer' AND customer_id IS NULL THEN 'missing_id' END AS reason
FROM (
    SELECT *, if(len(fields) = {len(columns)}, list_position([{cast_failures}], true), NULL) AS bad_field
    FROM (SELECT *, {cast_exprs} FROM ({_SPLIT_LINES}) WHERE is_read AND folder = '{folder}')
)
"""


def _accepted_lines_sql(folder: str) -> str:
    columns = ", ".join(_FOLDER_SCHEMAS[folder].names)
    return f"SELECT line_id, {columns} FROM ({_validated_lines_sql(folder)}) WHERE reason IS NULL"


SCAN_CUSTOMERS = _accepted_lines_sql("customer")
SCAN_RECEIPTS = _accepted_lines_sql("receipts")
SCAN_RETURNS = _accepted_lines_sql("returns")
SCAN_SESSIONS = _accepted_lines_sql("websessions")

INGEST_CUSTOMER_FILES = f"""
SELECT * EXCLUDE (line_id), line_id FROM ({SCAN_CUSTOMERS})
QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_id)
"""
INGEST_RECEIPT_FILES = SCAN_RECEIPTS
INGEST_RETURN_FILES = SCAN_RETURNS
INGEST_SESSION_FILES = SCAN_SESSIONS

DELIVERED_TIMES = f"""
SELECT 'customer' AS folder, line_id, date_created AS event_time FROM ({SCAN_CUSTOMERS})
UNION ALL SELECT 'receipts', line_id, signal_date FROM ({SCAN_RECEIPTS})
UNION ALL SELECT 'returns', line_id, signal_date FROM ({SCAN_RETURNS})
"""

QUARANTINE_EXPORT_LINES = " UNION ALL ".join(f"""
SELECT line_id, folder, file_name, line_text, reason, bad_field::INT AS bad_field
FROM ({_validated_lines_sql(folder)}) WHERE reason IS NOT NULL
""" for folder in _FOLDER_SCHEMAS)

DELIVERY_LEDGER = f"""
SELECT l.folder, l.file_name, is_read, count(*) AS total_lines,
       count(*) FILTER (is_read AND reason IS NULL) AS accepted_lines,
       count(reason) AS rejected_lines
FROM ({_SPLIT_LINES}) l LEFT JOIN ({QUARANTINE_EXPORT_LINES}) USING (line_id) GROUP BY ALL
"""

_COLUMN_NAMES = ", ".join(
    f"('{folder}', {_FOLDER_SCHEMAS[folder].names})"
    for folder in ("customer", "receipts", "returns")
)

_VALUE_TYPE_EXPR = rf"""
CASE WHEN cell IS NULL THEN NULL
     WHEN {_safe_cast_sql("cell", "bigint")} IS NOT NULL THEN 'integer'
     WHEN regexp_full_match(cell, '-?\d+(\.\d+)?') THEN 'number'
     WHEN {_safe_cast_sql("cell", "timestamp")} IS NOT NULL THEN 'timestamp'
     ELSE 'text' END
"""

_INFERRED_TYPE_EXPR = """
CASE WHEN bool_and(kind = 'integer') THEN 'bigint'
     WHEN bool_and(kind IN ('integer', 'number')) THEN 'double'
     WHEN bool_and(kind = 'timestamp') THEN 'timestamp' ELSE 'string' END
"""

INFER_EXPORT_SCHEMA = f"""
WITH cells AS (
    SELECT folder, generate_subscripts(fields, 1)::INT AS field_position,
           unnest(column_names) AS column_name, unnest(fields) AS cell
    FROM ({_SPLIT_LINES}) JOIN (VALUES {_COLUMN_NAMES}) t(folder, column_names) USING (folder)
    WHERE is_read AND len(fields) = len(column_names)
), kinds AS (
    SELECT *, {_VALUE_TYPE_EXPR} AS kind FROM cells
)
SELECT folder, field_position, column_name,
       count(*) FILTER (kind IS NULL) AS null_fields,
       count(*) FILTER (kind = 'integer') AS integer_fields,
       count(*) FILTER (kind = 'number') AS number_fields,
       count(*) FILTER (kind = 'timestamp') AS timestamp_fields,
       count(*) FILTER (kind = 'text') AS text_fields,
       {_INFERRED_TYPE_EXPR} AS inferred_type
FROM kinds GROUP BY ALL
"""

LOAD_UNDECLARED_FILES = f"""
WITH widths AS (
    SELECT folder, len(fields) AS width FROM ({_SPLIT_LINES}) GROUP BY folder, width
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY count(*) DESC, width DESC) = 1
), kinds AS (
    SELECT *, {_VALUE_TYPE_EXPR} AS kind
    FROM (
        SELECT *, if(len(fields) = width, fields[field_position], NULL) AS cell
        FROM (SELECT *, unnest(range(1, width + 1))::INT AS field_position
              FROM ({_SPLIT_LINES}) JOIN widths USING (folder))
    )
), types AS (
    SELECT folder, field_position, {_INFERRED_TYPE_EXPR} AS table_type FROM kinds GROUP BY ALL
), typed AS (
    SELECT *, if(table_type IN ('bigint', 'double'), cell, NULL)::DOUBLE AS as_number,
           if(table_type = 'timestamp', cell, NULL)::TIMESTAMP AS as_time
    FROM kinds JOIN types USING (folder, field_position)
)
SELECT folder, file_name, field_position, count(*) AS total_lines,
       count(*) FILTER (len(fields) <> width) AS misfit_lines,
       count(*) FILTER (len(fields) = width AND cell IS NULL) AS null_fields,
       {_INFERRED_TYPE_EXPR} AS file_type, table_type,
       min(as_number) AS min_number, max(as_number) AS max_number,
       min(as_time) AS min_time, max(as_time) AS max_time
FROM typed GROUP BY ALL
"""

_ACCOUNT_UNCHANGED = " AND ".join(
    f"d.{c} IS NOT DISTINCT FROM a.{c}" for c in schemas.ACCOUNTS.names
)

UPSERT_CUSTOMER_ACCOUNTS = f"""
WITH delivered AS (SELECT * EXCLUDE (line_id) FROM ({INGEST_CUSTOMER_FILES}))
SELECT d.*, CASE WHEN a.customer_id IS NULL THEN 'inserted'
                 WHEN {_ACCOUNT_UNCHANGED} THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM delivered d LEFT JOIN customer_accounts a ON d.customer_id = a.customer_id
UNION ALL SELECT *, 'kept' FROM customer_accounts ANTI JOIN delivered USING (customer_id)
"""


def with_delivery_tables(statement: str) -> str:
    """Wrap `statement` in CTEs that replace the four input tables with the ingested delivery."""
    return f"""
WITH customer_accounts AS ({INGEST_CUSTOMER_FILES}), receipt_lines AS ({INGEST_RECEIPT_FILES}),
     return_lines AS ({INGEST_RETURN_FILES}), web_sessions AS ({INGEST_SESSION_FILES})
SELECT * FROM ({statement})
"""


PURCHASE_FEATURES_FROM_FILES = f"""
SELECT *, row_number() OVER (ORDER BY customer_id) AS export_position
FROM ({with_delivery_tables(features_sql.PURCHASE_FEATURE_TABLE)})
"""

SESSION_FEATURES_FROM_FILES = with_delivery_tables(features_sql.SESSION_FEATURES)
