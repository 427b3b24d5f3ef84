"""Helpers for building small shop datasets and comparing results with DuckDB."""

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lapsewatch import schemas
from lapsewatch.operators.narrowing import BROADCAST_KEYS_SETTING
from lapsewatch.operators.skew import HOT_ROWS_SETTING
from lapsewatch.queries.catalog import QUERIES
from lapsewatch.sources.filesystem import FileSystem

# Simulate a large cluster: no broadcasts, many partitions, and skew handling for hot keys.
CLUSTER_LIKE_CONF = {
    HOT_ROWS_SETTING: 25,
    BROADCAST_KEYS_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def rows(column_names: str, *values: tuple) -> list[dict]:
    """Build input row dicts from space-separated column names and value tuples."""
    return [dict(zip(column_names.split(), row)) for row in values]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the input table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[table_name]))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.TABLES[table_name]
    )


def append_table_file(
    data_dir: Path | str, table_name: str, rows: Iterable[dict]
) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), table_dir / file_name)


def write_shop_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write each table's rows round-robin across `files` part files; omitted tables are empty."""
    for table_name in schemas.TABLES:
        for part in range(files):
            append_table_file(
                data_dir, table_name, tables.get(table_name, [])[part::files]
            )
    return str(data_dir)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in schemas.TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def get_reference_sql(query_name: str) -> str | None:
    """Return a query's reference SQL constant from its sibling `_sql` module, if there is one."""
    module = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module), query_name.upper(), None)
        if find_spec(module)
        else None
    )


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    got, want = (
        [(f.name, _format_arrow_type(f.type)) for f in table.schema] for table in tables
    )
    assert got == want, f"{got} != {want}"
    got, want = (
        sorted(
            zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
        )
        for table in tables
    )
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for actual_row, expected_row in zip(got, want):
        assert _values_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def index_by_customer(df: DataFrame, *columns: str) -> dict:
    """Map each customer ID to its column value, or to a tuple for multiple columns."""
    rows = df.select("customer_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_before_finish(folder_pattern: str) -> Iterator[None]:
    """Inject and expect a failure between writing a version's files and its `_FINISHED` marker."""
    original_create = FileSystem.create

    def create_or_fail(self: FileSystem, path: str, text: str = "") -> None:
        if re.search(f"{folder_pattern}.*/_FINISHED$", path):
            raise SimulatedJobFailure(f"stopped at {path}")
        original_create(self, path, text)

    with patch.object(FileSystem, "create", create_or_fail):
        with pytest.raises(Exception, match="stopped at"):
            yield


def write_raw_files(data_dir: Path, lines: Iterable[dict]) -> str:
    """Append each `export_lines` row to the raw file it names under `data_dir`."""
    for line in lines:
        path = data_dir / line["folder"] / line["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("ab") as file:
            file.write(f"{line['line_text']}\n".encode())
    return str(data_dir)


def write_raw_delivery(
    data_dir: Path, file_name: str = "000000_0", **folders: list[str]
) -> str:
    """Write one raw file per folder, replacing `|` in each line with a tab delimiter."""
    lines = (
        {"folder": folder, "file_name": file_name, "line_text": text.replace("|", "\t")}
        for folder, texts in folders.items()
        for text in texts
    )
    return write_raw_files(data_dir, lines)


def _format_arrow_type(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _row_sort_key(row: tuple) -> list:
    exact_keys = [repr(value) for value in row if not isinstance(value, float | list)]
    return [*exact_keys, *(f"{value:.6e}" for value in row if isinstance(value, float))]


def _values_close(a: object, b: object) -> bool:
    if isinstance(a, tuple | list) and isinstance(b, tuple | list):
        return len(a) == len(b) and all(map(_values_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
