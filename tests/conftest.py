import os
from pathlib import Path

import pytest

from lapsewatch.queries.catalog import QUERIES
from lapsewatch.runtime import build_session
from tests.awkward_shop import generate_edge_case_tables
from tests.support import write_shop_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_shop_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_shop_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def worked(spark, tmp_path_factory):
    """Provide a function that runs a query on the given input rows.

    It returns the selected columns as tuples, sorted with nulls last.
    """

    def run_query(query: str, columns: str, **tables: list[dict]) -> list[tuple]:
        result_df = QUERIES[query](
            spark, write_shop_tables(tmp_path_factory.mktemp("shop"), **tables)
        )
        rows = map(tuple, result_df.select(*columns.split()).collect())
        return sorted(rows, key=lambda row: [(value is None, value) for value in row])

    return run_query


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
