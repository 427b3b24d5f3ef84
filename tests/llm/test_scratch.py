"""Tests for intermediate tables in the shared scratch directory."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from lapsewatch.llm import scratch


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_failed_job_cleans_up_only_its_own_tables(spark):
    original_conf = spark.conf.getAll
    result = scratch.store(spark.range(3), "result")
    with pytest.raises(ZeroDivisionError), scratch.Scratch(spark, "job") as job_scratch:
        table_dir = get_table_dir(job_scratch.store(spark.range(5), "numbers"))
        assert table_dir.is_dir()
        raise ZeroDivisionError
    assert not table_dir.parent.exists()
    assert result.count() == 3
    assert original_conf.items() <= spark.conf.getAll.items()
