"""End-to-end tests for the corpus pipeline, from raw documents to shards."""

from collections import Counter

import pytest

import corpus_pipeline
from lapsewatch.llm.scratch import store
from lapsewatch.runtime import create_literal_df
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text("item", 40)


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_input_tables(rows) -> str:
        documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        benchmark = create_literal_df(
            spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
        )
        benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_input_tables


def test_each_stage_processes_previous_stage_output(spark, folder_with):
    clean_rows = [
        (i, generate_text(i, 150), "en", ("web", "web", "books")[i % 3])
        for i in range(90)
    ]
    bad_rows = [
        (100, "buy now " * 60),
        (101, clean_rows[0][1]),
        (102, replace_random_words(clean_rows[1][1], 0, 1)),
        (103, f"{generate_text('leak', 100)} {BENCHMARK_ITEM}"),
    ]
    input_dir = folder_with([*clean_rows, *bad_rows, *make_edge_case_rows()])
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    columns = [docs.columns]
    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, input_dir), name)
        columns.append(docs.columns)
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    raw, filtered, deduplicated, decontaminated, mixed, sharded = id_counts
    assert raw - filtered == Counter([100, 900, 901, 902, 903, None, -(2**63)])
    assert filtered - deduplicated == Counter([101, 102, 905])
    assert deduplicated - decontaminated == Counter([103])
    assert mixed != decontaminated and set(mixed) <= set(decontaminated)
    assert sharded == mixed
    assert columns[1:-1] == columns[:1] * 4 and {"shard", "position"} <= set(
        columns[-1]
    )


def test_empty_input_returns_no_rows(spark, folder_with):
    assert corpus_pipeline.run(spark, folder_with([])).isEmpty()
