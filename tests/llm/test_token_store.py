"""Tests for tokenization and for round-tripping token IDs through ORC files."""

import os
import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from lapsewatch.llm import queries
from lapsewatch.llm.encoding import Encoder
from lapsewatch.llm.token_store import (
    DEFAULT_TOKENIZER,
    read_manifest,
    read_tokens,
    write_tokens,
)
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import CLUSTER_LIKE_CONF
from tests.support import settings as spark_settings

FRAGMENTS = [*" \n\t \u0085  　\x1cé🙂.7", "  ", "the", "'s", "<|endoftext|>"]


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def build_expected_token_rows(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    ordered = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    )
    encoded = [
        [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0]
        for row in ordered
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(ordered, offsets, encoded)
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4
        )
    )
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.binary()))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_token_ids_match()


def test_edge_case_rows_round_trip_in_order_across_multiple_files(spark, output_dir):
    rows = [
        *make_edge_case_rows(),
        *((3 * i, generate_text(i, i % 30)) for i in range(200)),
    ]
    with spark_settings(spark, CLUSTER_LIKE_CONF):
        write_tokens(documents(spark, rows), output_dir)
    assert read_manifest(spark, output_dir).count() > 2
    assert read_tokens(spark, output_dir).orderBy(
        "start"
    ).collect() == build_expected_token_rows(rows)


def test_orc_files_have_stripes_row_indexes_and_bloom_filters(
    spark, output_dir, capsys
):
    docs = spark.range(6000).selectExpr(
        "2 * id AS doc_id", "concat('number ', id) AS text"
    )
    write_tokens(docs, output_dir, stripe_bytes=1024)
    (file,) = Path(output_dir, "tokens").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 1 and orc.ORCFile(file).row_index_stride == 1000

    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(file)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes().get(0)).toString()
    assert "BLOOM_FILTER" in footer and "ROW_INDEX" in footer and "DIRECT_V2" in footer

    filtered = read_tokens(spark, output_dir).filter("doc_id = 5000")
    filtered.explain("formatted")
    assert "EqualTo(doc_id,5000)" in capsys.readouterr().out and filtered.count() == 1


def test_empty_input_produces_empty_token_store(spark, output_dir):
    write_tokens(documents(spark, []), output_dir)
    assert read_tokens(spark, output_dir).isEmpty()


def test_orc_tokens_query_returns_checksum_for_every_document(spark, small_data_dir):
    expected = [
        (doc_id, start, n, zlib.crc32(struct.pack(f"<{n}I", *ids)))
        for doc_id, start, n, ids in build_expected_token_rows(
            read_table_rows(small_data_dir, "documents", "doc_id", "text")
        )
    ]
    assert to_multiset(queries.orc_tokens(spark, small_data_dir)) == to_multiset(
        expected
    )
