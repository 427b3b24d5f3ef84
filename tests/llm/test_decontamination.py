"""Tests for the q-gram filter and benchmark contamination detection."""

import random

import pytest

from lapsewatch.llm import qgrams, queries
from lapsewatch.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    flag_contaminated,
)
from lapsewatch.llm.qgrams import PassageIndex, normalise
from lapsewatch.runtime import create_literal_df
from tests.llm.brute_force import min_substring_edit_distance
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

BENCHMARK_ITEMS = [generate_text(f"item {i}", 45) for i in range(4)]


def benchmark(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string")


def add_typos(text: str, rng: random.Random, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "b" + text[pos]]) + text[pos + 1 :]
    return text


def test_normalise_ignores_case_punctuation_and_whitespace():
    chars, offsets = normalise(["  ÉTÉ,\n«No. 5»".encode(), b"", b"a\x00\xffb"])
    assert "".join(map(chr, chars)) == "été no 5 \0\0a b\0" and offsets.tolist() == [
        0,
        10,
        11,
        15,
    ]


@pytest.mark.parametrize("seed", range(12))
def test_search_finds_all_matches_with_exact_edit_distances(seed, monkeypatch):
    monkeypatch.setattr(qgrams, "_HITS_PER_STEP", 50 if seed % 2 else 10**6)
    rng = random.Random(seed)

    def make_random_text(max_length: int, min_length: int = 0) -> str:
        return "".join(rng.choices("abc", k=rng.randint(min_length, max_length)))

    items = [make_random_text(70, 8) for _ in range(6)]
    noisy_items = [
        add_typos(rng.choice(items), rng, rng.randint(0, 7)) for _ in range(14)
    ]
    texts = [
        make_random_text(9) + noisy_item + make_random_text(9)
        for noisy_item in noisy_items
    ]
    texts += ["", items[0][:6], items[0][6:]]
    index = PassageIndex(
        [item.encode() for item in items], q=4, error_rate=0.15, passage_chars=24
    )
    indexed_text = "".join(map(chr, index.chars))

    def find_expected_match(passage_id: int, text: str) -> tuple[int, int] | None:
        start = index.starts[passage_id]
        length = index.lengths[passage_id]
        if (
            edits := min_substring_edit_distance(
                indexed_text[start : start + length], text
            )
        ) <= index.budgets[passage_id]:
            return length, edits
        windows = (
            indexed_text[pos : pos + 24]
            for pos in range(start, start + index.n_windows[passage_id])
        )
        edits = min(
            (min_substring_edit_distance(window, text) for window in windows),
            default=24,
        )
        return (24, edits) if edits <= 3 else None

    expected = [
        (row, passage_id, *match)
        for row, text in enumerate(texts)
        for passage_id in range(len(index.starts))
        if (match := find_expected_match(passage_id, text))
    ]
    assert expected
    assert list(zip(*index.search([text.encode() for text in texts]))) == expected


@pytest.mark.parametrize("item_chars", [80, 81, 159, 160, 239, 401])
def test_search_finds_excerpts_at_any_item_offset(item_chars):
    rng = random.Random(item_chars)
    item = "".join(rng.choices("cdefghijklmnop", k=item_chars))
    index = PassageIndex([item.encode()], q=9, error_rate=0.08, passage_chars=80)
    starts = range(item_chars - 79)
    excerpts = [
        f"zz {add_typos(item[pos : pos + 80], rng, 6)} zz".encode() for pos in starts
    ]
    short_excerpts = [f"zz {item[pos : pos + 73]} zz".encode() for pos in starts]
    assert set(index.search(excerpts + short_excerpts)[0]) == set(starts)


@pytest.mark.parametrize(
    "search",
    [DecontaminationConfig(), DecontaminationConfig(block_bytes=600)],
    ids=["whole", "in blocks"],
)
def test_detects_contamination_among_edge_case_rows(spark, search):
    filler = generate_text("around", 80)
    contaminated_rows = [
        (1, f"{filler} {BENCHMARK_ITEMS[0]} {filler}"),
        (1, f"{filler} {BENCHMARK_ITEMS[0]} {filler}"),
        (2, BENCHMARK_ITEMS[1].upper().replace(" ", "!!\n")),
        (
            3,
            f"{add_typos(BENCHMARK_ITEMS[2], random.Random(0), 12)} {filler} {BENCHMARK_ITEMS[0]}",
        ),
        (4, f"{generate_text('far', 150_000)} {BENCHMARK_ITEMS[3][:170]}"),
        (None, BENCHMARK_ITEMS[3]),
    ]
    clean_rows = [
        *make_edge_case_rows(),
        (1, filler),
        (5, f"{filler} {BENCHMARK_ITEMS[0][:45]} {filler}"),
    ]
    docs_df = documents(spark, [*contaminated_rows, *clean_rows])
    items = [
        *enumerate(BENCHMARK_ITEMS[:3]),
        (0, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[3]),
        (7, None),
        (8, ""),
        (9, "one"),
    ]
    flags_df = flag_contaminated(docs_df, benchmark(spark, items), search)
    expected = [(row[0], True, 1 + (row[0] == 3)) for row in contaminated_rows]
    expected += [(row[0], False, 0) for row in clean_rows]
    assert to_multiset(
        flags_df.select("doc_id", "contaminated", "n_items")
    ) == to_multiset(expected)
    clean_df = drop_contaminated(docs_df, benchmark(spark, items), search)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        row[:2] for row in clean_rows
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEMS[0])]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, [(0, BENCHMARK_ITEMS[0])])
    ).isEmpty()


def test_rejects_error_rate_too_high_for_qgram_size():
    with pytest.raises(ValueError):
        DecontaminationConfig(q=10, error_rate=0.1)


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [text for (text,) in read_table_rows(data_dir, "benchmark", "text")]
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    flags = queries.benchmark_leaks(spark, data_dir).collect()
    flagged_ids = {row.doc_id for row in flags if row.contaminated}
    assert (
        len(flags) == len(docs)
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(exact_match_ids)
    )
