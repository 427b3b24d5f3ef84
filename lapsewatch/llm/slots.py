"""Extract the values that fill the slot `_` of reliable patterns, using only the DataFrame API.

A slot can match a token in any script, or groups of digits. Three checks filter out ordinary
words: a pattern must remain reliable once all of its matches are counted, a plain word requires a
two-word pattern, and a value must fill such a pattern in at least half of the texts containing it.

Candidate patterns are generated from the words of each text and joined with the learned patterns,
so the cost scales with text length rather than pattern count. A pattern can only match next to its
rarest word (its anchor), so only the text around anchors is parsed.
"""

from collections.abc import Callable, Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.bootstrapping import Bootstrap
from lapsewatch.llm.columns import row_key
from lapsewatch.llm.scratch import Scratch
from lapsewatch.runtime import broadcast_if_small

_DIGIT_GROUPS = (
    r"(?:\+|\((?=[0-9]++\)))?[0-9]++(?:[\x20().-]{1,2}+[0-9]++(?![\p{L}@]))++"
)
_TOKEN = r"[\p{L}\p{M}\p{N}]++(?:[._/@%+'-][\p{L}\p{M}\p{N}]++)*+"
_VALUE = f"(?>{_DIGIT_GROUPS}|{_TOKEN})"
_WORD = r"\p{L}++"
_GAP = r"[^\p{L}\p{N}]"

# A piece extends to the next word that cannot continue a value, so no value spans two pieces.
_INSIDE = r"\p{L}\p{M}\p{N}._/@%+'-"
_PIECE = rf"[{_INSIDE}]*+(?:[^{_INSIDE}](?!\p{{L}})[{_INSIDE}]*+)*+[^{_INSIDE}]?"
# A passage is a few hundred characters of whole pieces. Most passages can be skipped.
_PASSAGE = rf"(?s).{{1,200}}+.*?(?:[^{_INSIDE}](?=\p{{L}})|\z)"
# Captures the value before the last word. Other values are consumed whole to keep matching linear.
_BEFORE_WORD = rf"({_VALUE})(?={_GAP}++{_WORD}\z)|{_VALUE}"
_AFTER_WORD = f"^{_GAP}+?({_VALUE})"
# Captures a value and the next word. A standalone combining mark, as in an emoji, can be either
# the value or part of the separator.
_BETWEEN_WORDS = f"{_AFTER_WORD}{_GAP}++({_WORD})"
_PAST_MARK = rf"^(?>{_GAP}*\p{{M}}){_GAP}+?({_VALUE}){_GAP}++({_WORD})"

# Sampling rates (1 in N texts) used to prune unreliable patterns before the full scan.
_TRIALS = (256, 16)
# Above this many distinct anchors, parsing the whole text is cheaper than searching for each one.
_FEW_CLUES = 8
# Maximum number of hashes in the `isin` prefilter. Larger sets are filtered by the join alone.
_MAX_LISTED = 10_000
# A pattern can span from one piece before its word to two pieces after it.
_WINDOW = ("previous", "piece", "next", "last")


def find_slot_values(
    docs: DataFrame,
    links: DataFrame,
    trusted: DataFrame,
    telltale: str,
    bootstrap: Bootstrap,
    scratch: Scratch,
) -> DataFrame:
    """Return `key`, `start`, `end`, `value` and `confidence` per occurrence of a new trusted value.

    `telltale` is a regex character class that matches at least once in every `trusted` value.
    """

    def materialize_lookup(df: DataFrame, name: str) -> DataFrame:
        return broadcast_if_small(scratch.store(df, name))

    texts = docs.select("doc_id", F.col("text").cast("string"))
    texts = texts.withColumn("content", F.xxhash64("text"))
    edges = scratch.store(links.distinct(), "edges")
    patterns = _prune_patterns(texts, edges, trusted, telltale, bootstrap, scratch)
    slot_fills = scratch.store(
        _find_slot_fills_near_anchors(texts, patterns, scratch), "filled"
    )

    edges = scratch.store(
        edges.unionByName(slot_fills.drop("content")).distinct(), "edges"
    )
    is_plain_word = F.col("value").rlike(r"^[\p{L}\p{M}'-]++$")
    candidates = (
        slot_fills.join(
            materialize_lookup(bootstrap.reliable_patterns(edges, trusted), "patterns"),
            "pattern",
        )
        .filter(~is_plain_word | F.col("pattern").like("% % %"))
        .groupBy("value")
        .agg(
            F.max("confidence").alias("confidence"),
            F.countDistinct("content").alias("in_slots"),
        )
        .join(trusted, "value", "left_anti")
    )
    candidates = scratch.store(candidates, "vouched")
    prefiltered = _prefilter_words(
        _extract_values(), F.xxhash64, candidates.select(F.xxhash64("value"))
    )
    values = texts.select("content", F.explode(prefiltered).alias("value"))
    postings = scratch.store(
        values.join(broadcast_if_small(candidates), "value").distinct(), "holders"
    )
    doc_freqs = postings.groupBy("value", "confidence", "in_slots").count()
    accepted = doc_freqs.filter(2 * F.col("in_slots") >= F.col("count"))
    new_values = materialize_lookup(accepted.select("value", "confidence"), "found")
    content_hashes = materialize_lookup(
        postings.join(new_values, "value").select("content").distinct(), "contents"
    )
    return _locate_values(texts.join(content_hashes, "content")).join(
        new_values, "value"
    )


def _prune_patterns(
    texts: DataFrame,
    edges: DataFrame,
    trusted: DataFrame,
    telltale: str,
    bootstrap: Bootstrap,
    scratch: Scratch,
) -> DataFrame:
    """Return the reliable patterns, dropping those that sampling proves would fail a full scan.

    A pattern such as `the _` matches much of the corpus. Its trusted values are extracted from all
    texts first. Additional values can only lower its confidence, so a pattern that fails on a
    sample also fails on the full corpus, and its remaining values need not be extracted.
    """
    sample = scratch.store(
        texts.filter(F.col("content") % gcd(*_TRIALS) == 0), "sample"
    )
    smallest_sample = sample.filter(F.col("content") % max(_TRIALS) == 0)
    patterns = _select_anchor_words(
        bootstrap.reliable_patterns(edges, trusted), smallest_sample
    )
    patterns = scratch.store(patterns, "patterns")
    trusted_fills = _find_slot_fills(texts, patterns, F.lit(telltale)).join(
        trusted, "value", "left_semi"
    )
    known_edges = scratch.store(
        edges.unionByName(trusted_fills.drop("content")).distinct(), "edges"
    )
    for modulus in _TRIALS:
        subsample = sample.filter(F.col("content") % modulus == 0)
        sample_edges = _find_slot_fills_near_anchors(subsample, patterns, scratch).drop(
            "content"
        )
        combined_edges = (
            known_edges.join(patterns, "pattern", "left_semi")
            .unionByName(sample_edges)
            .distinct()
        )
        reliable = bootstrap.reliable_patterns(combined_edges, trusted)
        patterns = scratch.store(
            patterns.join(reliable, "pattern", "left_semi"), "patterns"
        )
    return patterns


def _select_anchor_words(patterns: DataFrame, sample: DataFrame) -> DataFrame:
    """Return each `pattern` with its anchor hash `clue`, using its rarest word in `sample`.

    Any word of the pattern would find the same slots, but the rarest is the most selective.
    """
    counts = _explode_anchor_hashes(sample, _split_words()).groupBy("clue").count()
    words = F.explode(F.array_remove(F.split("pattern", " "), "_")).alias("word")
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("word"), "word")
    return (
        patterns.select("pattern", words)
        .withColumn("clue", F.xxhash64("word"))
        .join(counts, "clue", "left")
        .groupBy("pattern")
        .agg(F.min_by("clue", sort_key).alias("clue"))
    )


def _split_words() -> Column:
    return F.split("text", r"\P{L}++")


def _anchor_hash(written: Column) -> Column:
    return F.xxhash64(F.lower(written))


def _explode_anchor_hashes(texts: DataFrame, words: Column) -> DataFrame:
    exploded = texts.select("content", F.explode(words).alias("written"))
    return exploded.withColumn("clue", _anchor_hash(F.col("written")))


def _prefilter_words(
    words: Column, hash_fn: Callable[[Column], Column], wanted: DataFrame
) -> Column:
    """Deduplicate and prefilter `words`, keeping at least those whose hash is in `wanted`."""
    wanted_hashes = [row[0] for row in wanted.distinct().take(_MAX_LISTED + 1)]
    if len(wanted_hashes) <= _MAX_LISTED:
        words = F.filter(words, lambda word: hash_fn(word).isin(wanted_hashes))
    return F.array_distinct(words)


def _find_slot_fills_near_anchors(
    texts: DataFrame, patterns: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the same matches as `_find_slot_fills`, searching only around anchor words.

    `patterns` should already be materialized.
    """
    anchor_hashes = patterns.select("clue")
    word_hashes = _explode_anchor_hashes(
        texts, _prefilter_words(_split_words(), _anchor_hash, anchor_hashes)
    )
    matches = word_hashes.join(broadcast_if_small(anchor_hashes), "clue", "left_semi")
    surface_forms = F.collect_set("written")
    anchor_regex = F.when(
        F.size(surface_forms) <= _FEW_CLUES, F.array_join(surface_forms, "|")
    ).otherwise("")
    text_anchors = scratch.store(
        matches.groupBy("content").agg(anchor_regex.alias("clues")), "contents"
    )
    return _find_slot_fills(
        texts.join(broadcast_if_small(text_anchors), "content"),
        patterns,
        F.col("clues"),
    )


def _find_slot_fills(
    texts: DataFrame, patterns: DataFrame, telltale: Column | None = None
) -> DataFrame:
    """Return `content`, `pattern` and `value` for each match of the materialized `patterns`.

    If a `telltale` prefilter regex is given, a slot may be skipped when neither its value nor the
    pattern's words match that regex.
    """

    def build_pattern(*parts: Column | str) -> Column:
        return F.concat(*map(F.lit, parts))

    def extract_from_tail(regex: str, group: int) -> Column:
        return F.lower(F.regexp_extract(tail, regex, group))

    word, head, tail = map(F.col, ("word", "head", "tail"))
    previous_word = F.lower(
        F.try_element_at(F.regexp_extract_all(head, F.lit(_WORD), 0), F.lit(-2))
    )
    word_after_slot = extract_from_tail(_BETWEEN_WORDS, 2)
    word_past_mark = F.when(
        tail.rlike(_PAST_MARK),
        F.nullif(extract_from_tail(_PAST_MARK, 2), word_after_slot),
    )
    # Each form is (regex for the pattern's join word, candidate pattern, context, value regex).
    forms = [
        (r"^(\S+) _$", build_pattern(word, " _"), tail, _AFTER_WORD),
        (
            r" (\S+) _$",
            build_pattern(previous_word, " ", word, " _"),
            tail,
            _AFTER_WORD,
        ),
        (
            r"^_ (\S+) ",
            build_pattern("_ ", word, " ", extract_from_tail(_WORD, 0)),
            head,
            _BEFORE_WORD,
        ),
        (
            r"^(\S+) _ ",
            build_pattern(word, " _ ", word_after_slot),
            tail,
            _BETWEEN_WORDS,
        ),
        (r"^(\S+) _ ", build_pattern(word, " _ ", word_past_mark), tail, _PAST_MARK),
    ]
    words, candidates, values = [], [], []
    for form, (word_regex, candidate, context, value_regex) in enumerate(forms):
        words.append(F.regexp_extract("pattern", word_regex, 1))
        candidates.append(F.when(F.array_contains("forms", form), candidate))
        values.append(
            F.when(
                F.col("form") == form,
                F.regexp_extract_all(context, F.lit(value_regex), 1),
            )
        )
    word_forms = patterns.select(F.posexplode(F.array(*words)).alias("form", "word"))
    word_forms = (
        word_forms.filter(word != "")
        .groupBy("word")
        .agg(F.collect_set("form").alias("forms"))
    )
    return (
        _words(texts, telltale)
        .join(broadcast_if_small(word_forms), "word")
        .select("content", "word", "forms", *_word_context())
        .select(
            "content",
            head,
            tail,
            F.posexplode(F.array(*candidates)).alias("form", "pattern"),
        )
        .join(broadcast_if_small(patterns), "pattern")
        .select("content", "pattern", F.explode(F.coalesce(*values)).alias("value"))
        .filter(F.col("value") != "")
    )


def _words(texts: DataFrame, telltale: Column | None) -> DataFrame:
    """Explode texts into one row per word, with the surrounding pieces as context.

    `word` is lowercased, `written` is its original form and `number` is its index in the piece.
    """
    telltale = F.lit("") if telltale is None else telltale
    piece_words = F.posexplode(F.regexp_extract_all("piece", F.lit(_WORD), 0))
    return (
        _passages(texts.select("content", "text", telltale.alias("telltale")))
        .select(
            "content",
            "telltale",
            F.inline(F.arrays_zip(*_shifted_arrays("pieces", _WINDOW))),
        )
        .filter(_has_required_char(F.concat(*_WINDOW)))
        .select("content", *_WINDOW, piece_words.alias("number", "written"))
        .withColumn("word", F.lower("written"))
    )


def _passages(texts: DataFrame) -> DataFrame:
    """Return the `pieces` of each passage near a `telltale` match, padded with adjacent pieces."""

    def split_pieces(text: Column | str) -> Column:
        return F.array_remove(F.regexp_extract_all(text, F.lit(_PIECE), 0), "")

    window_cols = ("previous", "passage", "next", "last")
    flag_cols = [f"in_{name}" for name in window_cols]
    windows = F.arrays_zip(
        *_shifted_arrays("passages", window_cols), *_shifted_arrays("flags", flag_cols)
    )
    before = F.coalesce(
        F.try_element_at(split_pieces("previous"), F.lit(-1)), F.lit("")
    )
    after = [
        F.regexp_extract(F.concat("next", "last"), f"({_PIECE})" * 2, group)
        for group in (1, 2)
    ]
    padded = F.concat(F.array(before), split_pieces("passage"), F.array(*after))
    return (
        texts.filter(_has_required_char(F.col("text")))
        .withColumn(
            "passages", _pad_array(F.regexp_extract_all("text", F.lit(_PASSAGE), 0))
        )
        .withColumn("flags", F.transform("passages", _has_required_char))
        .select("content", "telltale", F.inline(windows))
        .filter(F.greatest(*flag_cols))
        .select("content", "telltale", padded.alias("pieces"))
    )


def _has_required_char(text: Column) -> Column:
    # Unlike `rlike`, `regexp_instr` recompiles a column-valued regex only when it changes.
    return F.regexp_instr(text, F.col("telltale")) > 0


def _pad_array(array_col: Column) -> Column:
    return F.concat(F.array(F.lit("")), array_col, F.array(F.lit(""), F.lit("")))


def _shifted_arrays(padded_col: str, names: Sequence[str]) -> list[Column]:
    """Return shifted slices of `padded_col` that form a sliding window when zipped."""
    length = F.size(padded_col) - (len(names) - 1)
    return [
        F.slice(padded_col, start, length).alias(name)
        for start, name in enumerate(names, 1)
    ]


def _word_context() -> tuple[Column, Column]:
    """Return the context a pattern can span around a word from `_words`.

    `head` runs to the end of the word, and `tail` is the text that follows it.
    """
    after_first = F.substr(
        "piece", F.instr("piece", F.col("written")) + F.length("written")
    )
    after_nth = F.element_at(F.split("piece", _WORD, F.col("number") + 2), -1)
    remainder = F.when(F.col("number") == 0, after_first).otherwise(after_nth)
    head = F.concat(
        "previous", F.left("piece", F.length("piece") - F.length(remainder))
    )
    return head.alias("head"), F.concat(remainder, "next", "last").alias("tail")


def _extract_values() -> Column:
    return F.regexp_extract_all("text", F.lit(_VALUE), 0)


def _locate_values(texts: DataFrame) -> DataFrame:
    """Return every value with its offsets, using a running sum of value and separator lengths."""
    pieces = F.arrays_zip(
        _extract_values().alias("value"), F.split("text", _VALUE).alias("gap")
    )
    running_window = Window.partitionBy("key").orderBy("number")
    end = F.sum(F.col("gap") + F.length("value")).over(running_window).cast("int")
    return (
        texts.select(row_key().alias("key"), "text")
        .distinct()
        .select("key", F.posexplode(pieces).alias("number", "piece"))
        .select("key", "number", "piece.value", F.length("piece.gap").alias("gap"))
        .select("key", "value", end.alias("end"))
        .withColumn("start", F.col("end") - F.length("value"))
    )
