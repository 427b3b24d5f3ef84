"""Detect PII in text using validated regex matches and identifiers inferred from context.

Emails, IP addresses, card and phone numbers that pass validation are the seeds. Every other token
that looks like an identifier is a candidate. The words around seeds and candidates form lexical
patterns, `bootstrapping` scores patterns and values against each other, and trusted candidates are
reported with kind `identifier`. So are the values of any format that `slots` then finds by
searching all texts for the reliable patterns. Only DataFrame functions are used.

Positions are zero-based code point offsets, end exclusive. A null or empty text has no spans, and
long texts are never truncated. Rows with null or duplicate ids each get their own result, and
duplicate texts add no evidence. An empty input returns no rows. Other columns are ignored.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.bootstrapping import Bootstrap
from lapsewatch.llm.columns import row_key, unique_column_name
from lapsewatch.llm.scratch import Scratch, store
from lapsewatch.llm.slots import find_slot_values

_CONTEXT_CHARS = 64


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    luhn_digits = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), apply_luhn_weight
    )
    luhn_sum = F.aggregate(luhn_digits, F.lit(0), lambda total, digit: total + digit)
    return F.when(F.length(_extract_digits(value)).between(13, 19), luhn_sum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class PiiType:
    """A PII type's regex, and the validator that a match must pass to become a seed."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]


# The possessive quantifiers and lookbehinds don't affect what matches. They keep the search linear
# and avoid stack overflows on long runs of letters or digits.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    PiiType("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    PiiType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    PiiType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
    PiiType(
        "identifier",
        r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][._/@-])(?=(?:[A-Za-z][._/@-]?+)*+[0-9])"
        r"[A-Za-z0-9]++(?:[._/@-][A-Za-z0-9]++)*+",
        lambda _: F.lit(False),
    ),
)
SEED_PII_TYPES = [pii_type.name for pii_type in PII_TYPES[:-1]]
MIN_IDENTIFIER_CHARS = 6
# Every match of any PII type contains one of these characters.
_REQUIRED_CHAR_PATTERN = "[0-9@]"


def find_spans(docs: DataFrame, bootstrap: Bootstrap = Bootstrap()) -> DataFrame:
    """Return one row per PII span.

    The columns are the document's `key`, `kind`, `start`, `end`, `value` and `confidence`.
    """
    with Scratch(docs.sparkSession, "personal-data") as scratch:
        mentions = scratch.store(_find_mentions(docs), "mentions")
        edges = mentions.select(F.explode("patterns").alias("pattern"), "value")
        seeds = mentions.filter("is_seed").withColumn("confidence", F.lit(1.0))
        trusted = bootstrap.trusted_values(edges, seeds, scratch)
        spans = seeds.unionByName(
            mentions.filter(~F.col("is_seed")).join(trusted, "value")
        )
        slot_spans = find_slot_values(
            docs, edges, trusted, _REQUIRED_CHAR_PATTERN, bootstrap, scratch
        )
        slot_spans = slot_spans.withColumns(
            {"kind": F.lit("identifier"), "is_mention": F.lit(False)}
        )
        spans = spans.withColumn("is_mention", F.lit(True))
        spans = _resolve_overlaps(
            spans.unionByName(slot_spans, allowMissingColumns=True), "is_mention"
        )
        return store(
            spans.select("key", "kind", "start", "end", "value", "confidence"), "spans"
        )


def spans_per_document(
    docs: DataFrame, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Return each document's `doc_id` and `spans`, an array of (kind, start, end).

    Spans are sorted in `PII_TYPES` order, then by start.
    """
    type_order = F.array_position(
        F.lit([pii_type.name for pii_type in PII_TYPES]), F.col("kind")
    ).alias("order")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct(type_order, "kind", "start", "end"))
    )
    spans = find_spans(docs, bootstrap).groupBy("key").agg(sorted_spans.alias("spans"))
    spans_col = F.transform(
        F.coalesce("spans", F.array()), lambda span: span.dropFields("order")
    )
    doc_keys = docs.select("doc_id", row_key().alias("key"))
    return doc_keys.join(store(spans, "spans"), "key", "left").select(
        "doc_id", spans_col.alias("spans")
    )


def redact(docs: DataFrame, bootstrap: Bootstrap = Bootstrap()) -> DataFrame:
    """Return `docs` with each PII span in `text` replaced by a placeholder such as `<email>`.

    Overlapping spans are merged and replaced by the first span's placeholder.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    window = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    spans = (
        find_spans(docs, bootstrap)
        .withColumn("covered", F.coalesce(max_prev_end, F.lit(0)))
        .groupBy(F.col("key").alias(key_col))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "end", "kind", "covered"))
            ).alias(spans_col)
        )
    )

    def redact_segment(span: Column) -> Column:
        gap = F.substring("text", span["covered"] + 1, span["start"] - span["covered"])
        segment = F.printf(F.lit("%s<%s>"), gap, span["kind"])
        return F.when(span["start"] >= span["covered"], segment)

    suffix = F.substr(F.col("text"), F.array_max(F.col(spans_col)["end"]) + 1)
    redacted = F.concat(
        F.array_join(F.transform(spans_col, redact_segment), ""), suffix
    )
    joined = docs.join(store(spans, "spans"), row_key() == F.col(key_col), "left")
    return joined.withColumn("text", F.coalesce(redacted, "text")).drop(
        key_col, spans_col
    )


def _find_mentions(docs: DataFrame) -> DataFrame:
    """Find seeds and candidates that overlap no seed, with their positions and lexical patterns."""
    is_candidate = ~F.col("kind").isin(SEED_PII_TYPES) & (
        F.length("value") >= MIN_IDENTIFIER_CHARS
    )
    checks = [
        F.when(F.col("kind") == pii_type.name, pii_type.is_valid(F.col("value")))
        for pii_type in PII_TYPES
    ]
    matches = _find_regex_matches(docs).withColumn(
        "is_seed", F.coalesce(*checks, F.lit(False))
    )
    return _resolve_overlaps(
        matches.filter(F.col("is_seed") | is_candidate), "is_seed"
    ).select(
        "key",
        "kind",
        "start",
        "end",
        "value",
        "is_seed",
        _context_patterns().alias("patterns"),
    )


def _resolve_overlaps(spans: DataFrame, priority_col: str) -> DataFrame:
    """Keep spans where `priority_col` is true, and drop any other span that overlaps one."""
    asc_window = Window.partitionBy("key").orderBy("start", F.desc(priority_col))
    last_end = F.max(F.when(F.col(priority_col), F.col("end"))).over(asc_window)
    desc_window = Window.partitionBy("key").orderBy(F.desc("start"))
    next_start = F.min(F.when(F.col(priority_col), F.col("start"))).over(desc_window)
    overlaps = F.coalesce(
        (last_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    return spans.withColumn("overlaps", overlaps).filter(
        F.col(priority_col) | ~F.col("overlaps")
    )


def _find_regex_matches(docs: DataFrame) -> DataFrame:
    """Find all matches of each PII type. Positions are running sums of match and gap lengths."""

    def extract_matches(pii_type: PiiType) -> Column:
        return F.struct(
            F.lit(pii_type.name).alias("kind"),
            F.regexp_extract_all("text", F.lit(pii_type.pattern), 0).alias("values"),
        )

    pattern_by_type = F.create_map(
        *(F.lit(x) for pii_type in PII_TYPES for x in (pii_type.name, pii_type.pattern))
    )
    matches_with_context = F.arrays_zip(
        F.col("values").alias("value"),
        F.slice("gaps", 1, F.size("values")).alias("before"),
        F.slice("gaps", 2, F.size("values")).alias("after"),
    )
    window = Window.partitionBy("key", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("value")).over(window).cast("int")
    return (
        docs.select("doc_id", F.col("text").cast("string"))
        .filter(F.col("text").rlike(_REQUIRED_CHAR_PATTERN))
        .select(row_key().alias("key"), "text")
        .select("key", "text", F.inline(F.array(*map(extract_matches, PII_TYPES))))
        .filter(F.size("values") > 0)
        .withColumn("gaps", F.split("text", pattern_by_type[F.col("kind")]))
        .select(
            "key", "kind", F.posexplode(matches_with_context).alias("number", "match")
        )
        .select(
            "key",
            "kind",
            "number",
            "match.value",
            F.length("match.before").alias("gap"),
            F.right("match.before", F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left("match.after", F.lit(_CONTEXT_CHARS)).alias("after"),
        )
        .distinct()
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("value"))
    )


def _context_patterns() -> Column:
    """Build the context patterns `a b _`, `b _`, `b _ c` and `_ c d`, where `_` is the match."""

    def get_word(context_col: str, index: int) -> Column:
        words = F.regexp_extract_all(F.lower(context_col), F.lit(r"\p{L}+"), 0)
        return F.try_element_at(words, F.lit(index))

    a = get_word("before", -2)
    b = get_word("before", -1)
    c = get_word("after", 1)
    d = get_word("after", 2)
    space = F.lit(" ")
    return F.array_compact(
        F.array(
            F.concat(a, space, b, F.lit(" _")),
            F.concat(b, F.lit(" _")),
            F.concat(b, F.lit(" _ "), c),
            F.concat(F.lit("_ "), c, space, d),
        )
    )
