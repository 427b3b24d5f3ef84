"""Brute-force reference implementations for validating the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size, 0) + 1)
    } - {()}


def near_duplicates(rows: Sequence[tuple], shingle_size: int) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) using all-pairs Jaccard similarity."""
    shingle_sets = [shingles(row[1], shingle_size) for row in rows]
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(s), min_id, row[0] == min_id)
        for row, s, min_id in zip(rows, shingle_sets, min_ids)
    ]


def remove_repeated_spans(rows: Sequence[tuple], window_size: int) -> list[tuple]:
    """Return (doc_id, n_bytes, removed spans, remaining bytes) by counting every byte window."""
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        hash(text[i : i + window_size])
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[hash(text[i : i + window_size])] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results.append(
            (
                row[0],
                len(text),
                spans,
                bytes(b for b, r in zip(text, removal_mask) if not r),
            )
        )
    return results


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between `passage` and any substring of `text`."""
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for column, char in enumerate(text):
            row.append(
                min(
                    prev_row[column] + (char != passage_char),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def find_pii_spans(text: str | None) -> list[tuple]:
    """Return (kind, start, end) for each email, IP address, card number and phone number."""

    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        weighted = (
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value)))
        )
        luhn_sum = sum(sum(divmod(digit, 10)) for digit in weighted)
        return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_quality_counts(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens),
    )


class KneserNey:
    """Textbook recursive Kneser-Ney model on dictionaries, pruning singleton n-grams for n > 1."""

    def __init__(
        self, texts: Sequence, weights: Sequence[float], order: int, n_symbols: int
    ):
        self.order, self.n_symbols = order, n_symbols
        self.followers: dict[tuple, dict] = defaultdict(dict)
        self.discounts = {}
        counts = Counter()
        for text, weight in zip(texts, weights):
            for ngram in self.ngrams(text):
                counts[ngram] += weight
        counts = {ngram: math.ceil(count) for ngram, count in counts.items()}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n1, n2, n3, n4 = (
                list(counts.values()).count(freq) for freq in (1, 2, 3, 4)
            )
            self.discounts[n] = (0, 0.5, 1, 1.5)
            if n1 and n2 and n3 and n4:
                y = n1 / (n1 + 2 * n2)
                estimates = (
                    1 - 2 * y * n2 / n1,
                    2 - 3 * y * n3 / n2,
                    3 - 4 * y * n4 / n3,
                )
                self.discounts[n] = (
                    (0, *estimates) if min(estimates) > 0 else self.discounts[n]
                )
            if n > 1:
                self.discounts[n] = (0, 1, *self.discounts[n][2:])
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text: Sequence[int]) -> list[tuple]:
        padded = ["start"] * (self.order - 1) + [*text, "end"]
        return [tuple(padded[i : i + self.order]) for i in range(len(text) + 1)]

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / self.n_symbols
        backoff_prob = self.chance(ngram[1:])
        next_counts = self.followers.get(ngram[:-1])
        if not next_counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(freq, 3)] for freq in next_counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            next_counts.values()
        )

    def perplexity(self, text: Sequence[int]) -> float:
        return math.exp(
            -sum(math.log(self.chance(g)) for g in self.ngrams(text)) / (len(text) + 1)
        )


def compute_source_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, redistributing excess until no source exceeds `max_epochs`."""
    targets, uncapped, remaining = {}, dict(weights), budget * sum(sizes.values())
    while uncapped:
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source for source in uncapped if shares[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            remaining -= targets[source]
            del uncapped[source]
    return targets


def group_by_key(rows: Sequence[tuple]) -> dict:
    """Group (key, value) pairs into a list of values per key."""
    sorted_rows = sorted(rows, key=lambda row: repr(row[0]))
    return {
        key: [row[1] for row in group]
        for key, group in groupby(sorted_rows, lambda row: row[0])
    }
