"""Extract the main text of web pages using line-block text density.

Once markup is stripped, an article is a dense run of long lines. Text lengths are summed over a
sliding window of lines. A region extends until the sum drops to zero, and is a candidate if the sum
reaches a threshold. The highest-scoring candidate is the article, and regions with the same layout
extend it past images or insets; `_find_article_end` decides which are included.

A null or empty page, or one with only navigation text, produces an empty string. Pages are never
truncated, and ties between regions go to the first. Each input row, including duplicates, produces
one output row; empty input produces none. Only the requested columns are passed through.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.columns import utf8_bytes
from lapsewatch.llm.markup import Container, Line, strip_markup
from lapsewatch.llm.tasks import map_texts

_COPYRIGHT_NOTICE = re.compile(r"©|(?:copyright|\(c\))\W+\d{4}", re.IGNORECASE)

# Number of blank lines between adjacent sibling containers.
_SIBLING_GAP = 2


class _TextRegion(NamedTuple):
    """A run of lines with nonzero window sums. `box` is the container of its longest line."""

    lines: range
    peak: int
    chars: int
    headline_chars: int
    box: Container


@dataclass(frozen=True)
class LineBlockExtractor:
    """Main-text extractor based on line-block density.

    `window` is the sliding window size in lines. `surge` is the window sum, in characters, that
    makes a region a candidate; if a page never reaches it, the page's maximum sum is used instead.
    A region containing the headline is always a candidate, and its score is multiplied by
    `headline_weight` so that a long comment does not outrank a short article.
    """

    window: int = 2
    surge: int = 80
    headline_weight: int = 4

    def main_text(self, lines: Sequence[Line]) -> str:
        lengths = [_text_length(line) for line in lines]
        window_sums = [
            sum(lengths[start : start + self.window]) for start in range(len(lines))
        ]
        regions = list(_stretches(lines, lengths, window_sums))
        if not regions:
            return ""
        threshold = min(self.surge, max(window_sums))
        candidates = [
            region
            for region in regions
            if region.peak >= threshold or region.headline_chars
        ]
        main_region = max(candidates, key=self._weight)
        same_layout_regions = [
            region
            for region in candidates
            if region.box.layout == main_region.box.layout
        ]

        def is_article_line(index: int) -> bool:
            """Accept text lines, and link-heavy lines only where they continue the article text."""
            has_same_layout = lines[index].box.layout == main_region.box.layout
            return bool(lengths[index] or (has_same_layout and window_sums[index - 1]))

        start = _find_article_start(lines, regions, same_layout_regions, main_region)
        article_range = range(
            start, _find_article_end(lines, regions, main_region, threshold)
        )
        return " ".join(
            filter(
                None,
                (lines[index].text for index in filter(is_article_line, article_range)),
            )
        )

    def _weight(self, region: _TextRegion) -> tuple[bool, int]:
        """Return the region's ranking key. Headline-only regions rank below all others."""
        factor = self.headline_weight if region.headline_chars else 1
        return region.chars > region.headline_chars, factor * region.chars


def _text_length(line: Line) -> int:
    """Return the line's text length, or 0 for navigation (mostly links and not a headline)."""
    if line.is_headline:
        return len(line.text)
    return line.length if 4 * line.length > len(line.text) else 0


def _stretches(
    lines: Sequence[Line], lengths: list[int], window_sums: list[int]
) -> Iterator[_TextRegion]:
    for has_text, run in groupby(
        range(len(window_sums)), key=lambda index: window_sums[index] > 0
    ):
        if has_text:
            text_indices = [index for index in run if lengths[index]]
            yield _TextRegion(
                lines=range(text_indices[0], text_indices[-1] + 1),
                peak=max(window_sums[index] for index in text_indices),
                chars=sum(lengths[index] for index in text_indices),
                headline_chars=sum(
                    lengths[index] for index in text_indices if lines[index].is_headline
                ),
                box=lines[max(text_indices, key=lengths.__getitem__)].box,
            )


def _find_article_start(
    lines: Sequence[Line],
    regions: list[_TextRegion],
    same_layout_regions: list[_TextRegion],
    main_region: _TextRegion,
) -> int:
    """Return the index where the headline section starts, or else the first same-layout region."""
    preceding_regions = regions[: regions.index(same_layout_regions[0])][-1:]
    for region in [
        *same_layout_regions[: same_layout_regions.index(main_region) + 1],
        *preceding_regions,
    ]:
        if layouts := {
            lines[index].box.layout
            for index in region.lines
            if lines[index].is_headline
        }:
            layouts.add(main_region.box.layout)
            text_indices = (index for index in region.lines if lines[index].text)
            return next(
                index for index in text_indices if lines[index].box.layout in layouts
            )
    return same_layout_regions[0].lines.start


def _find_article_end(
    lines: Sequence[Line],
    regions: list[_TextRegion],
    main_region: _TextRegion,
    threshold: int,
) -> int:
    """Return the article's exclusive end index, including same-layout regions that continue it.

    A region below `threshold` must follow immediately. If a plain container holds the headline and
    several paragraphs, a single line in another container is treated as a footer.
    """
    n_lines = sum(line.box == main_region.box for line in lines if line.text)
    is_complete = (
        main_region.box.is_plain and main_region.headline_chars and n_lines > 2
    )

    def continues_article(region: _TextRegion, gap: range) -> bool:
        in_other_container = region.box != main_region.box
        if in_other_container and _COPYRIGHT_NOTICE.match(lines[gap.stop].text):
            return False
        if region.peak >= threshold:
            return not (in_other_container and is_complete and len(region.lines) == 1)
        if in_other_container:
            return n_lines == 1 and len(gap) <= _SIBLING_GAP
        return not any(lines[index].text for index in reversed(gap))

    end = main_region.lines.stop
    for region in regions[regions.index(main_region) + 1 :]:
        has_same_layout = region.box.layout == main_region.box.layout
        if has_same_layout and continues_article(
            region, range(end, region.lines.start)
        ):
            end = region.lines.stop
    return end


def extract_main_text(
    pages_df: DataFrame,
    passthrough_columns: Sequence[str] = ("page_id", "url"),
    extractor: LineBlockExtractor = LineBlockExtractor(),
) -> DataFrame:
    """Return `passthrough_columns`, the whitespace-normalized main `text` of `html`, and `n_chars`."""

    def extract_batch(html_batch: pa.Array) -> dict:
        stripped_pages = (
            strip_markup(html.decode(errors="replace"))
            for html in html_batch.to_pylist()
        )
        return {"text": [extractor.main_text(page.lines) for page in stripped_pages]}

    html_df = pages_df.select(*passthrough_columns, utf8_bytes("html").alias("html"))
    texts_df = map_texts(html_df, "html", extract_batch, "text string")
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))
