"""Main text extraction from web pages, based on line-block text density.

After markup is stripped, an article appears as consecutive long lines, while boilerplate appears as short
lines separated by blank ones. A sliding-window sum of line lengths rises sharply where the article begins
and drops to zero where it ends. Pages are processed independently, in a single pass with no shuffle.
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from nightloom.llm.batches import slice_by_bytes
from nightloom.llm.corpus import text_or_empty
from nightloom.llm.markup import ARTICLE, MAIN, NAMED, UNMARKED, Line, strip_markup


def extract_main_text(
    pages: DataFrame, window_size: int = 3, min_window_chars: int = 80
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each input row.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space.
    ``window_size`` is the number of lines in the sliding window, and ``min_window_chars`` is the number of
    characters a window needs to count as content.

    Null and boilerplate-only pages produce an empty string. Ids and URLs are passed through unchanged, so they
    may be null or duplicated. Other columns are ignored, and empty input produces empty output.
    """

    @arrow_udf("STRING")
    def main_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch):
                yield pa.array(
                    [
                        main_text(html, window_size, min_window_chars)
                        for html in batch[batch_slice].to_pylist()
                    ],
                    pa.string(),
                )

    return pages.select(
        "page_id", "url", main_text_udf(text_or_empty("html")).alias("text")
    )


def main_text(html: str, window_size: int = 3, min_window_chars: int = 80) -> str:
    """Extract a page's text from its first dense region to the first empty window after its last dense region."""
    lines = strip_markup(html)
    content_level = _select_content_level(lines)
    lengths = [
        len(line.text) if _is_content_candidate(line, content_level) else 0
        for line in lines
    ]
    prefix_sums = [0, *accumulate(lengths + [0] * window_size)]
    window_sums = [
        prefix_sums[i + window_size] - prefix_sums[i] for i in range(len(lines) + 1)
    ]

    # Any text marked as content qualifies. Otherwise, the threshold depends on the page's densest window.
    peak = max(window_sums)
    threshold = (
        1 if content_level > UNMARKED else min(peak, max(min_window_chars, peak // 3))
    )
    dense_indices = [i for i, size in enumerate(window_sums) if size >= threshold > 0]
    if not dense_indices:
        return ""
    start = next((i for i in range(dense_indices[0], -1, -1) if not window_sums[i]), 0)
    stop = window_sums.index(0, dense_indices[-1])
    return " ".join(
        line.text
        for line, length in zip(lines[start:stop], lengths[start:stop])
        if length
    )


def _select_content_level(lines: list[Line]) -> int:
    """Return the highest content level with enough text. ``NAMED`` requires at least a third of the page's text."""

    def count_chars(content_level: int) -> int:
        return sum(
            len(line.text)
            for line in lines
            if _is_content_candidate(line, content_level)
        )

    for content_level in (ARTICLE, MAIN):
        if count_chars(content_level):
            return content_level
    return NAMED if 3 * count_chars(NAMED) >= count_chars(UNMARKED) > 0 else UNMARKED


def _is_content_candidate(line: Line, content_level: int) -> bool:
    """Check whether a line can be main text. Outside an article, a line that is mostly links counts as navigation."""
    return line.mark >= content_level and (
        content_level == ARTICLE or 2 * line.linked <= len(line.text)
    )
