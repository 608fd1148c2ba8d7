"""Main-text extraction using the line-block distribution algorithm (Chen, 2010).

After markup is stripped, a page's main text is a run of lines with high text density between low-density lines. Text
lengths are summed over a sliding window of lines. A region starts where that sum rises and ends where it drops to zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wakeline.llm.frames import sanitize_utf8
from wakeline.llm.markup import Line, text_lines


@dataclass(frozen=True)
class LineBlockSettings:
    """Thresholds for detecting content regions from text lengths summed over `window` lines.

    A region is a candidate if the sum reaches `surge_chars`, or the page's peak if that is lower. A candidate
    qualifies if it holds at least `min_share` as much text as the page's largest candidate.
    """

    window: int = 3
    surge_chars: int = 80
    min_share: float = 0.25


def _lengths(lines: list[Line], min_share: float) -> list[int]:
    """Return the text length of each line, excluding links.

    Lines outside the declared main content count as zero if that content has the headline or enough of the text.
    """
    max_priority = max((line.standing for line in lines if line.plain_chars), default=0)
    content_lengths = [
        line.plain_chars * (line.standing == max_priority) for line in lines
    ]
    all_lengths = [line.plain_chars for line in lines]
    has_headline = any(line.is_headline for line in compress(lines, content_lengths))
    return (
        content_lengths
        if has_headline or sum(content_lengths) >= min_share * sum(all_lengths)
        else all_lengths
    )


def extract_main_lines(lines: list[Line], settings: LineBlockSettings) -> list[Line]:
    """Return the lines of all regions from the first qualifying region through the last.

    A region starts where the window sum becomes nonzero, so a short headline or opening line is included.
    """
    if not any(line.plain_chars for line in lines):
        return []
    positions = np.cumsum([line.blanks + 1 for line in lines])
    sums = np.convolve(
        np.bincount(positions, _lengths(lines, settings.min_share)),
        np.ones(settings.window),
    )
    starts, ends = (
        np.flatnonzero(np.diff(sums > 0, prepend=False, append=False)).reshape(-1, 2).T
    )
    peaks = np.maximum.reduceat(sums, starts)
    totals = np.add.reduceat(sums, starts)
    is_candidate = peaks >= min(settings.surge_chars, peaks.max())
    qualifying = np.flatnonzero(
        is_candidate & (totals >= settings.min_share * totals[is_candidate].max())
    )
    selected = slice(qualifying[0], qualifying[-1] + 1)
    spans = zip(
        np.searchsorted(positions, starts[selected]),
        np.searchsorted(positions, ends[selected] - settings.window + 1),
    )
    return [line for first, stop in spans for line in lines[first:stop]]


def main_text(
    html: str | None, settings: LineBlockSettings = LineBlockSettings()
) -> str:
    return "\n\n".join(
        line.text
        for line in extract_main_lines(
            text_lines(html or "", settings.window), settings
        )
    )


def extract_main_text(
    pages: DataFrame, settings: LineBlockSettings = LineBlockSettings()
) -> DataFrame:
    """Add a `text` column with the main content of each full `html`, without boilerplate, comments, scripts or markup.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are separated by
    a blank line. Pages that are null, empty, or only boilerplate and links produce an empty string. Unclosed and
    unmatched tags are tolerated, and tied regions are all kept. Pages are processed independently, with no length
    limit and no shuffle, so duplicate rows get the same result and empty input produces empty output.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py(), settings) for html in html_batch),
            pa.string(),
            size=len(html_batch),
        )

    return pages.withColumn("text", extract(sanitize_utf8("html")))
