"""Line extraction, similarity settings and the backend interface for near-duplicate detection."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampcard.llm.expressions import indices, let, split_lines

LINE_KEY = ("doc_id", "line_no")
WHITESPACE_CHARS = " \t\v\f\r"


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate lines.

    Lines match if the Jaccard similarity of their ``shingle_chars``-grams is at least ``percent``.
    Lines with similarity s become candidates with probability 1 - (1 - s ** rows) ** bands. With
    the defaults, that is 99.5% at the threshold and 99.998% at 0.9.
    """

    percent: int = 80
    shingle_chars: int = 7
    bands: int = 10
    rows: int = 4


@dataclass(frozen=True)
class SketchBackend:
    """The per-character and per-band steps of near-duplicate line detection.

    - ``band_keys`` computes the ``buckets`` of each line not in its document's ``line_numbers``.
    - ``shared_buckets`` returns each ``bucket`` shared by more than one of those lines.
    - ``profiles`` returns each ``node`` with its ``line`` and shingle set ``size`` and ``bitmap``.
    - ``alike`` keeps the pairs whose profiles ``a`` and ``b`` pass exact Jaccard verification.
    """

    band_keys: Callable[[DataFrame, LineSimilarityConfig], DataFrame]
    shared_buckets: Callable[[DataFrame], DataFrame]
    profiles: Callable[[DataFrame, LineSimilarityConfig], DataFrame]
    alike: Callable[[DataFrame, LineSimilarityConfig], DataFrame]


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    # Use ltrim only: trimming the right end as well would index every character of the line.
    return lines.filter(F.ltrim("line", F.lit(WHITESPACE_CHARS)) != "")


def explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line."""
    numbered_lines = F.posexplode(split_lines(F.col("text"))).alias("line_no", "line")
    return _drop_blank_lines(docs.select("doc_id", numbered_lines))


def select_lines(docs: DataFrame, selector: Callable[[Column], Column]) -> DataFrame:
    """Return the non-blank lines that ``selector`` picks from each document's line numbers."""

    def extract_selected(lines: Column) -> Column:
        line_numbers = selector(indices(F.size(lines)))
        return F.transform(
            line_numbers, lambda i: F.struct(i.alias("line_no"), lines[i].alias("line"))
        )

    return _drop_blank_lines(
        docs.select(
            "doc_id", F.inline(let(split_lines(F.col("text")), extract_selected))
        )
    )
