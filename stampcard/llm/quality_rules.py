"""Quality rules for in-document repetition and per-host boilerplate, using Spark built-ins."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampcard.llm.corpus import WORD_PATTERN, deduplicate_by_id, text_or_empty
from stampcard.llm.expressions import indices, let, split_lines, array_sum, remove_lines
from stampcard.llm.workspace import Workspace, stored

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_SYMBOL_PATTERN = r"[^#*$%&|<>]+"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document quality and boilerplate detection.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in
    repeated windows. A line is boilerplate if it appears in more than ``max_line_docs`` documents
    of its host, regardless of host size. Setting ``max_line_share`` also exempts lines that appear
    in at most that fraction of the host's documents. A document is rejected if boilerplate removal
    leaves fewer than ``min_words`` words or less than ``min_kept_share`` of its original words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_docs: int = 5
    max_line_share: float = 0.0
    min_kept_share: float = 0.25


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of duplicate windows. ``windows`` must be sorted."""

    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = F.get(windows, index - 1)
        next_window = F.get(windows, index + 1)
        return (window["words"] == prev_window["words"]) | (
            window["words"] == next_window["words"]
        )

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_non_overlapping(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS))

    return array_sum(F.transform(starts, count_non_overlapping))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. Windows are sorted only if their hashes repeat."""
    starts = indices(F.size(words) - (WINDOW_WORDS - 1))

    def hash_windows(word_hashes: Column) -> Column:
        return F.transform(
            starts, lambda i: F.xxhash64(F.slice(word_hashes, i + 1, WINDOW_WORDS))
        )

    def build_window(start: Column) -> Column:
        ngram = F.concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS))
        return F.struct(ngram.alias("words"), start.alias("start"))

    window_hashes = let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)
    repeat_starts = let(
        F.sort_array(F.transform(starts, build_window)), _repeated_window_starts
    )
    return F.when(let(window_hashes, _count_duplicates) == 0, 0).otherwise(
        let(repeat_starts, _count_covered_words)
    )


def _count_duplicates(values: Column) -> Column:
    """Count the values that duplicate an earlier one."""
    return F.size(values) - F.size(F.array_distinct(values))


def _quality_metrics(text: Column, words: Column) -> dict[str, Column]:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.length(F.regexp_replace(text, NON_SYMBOL_PATTERN, "")),
        "n_dup_lines": let(
            F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN)),
            _count_duplicates,
        ),
        "n_repeat_words": let(words, _count_repeated_words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _hash_normalized_lines(pages: DataFrame) -> DataFrame:
    """Hash each non-blank line after normalizing case, whitespace and numbers."""
    lines = pages.select(
        "doc_id",
        "host",
        F.posexplode(split_lines(F.col("text"))).alias("line_no", "line"),
    ).filter(F.col("line").rlike(WORD_PATTERN))
    collapsed = F.trim(
        F.regexp_replace("line", rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    lines = lines.withColumn(
        "line", F.regexp_replace(F.lower(collapsed), "[0-9]+", "0")
    )
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    line_hash = F.unhex(F.md5("line")).alias("line_hash")
    return lines.select(
        "doc_id", "host", "line_no", line_hash, (n_spaces + 1).alias("n_words")
    )


def _find_boilerplate(pages: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the boilerplate line numbers and their word count for each affected document."""
    with Workspace(pages.sparkSession) as workspace:
        lines = workspace.table(_hash_normalized_lines(pages))
        counts = lines.groupBy("host", "line_hash").agg(
            F.count_distinct("doc_id").alias("n_docs")
        )
        boilerplate = workspace.table(
            counts.filter(F.col("n_docs") > limits.max_line_docs)
        )
        if limits.max_line_share:
            with_host_counts = boilerplate.join(
                workspace.table(pages.groupBy("host").count()), "host"
            )
            is_frequent = F.col("n_docs") > limits.max_line_share * F.col("count")
            boilerplate = workspace.table(with_host_counts.filter(is_frequent))
        return stored(
            lines.join(boilerplate, ["host", "line_hash"], "left_semi")
            .groupBy("doc_id")
            .agg(
                F.sort_array(F.collect_list("line_no")).alias("removed_lines"),
                F.sum("n_words").alias("n_removed_words"),
            )
        )


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics, remove per-host boilerplate, and flag the documents to keep.

    The metrics ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``
    are computed on the original text and determine ``base_failed``. The output ``text`` excludes
    ``removed_lines``. A document is ``kept`` unless it failed or has too little text remaining.

    Null or empty text has no words and fails. Documents with a null ``host_col`` are grouped as one
    host. A line counts once per document, and limits are inclusive. See ``corpus`` for the handling
    of null and duplicate document ids, extra columns and empty tables.
    """
    host_key = F.struct(F.col(host_col).cast("string").alias("name"))
    pages = deduplicate_by_id(docs).select(
        "doc_id", host_key.alias("host"), text_or_empty().alias("text")
    )
    text, n_words = F.col("text"), F.col("n_words")
    metrics = _quality_metrics(text, F.col("words"))
    with_metrics = pages.withColumn("words", extract_words(text)).withColumns(metrics)
    removed_lines = F.coalesce("removed_lines", F.array().cast("array<int>"))
    n_kept_words = n_words - F.coalesce("n_removed_words", F.lit(0))
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    lacks_content = (n_kept_words < limits.min_words) | (
        n_kept_words < limits.min_kept_share * n_words
    )
    return with_metrics.join(_find_boilerplate(pages, limits), "doc_id", "left").select(
        "doc_id",
        *metrics,
        base_failed.alias("base_failed"),
        (~base_failed & ~lacks_content).alias("kept"),
        n_kept_words.alias("n_kept_words"),
        removed_lines.alias("removed_lines"),
        remove_lines(text, removed_lines).alias("text"),
    )
