"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is a distribution over hashed byte trigrams. A document is a bag of short segments,
each in one language. Expectation-maximization (EM) estimates the mixture weights, and a language is
selected only if it raises the likelihood by more than a penalty. A uniform background component
accounts for the segments that no trained language explains.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampcard.llm.buffers import (
    split_batches,
    get_bytes_and_offsets,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from stampcard.llm.corpus import deduplicate_by_id, select_texts, exclude_documents
from stampcard.llm.workspace import stored

UNDETERMINED = "und"
HASH_BUCKET_BITS = 16
SMOOTHING = 0.01
TRIGRAMS_PER_SEGMENT = 24
EM_STEPS = 10
BATCH_BYTES = 1 << 20

# Cap on the log-likelihood ratio that a single segment can contribute against a language.
MAX_EVIDENCE = 40.0

PREDICTION_SCHEMA = (
    "doc_id long, lang_pred string, score double, "
    "languages array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-likelihood ratios of each trigram hash bucket, relative to uniform."""

    languages: list[str]
    log_ratios: np.ndarray


def _padded_text() -> Column:
    """Pad the text with a space on each side, or return only the spaces if it has no letters."""
    text = F.make_valid_utf8("text")
    return F.concat_ws("", F.lit(" "), F.when(text.rlike(r"\p{L}"), text), F.lit(" "))


def _hash_trigrams(padded_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each word byte, and per-text offsets."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(padded_texts))
    in_word = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    letters = (data * in_word).astype(np.uint32)
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    buckets = trigrams[in_word[1:-1]] * np.uint32(0x9E3779B1) >> (32 - HASH_BUCKET_BITS)
    return buckets.astype(np.intp), lengths_to_offsets(
        np.add.reduceat(in_word, offsets[:-1], dtype=np.int64)
    )


def fit_language_model(
    labeled_docs: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Fit a trigram model on all documents that have a ``lang`` and a letter in their ``text``.

    The model has a fixed size per language. Raises ``ValueError`` if there are more than
    ``max_languages`` labels. Documents labeled ``und`` are ignored.
    """
    training_docs = deduplicate_by_id(labeled_docs).filter(
        F.col("lang") != UNDETERMINED
    )
    if training_docs.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(int)
        for batch in split_batches(batches, BATCH_BYTES):
            for lang in batch["lang"].unique():
                buckets, _ = _hash_trigrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                counts_by_lang[lang.as_py()] += np.bincount(
                    buckets, minlength=1 << HASH_BUCKET_BITS
                )
        for lang, counts in counts_by_lang.items():
            nonzero = np.flatnonzero(counts)
            labels = pa.repeat(lang, len(nonzero))
            yield pa.record_batch(
                {"lang": labels, "cell": nonzero, "n": counts[nonzero]}
            )

    trigram_counts = (
        training_docs.select("lang", _padded_text().alias("text"))
        .mapInArrow(count_trigrams, "lang string, cell long, n long")
        .groupBy("lang", "cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(trigram_counts["lang"].unique().to_pylist())
    lang_indices = pc.index_in(
        trigram_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.full((len(languages), 1 << HASH_BUCKET_BITS), SMOOTHING)
    counts[lang_indices, trigram_counts["cell"].to_numpy()] += trigram_counts[
        "n"
    ].to_numpy()
    ratios = counts / counts.mean(axis=1, keepdims=True)
    return LanguageModel(languages, np.log(ratios).astype(np.float32))


def _fit_mixture_weights(
    likelihoods: np.ndarray, n_segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM for all documents at once and return their mixture weights and log-likelihoods."""
    doc_starts = lengths_to_offsets(n_segments)[:-1]
    joint = likelihoods
    for _ in range(EM_STEPS if len(likelihoods) > 1 else 1):
        weights = (
            np.add.reduceat(joint / joint.sum(axis=0), doc_starts, axis=1) / n_segments
        )
        joint = likelihoods * np.repeat(weights, n_segments, axis=1)
    return weights, np.add.reduceat(np.log(joint.sum(axis=0)), doc_starts)


def _log_likelihood_upper_bound(
    likelihoods: np.ndarray, n_segments: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Bound each document's log-likelihood over all mixtures, using Jensen's inequality."""
    doc_starts = lengths_to_offsets(n_segments)[:-1]
    marginal = (likelihoods * np.repeat(weights, n_segments, axis=1)).sum(axis=0)
    gain = (
        np.add.reduceat(likelihoods / marginal, doc_starts, axis=1).max(axis=0)
        / n_segments
    )
    return np.add.reduceat(np.log(marginal), doc_starts) + n_segments * np.log(gain)


def infer_mixtures(
    model: LanguageModel, buckets: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return all components and the weights of the selected ones, for documents with trigrams.

    Both arrays have one row per document, sorted by descending weight. The uniform component is
    indexed after the languages. Components are added to a document's mixture as long as the
    likelihood gain could still outweigh the penalty.
    """
    n_segments = -(-np.diff(offsets) // TRIGRAMS_PER_SEGMENT)
    relative_starts = TRIGRAMS_PER_SEGMENT * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    segment_starts = np.repeat(offsets[:-1], n_segments) + relative_starts
    segment_scores = [
        np.add.reduceat(ratios.take(buckets), segment_starts)
        for ratios in model.log_ratios
    ]
    # Every byte appears in three trigrams, so divide by 3 to avoid overcounting its evidence.
    evidence = np.vstack([*segment_scores, np.zeros(len(segment_starts))]) / 3
    likelihoods = np.exp(np.maximum(evidence - evidence.max(axis=0), -MAX_EVIDENCE))

    weights, _ = _fit_mixture_weights(likelihoods, n_segments)
    upper_bound = _log_likelihood_upper_bound(likelihoods, n_segments, weights)
    ranking = np.argsort(-weights, axis=0, kind="stable")
    likelihoods = np.take_along_axis(
        likelihoods, np.repeat(ranking, n_segments, axis=1), axis=0
    )
    component_penalty = penalty * np.log1p(np.diff(offsets))
    best_weights = np.zeros(ranking.shape)
    best_scores = np.full(len(n_segments), -np.inf)
    for k in range(1, len(ranking) + 1):
        is_active = upper_bound - k * component_penalty > best_scores
        if not is_active.any():
            break
        top_k_likelihoods = likelihoods[:k].compress(
            np.repeat(is_active, n_segments), axis=1
        )
        weights, log_likelihood = _fit_mixture_weights(
            top_k_likelihoods, n_segments[is_active]
        )
        scores = log_likelihood - k * component_penalty[is_active]
        is_better = scores > best_scores[is_active]
        improved = np.flatnonzero(is_active)[is_better]
        best_scores[improved], best_weights[:k, improved] = (
            scores[is_better],
            weights[:, is_better],
        )
    order = np.argsort(-best_weights, axis=0, kind="stable")
    return (
        np.take_along_axis(ranking, order, 0).T,
        np.take_along_axis(best_weights, order, 0).T,
    )


def _predict_batch(
    batch: pa.RecordBatch, model: LanguageModel, penalty: float
) -> pa.RecordBatch:
    labels = pa.array([*model.languages, UNDETERMINED])
    uniform_idx = len(model.languages)
    buckets, offsets = _hash_trigrams(batch["text"])
    has_trigrams = np.diff(offsets) > 0
    components = np.full((len(batch), uniform_idx + 1), uniform_idx)
    weights = np.zeros(components.shape)
    if has_trigrams.any():
        mixtures = infer_mixtures(model, buckets, np.unique(offsets), penalty)
        components[has_trigrams], weights[has_trigrams] = mixtures
    weights = np.where(components == uniform_idx, 0, np.minimum(weights, 1))
    top_lang_idx = np.arange(len(batch)), (components != uniform_idx).argmax(axis=1)
    is_detected = weights > 0
    lang_shares = pa.StructArray.from_arrays(
        [labels.take(components[is_detected]), weights[is_detected]], ["lang", "share"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": labels.take(components[top_lang_idx]),
            "score": weights[top_lang_idx],
            "languages": build_list_array(
                lang_shares, lengths_to_offsets(is_detected.sum(axis=1))
            ),
        }
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Predict each document's ``languages`` and their shares.

    ``lang_pred`` and ``score`` are the top language and its share. A mixture can have any number of
    additional components, but each must raise the log-likelihood by ``penalty`` times the log of
    the text length. Ties are broken by language name. Null texts, texts without letters, and all
    texts under a model with no languages are labeled ``und`` with score 0. Null and duplicate ids,
    extra columns and empty tables are handled as described in ``corpus``.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_ratios)
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            yield _predict_batch(batch, LanguageModel(*broadcast_model.value), penalty)

    return (
        select_texts(docs)
        .withColumn("text", _padded_text())
        .mapInArrow(predict_batches, PREDICTION_SCHEMA)
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_share: float = 0.5
) -> DataFrame:
    """Keep the documents whose known languages have a combined share of at least ``min_share``.

    A model with no languages cannot classify anything, so only texts without letters are dropped.
    """
    if not model.languages:
        return deduplicate_by_id(docs).filter(F.col("text").rlike(r"\p{L}"))
    known_share = F.aggregate(
        "languages.share", F.lit(0.0), lambda acc, share: acc + share
    )
    rejected = identify_languages(docs, model).filter(known_share < min_share)
    return exclude_documents(docs, stored(rejected.select("doc_id")))
