"""Tests for mixed-language identification on synthetic and held-out sample documents."""

import random
import zlib

import pytest

from stampcard.llm import jobs
from stampcard.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from tests.llm.corpora import SYLLABLES, create_documents_df, generate_text
from tests.support import create_df

LABELLED_DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    rows = [
        (n, generate_text(rng, 300, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    rows += [(100, None, "xx"), (101, "12 34", "yy"), (102, "unlabelled", None)]
    return fit_language_model(create_df(spark, rows, LABELLED_DOCUMENT_SCHEMA))


def test_fit_ignores_documents_without_label_or_letters(model):
    assert model.languages == ["de", "en", "fr"]


def test_estimates_language_shares_in_mixed_documents(spark, model):
    rng = random.Random(12)
    mixtures = [{"de": 200}, {"en": 300, "fr": 100}, {"fr": 300, "de": 150, "en": 60}]
    doc_segments = [
        {lang: generate_text(rng, n, lang) for lang, n in mixture.items()}
        for mixture in mixtures
    ]
    docs_df = create_documents_df(
        spark,
        [(n, "\n".join(segments.values())) for n, segments in enumerate(doc_segments)],
    )
    for row, segments in zip(
        sorted(identify_languages(docs_df, model).collect()), doc_segments, strict=True
    ):
        byte_counts = {
            lang: len(text.replace(" ", "").encode()) for lang, text in segments.items()
        }
        expected_shares = {
            lang: count / sum(byte_counts.values())
            for lang, count in byte_counts.items()
        }
        assert dict(row.languages) == pytest.approx(expected_shares, abs=0.03)
        assert (row.lang_pred, row.score) == tuple(row.languages[0])


@pytest.mark.parametrize(("known", "unknown"), [(7, 0), (4, 1)])
def test_detects_every_known_language_in_mixed_documents(spark, known, unknown):
    # The synthetic languages use disjoint alphabets.
    alphabets = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu"][:known]
    rng = random.Random(15)

    def generate_words(alphabet):
        return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(200))

    training_rows = [
        (n, generate_words(alphabet), alphabet) for n, alphabet in enumerate(alphabets)
    ]
    model = fit_language_model(
        create_df(spark, training_rows, LABELLED_DOCUMENT_SCHEMA)
    )
    mixtures = [alphabets[:1], alphabets + ["vwxyz"] * unknown, alphabets[:2]]
    docs_df = create_documents_df(
        spark, [(n, " ".join(map(generate_words, m))) for n, m in enumerate(mixtures)]
    )
    predictions = sorted(identify_languages(docs_df, model).collect())
    for row, mixture in zip(predictions, mixtures, strict=True):
        expected_shares = {
            lang: 1 / len(mixture) for lang in mixture if lang in alphabets
        }
        assert dict(row.languages) == pytest.approx(expected_shares, abs=0.01)


def test_high_penalty_predicts_single_language(spark, model):
    rng = random.Random(13)
    docs_df = create_documents_df(
        spark, [(1, f"{generate_text(rng, 300)} {generate_text(rng, 30, 'fr')}")]
    )
    assert dict(identify_languages(docs_df, model, penalty=1000).first().languages) == {
        "en": 1.0
    }


def test_edge_case_documents_are_undetermined_only_without_letters(odd_docs, odd):
    predictions = identify_languages(odd_docs, fit_language_model(odd_docs)).collect()
    expected = {
        n: "en" if any(map(str.isalpha, text)) else "und" for n, text in odd.items()
    }
    assert sorted((row.doc_id, row.lang_pred) for row in predictions) == list(
        expected.items()
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_filters_out_unknown_scripts_and_texts_without_letters(spark, model):
    rng = random.Random(14)
    mixed_text = " ".join(generate_text(rng, 50, lang) for lang in SYLLABLES)
    texts = [
        generate_text(rng, 8),
        mixed_text,
        "совсем другой язык " * 9,
        "12 — 34 😀",
        None,
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    assert sorted(
        row.doc_id for row in filter_known_languages(docs_df, model).collect()
    ) == [0, 1]
    untrained_model = fit_language_model(create_df(spark, [], LABELLED_DOCUMENT_SCHEMA))
    assert {
        row.lang_pred for row in identify_languages(docs_df, untrained_model).collect()
    } == {"und"}
    assert filter_known_languages(docs_df, untrained_model).count() == 3


def test_held_out_accuracy_on_sample(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    labels = dict(docs_df.select("doc_id", "lang").collect())
    held_out = [
        row for row in jobs.language_mixtures(spark, sample).collect() if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.96 * len(
        held_out
    )
