"""Jobs that apply the corpus operators to the ``documents`` table of a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.llm import (
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    quality_rules,
    sentence_pieces,
    suffix_dedup,
    token_files,
)
from stampcard.llm.line_sketches_numpy import NUMPY_BACKEND
from stampcard.llm.line_sketches_sql import SQL_BACKEND
from stampcard.llm.lines import LineSimilarityConfig
from stampcard.llm.tokenizing import get_tokenizer_path
from stampcard.sources.warehouse import Warehouse

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 2048


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("documents")


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    end_id: int = 1,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Assign document chunks to positions in training sequences, keeping padding low."""
    tokenizer = tokenizer or get_tokenizer_path(WORD_TOKENIZER)
    chunks = packing.chunk_documents(
        _read_documents(spark, data_dir), tokenizer, end_id, sequence_length
    )
    return packing.assign_chunks_to_sequences(chunks.drop("ids"), sequence_length)


def bit_packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read them back and summarize each one."""
    tokens_dir = Warehouse.for_output(spark, output_dir).folder("tokens")
    tokenizer = tokenizer or get_tokenizer_path(BYTE_TOKENIZER)
    token_files.write_token_files(
        _read_documents(spark, data_dir), tokens_dir, tokenizer, end_id
    )
    return token_files.read_token_files(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, host: str = "source"
) -> DataFrame:
    """Compute quality metrics and flag whether enough text remains without per-host boilerplate."""
    return quality_rules.evaluate_quality(_read_documents(spark, data_dir), host).drop(
        "text"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Report how much of each document repeats earlier passages, and hash the remaining text."""
    return suffix_dedup.build_repeated_span_report(
        _read_documents(spark, data_dir), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates."""
    config = jaccard_join.SimilarityConfig(shingle_words, percent)
    return jaccard_join.cluster_near_duplicates(
        _read_documents(spark, data_dir), config
    )


def language_mixtures(
    spark: SparkSession, data_dir: str, folds: int = 4, held_out_fold: int = 2
) -> DataFrame:
    """Predict every document's languages using a model trained with one fold held out."""
    docs = _read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == held_out_fold
    model = language_id.fit_language_model(docs.filter(~is_held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def fuzzy_line_dedup(
    spark: SparkSession, data_dir: str, percent: int = 80, sql_only: bool = True
) -> DataFrame:
    """Return every document with near-duplicates of earlier lines in the corpus removed.

    By default no Python runs on the executors. Disable ``sql_only`` to use NumPy and save CPU time.
    """
    backend = SQL_BACKEND if sql_only else NUMPY_BACKEND
    return line_dedup.build_line_dedup_report(
        _read_documents(spark, data_dir), LineSimilarityConfig(percent), backend
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model, and check that it round-trips."""
    model = model or get_tokenizer_path(SENTENCEPIECE_MODEL)
    return sentence_pieces.encode_documents(
        _read_documents(spark, data_dir), model
    ).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "lossless", "ids")
