"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py WAREHOUSE OUTPUT

Each stage consumes the previous stage's output. Results are checkpointed to Parquet, so losing an
executor requires recomputing at most part of one stage.

Every stage follows the input rules of ``stampcard.llm.corpus``: rows with a null id are dropped,
rows are deduplicated by id, and empty input produces empty output. The four filters preserve all
columns, regardless of name. Null and empty texts are dropped in the first stage; later filters
would keep them, and packing would emit only the end token for them. Texts are never truncated, and
ties are broken by the lowest id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stampcard.llm.jaccard_join import drop_near_duplicates
from stampcard.llm.jobs import SEQUENCE_LENGTH, WORD_TOKENIZER
from stampcard.llm.language_id import fit_language_model, filter_known_languages
from stampcard.llm.line_dedup import remove_duplicate_lines
from stampcard.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_chunks_to_sequences,
)
from stampcard.llm.suffix_dedup import remove_repeated_spans
from stampcard.llm.tokenizing import get_tokenizer_path
from stampcard.llm.workspace import Workspace, stored
from stampcard.session import build_session
from stampcard.sources.warehouse import Warehouse

PAD_ID, END_ID = 0, 1


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the labelled languages and drop documents mostly in unknown languages."""
    return filter_known_languages(docs, fit_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with no words left."""
    return remove_duplicate_lines(docs)


def jaccard_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the first."""
    return drop_near_duplicates(docs)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans of at least 100 bytes and drop documents with no words left."""
    return remove_repeated_spans(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign each chunk a position in a sequence."""
    chunks_df = chunk_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), END_ID, SEQUENCE_LENGTH
    )
    return assign_chunks_to_sequences(chunks_df, SEQUENCE_LENGTH)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("jaccard_dedup", jaccard_dedup),
    ("suffix_dedup", suffix_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the warehouse directory ``sf_dir``."""
    docs = Warehouse(spark, sf_dir).read("documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into padded training sequences."
    )
    parser.add_argument("warehouse", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packed_df = run(build_session(), args.warehouse)
    assemble_sequences(packed_df, SEQUENCE_LENGTH, PAD_ID).write.parquet(args.output)


if __name__ == "__main__":
    main()
