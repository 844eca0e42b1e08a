"""Fixtures for an edge-case documents table and the texts operators should read from it."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    generate_edge_case_texts,
)
from tests.support import create_df


@pytest.fixture(scope="session")
def odd() -> dict[int, str]:
    return {doc_id: text or "" for doc_id, text in generate_edge_case_texts().items()}


@pytest.fixture(scope="session")
def odd_docs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    """Return the edge-case texts as a DataFrame.

    Includes nulls in every document column, duplicate rows and ids, and conflicting column names.
    """
    rows = [
        (
            doc_id,
            text,
            *(("en", "site", len(text or "")) if doc_id % 3 else (None, None, None)),
        )
        for doc_id, text in generate_edge_case_texts().items()
    ]
    id_conflicts = [
        (doc_id, text + " and more", *rest) for doc_id, text, *rest in rows[:9] if text
    ]
    rows += [*rows[::4], *id_conflicts, (None, "no id", "en", "site", 5), (None,) * 5]
    extra = {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES.split(), "a.b"]}
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    create_df(spark, rows, DOCUMENT_SCHEMA).withColumns(extra).repartition(
        3
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a warehouse with an empty documents table."""
    warehouse_dir = tmp_path_factory.mktemp("no_docs")
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(warehouse_dir / "documents.parquet")
    )
    return str(warehouse_dir)
