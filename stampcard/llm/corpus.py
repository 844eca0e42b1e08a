"""The document table contract. Every operator reads its input according to these rules.

- A document table has the columns ``doc_id`` and ``text``. Extra columns may have any name,
  including names that an operator uses internally. Filters pass them through unchanged.
- Rows with a null ``doc_id`` cannot be referenced and are dropped.
- Rows are deduplicated by ``doc_id``. If duplicates differ, the one whose text sorts first is kept.
- A null text is treated as an empty string.
- An empty table produces an empty result with the usual schema.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with all columns. Texts are shuffled only if an id repeats."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    sort_key = F.struct(F.isnull("text"), "text", F.to_json("row"))
    return (
        rows.groupBy("doc_id")
        .agg(F.min_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select a non-null ``doc_id`` and ``text`` for each document."""
    return deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def _temp_column_name() -> str:
    """Generate a column name that does not collide with any input column."""
    return f"spare_{uuid.uuid4().hex}"


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``."""
    temp_name = _temp_column_name()
    rejected = rejected.select(F.col("doc_id").alias(temp_name))
    return deduplicate_by_id(docs).join(
        rejected, F.col("doc_id") == F.col(temp_name), "anti"
    )


def apply_edits(
    docs: DataFrame, edits: DataFrame, edit_fn: Callable[[Column], Column]
) -> DataFrame:
    """Replace the text of each document that has a row in ``edits`` with ``edit_fn(row)``.

    An edited document is dropped if no words remain. Its ``n_chars``, if present, is recomputed.
    """
    temp_name = _temp_column_name()
    edit = F.col(temp_name)
    edits = edits.select(F.struct("*").alias(temp_name))
    rows = deduplicate_by_id(docs).join(
        edits, F.col("doc_id") == edit["doc_id"], "left"
    )
    is_unedited = edit.isNull()
    rows = rows.withColumn(
        "text", F.when(is_unedited, F.col("text")).otherwise(edit_fn(edit))
    )
    if "n_chars" in docs.columns:
        new_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn(
            "n_chars", F.when(is_unedited, F.col("n_chars")).otherwise(new_length)
        )
    return rows.filter(is_unedited | F.col("text").rlike(WORD_PATTERN)).drop(temp_name)
