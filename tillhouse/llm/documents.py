"""The document key and join helpers shared by the corpus operators.

A document table has an integer ``doc_id`` and a ``text`` column. Ids may be null or duplicated, so
a document is keyed by its id together with a hash of its text. Rows with the same key are treated
as the same document and get the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.llm.tasks import broadcast_if_small, stored

DOCUMENT_KEY = ("doc_id", "text_hash")

_ROWS_PER_STEP = 100_000


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id``, ``text_hash`` and ``text`` of every row."""
    return docs.select(*_document_key_columns(), "text")


def expand_by_row_count(results: DataFrame) -> DataFrame:
    """Repeat each document's result by the count in its ``rows`` column."""
    row_count, offset = col("rows"), col("_done")
    chunk_offsets = sequence(lit(0), row_count - 1, lit(_ROWS_PER_STEP))
    row_indices = sequence(offset, least(offset + _ROWS_PER_STEP, row_count) - 1)
    expanded = results.withColumn("_done", explode(chunk_offsets)).withColumn(
        "_done", explode(row_indices)
    )
    return expanded.drop("rows", "_done")


def join_document_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``results`` on the document key, nesting each input row in a ``row`` struct.

    ``results`` must have one row per key. The struct avoids collisions with the caller's columns.
    """
    keyed_docs = docs.select(
        struct(*_document_key_columns()).alias("identity"), struct("*").alias("row")
    )
    keyed_results = results.withColumn("identity", struct(*DOCUMENT_KEY)).drop(
        *DOCUMENT_KEY
    )
    return keyed_docs.join(keyed_results, "identity", how)


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document key is not in ``excluded_keys``."""
    return join_document_results(
        docs, _select_distinct_keys(excluded_keys), "left_anti"
    ).select("row.*")


def select_one_row_per_document(docs: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Deterministically select one row of ``docs`` for each document key in ``included_keys``."""
    matched = join_document_results(
        docs, _select_distinct_keys(included_keys), "left_semi"
    )
    min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    return matched.groupBy("identity").agg(min_hash_row).select("row.*")


def _select_distinct_keys(docs: DataFrame) -> DataFrame:
    return broadcast_if_small(stored(docs.select(*DOCUMENT_KEY).distinct()))


def _document_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]
