"""Queries that run the corpus operators on a directory of ``<name>.parquet`` tables.

``documents`` has doc_id, text and lang; ``pages`` has page_id, url and html; ``benchmark`` has
item_id and text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    get,
    length,
    octet_length,
    sha2,
    size,
    split,
)

from tillhouse.llm import bpe
from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.jaccard_join import link_documents
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.style_tree import extract_main_text
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.warc_reader import read_pages
from tillhouse.llm.warc_writer import write_archives
from tillhouse.scratch import create_scratch_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read benchmark items, splitting question from answer at the first ``Answer:`` line prefix."""
    parts = split("text", r"(?im)^\h*answer\h*:", 2)
    return read_table(spark, data_dir, "benchmark").select(
        "item_id", get(parts, 0).alias("question"), get(parts, 1).alias("answer")
    )


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from language model training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its BPE IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that quote a benchmark item, with the matched item and the evidence."""
    return find_leaks(
        read_table(spark, data_dir, "documents"), read_test_items(spark, data_dir)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out split."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing 50-byte substrings seen in earlier documents."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return link_documents(docs, width=3, min_percent=90, count_links=False)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier corpus lines removed."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text with site boilerplate removed."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads and read them back."""
    archive_dir = f"{create_scratch_dir(spark, 'archives')}/pages"
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_pages(spark, archive_dir).drop("url", "payload")
