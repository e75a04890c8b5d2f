"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage consumes the previous stage's output and processes every text without truncation. All
stages except the last return exactly their input columns, regardless of column names. Any column
may contain nulls, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from tillhouse.llm import bpe
from tillhouse.llm.decontamination import drop_leaks
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.queries import read_table, read_test_items
from tillhouse.llm.tasks import stored

# An even mix of two languages scores about 0.5, so it passes this threshold.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, and set ``lang`` to the prediction.

    Null text counts as having no letters. The model is trained on rows with a ``lang`` label; if
    there are none, the input is returned unchanged. Duplicate rows are all kept or all dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    predictions_df = identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    accepted_df = predictions_df.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return _unpack_rows(accepted_df, lang=col("lang_pred"))


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become blank as a result.

    Null IDs sort first. Texts that were already null or blank are kept, and duplicate rows get the
    same output text.
    """
    cleaned_df = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    filtered_df = cleaned_df.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    return _unpack_rows(
        filtered_df, text=col("text"), n_chars=length("text").cast("long")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each connected component of near-duplicates.

    Documents match when their five-word shingles have a Jaccard similarity of at least 0.8.
    Duplicate rows are reduced to one. Rows with a null ID or no words never match and are all kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the benchmark in ``sf_dir``.

    Each row is checked independently, even if its ID is null or duplicated. Null texts are kept.
    """
    return drop_leaks(docs, read_test_items(spark, sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize texts, adding ``n_tokens``, ``packed_ids`` and a ``decodes_exactly`` flag.

    Null text produces no tokens. All rows are kept, but input columns whose names collide with
    result columns are not preserved.
    """
    is_lossless = col("decoded") == coalesce("text", lit(""))
    return (
        bpe.round_trip(docs).withColumn("decodes_exactly", is_lossless).drop("decoded")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_repeated_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _unpack_rows(df: DataFrame, **updates: Column) -> DataFrame:
    """Apply ``updates`` to the ``row`` struct and expand its fields into top-level columns.

    Stages nest their input in ``row`` to avoid name collisions with their result columns.
    """
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
