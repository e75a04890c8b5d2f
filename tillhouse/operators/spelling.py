"""Fuzzy matching of words against a vocabulary by edit distance, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    flatten,
    left,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    transform,
    when,
)

# A word has about length ** max_edits / 2 deletion variants, too many for long free text.
_LONG_WORD_LENGTH = 48


def find_nearest_spelling(
    words: DataFrame, vocabulary: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each ``word`` with its ``nearest`` vocabulary entry and Levenshtein ``distance``.

    Both inputs have one string column. Ties go to the lexicographically smallest entry, and words
    with no match within ``max_edits`` are dropped. Two strings within that distance can be made
    equal by deleting at most ``max_edits`` characters from each (symmetric delete), so only strings
    that share a deletion variant, or a q-gram for long strings, are compared.
    """
    word_index = _index(words.toDF("word").distinct(), "word", max_edits)
    vocabulary_index = _index(
        vocabulary.toDF("nearest").distinct(), "nearest", max_edits
    )
    candidates = word_index.join(vocabulary_index, "clue").withColumn(
        "distance", levenshtein("word", "nearest", max_edits)
    )
    best_match = F.min(struct("distance", "nearest")).alias("best")
    matches = candidates.filter(col("distance") >= 0).groupBy("word").agg(best_match)
    return matches.select("word", "best.nearest", "best.distance")


def _index(df: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """Explode each string into one row per blocking key (``clue``).

    Strings near the length threshold get both deletion variants and q-grams.
    """
    text = col(text_col)
    length = F.length(text_col)
    empty_array = array().cast("array<string>")
    blocking_keys = concat(
        when(
            length <= _LONG_WORD_LENGTH + max_edits, _deletion_variants(text, max_edits)
        ).otherwise(empty_array),
        when(length > _LONG_WORD_LENGTH, _qgrams(text, max_edits)).otherwise(
            empty_array
        ),
    )
    return df.withColumn("clue", explode(array_distinct(blocking_keys)))


def _deletion_variants(text: Column, max_deletions: int) -> Column:
    def generate_single_deletions(word: Column) -> Column:
        # The last position is past the end of the word, so the unchanged word is included.
        positions = sequence(lit(0), F.length(word))
        return transform(
            positions, lambda pos: concat(left(word, pos), substr(word, pos + 2))
        )

    variants = array(text)
    for _ in range(max_deletions):
        variants = array_distinct(
            flatten(transform(variants, generate_single_deletions))
        )
    return variants


def _qgrams(text: Column, max_edits: int) -> Column:
    """Return all q-grams of ``text``.

    The width allows ``max_edits + 1`` disjoint q-grams, so at least one is unchanged by the edits.
    """
    width = _LONG_WORD_LENGTH // (max_edits + 1)
    starts = sequence(lit(1), F.length(text) - width + 1)
    return transform(starts, lambda start: substr(text, start, lit(width)))
