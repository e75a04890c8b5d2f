"""Document fingerprints as scaled hash sketches, using only built-in Spark functions.

A sketch keeps the word shingle hashes that fall in a fixed lowest fraction of the hash range.
Sampling is therefore consistent across documents, and sketch size grows with text length. Sketches
can be merged by union and, unlike fixed-size sketches, can estimate the containment of a short text
in a very long one. See Broder, "On the resemblance and containment of documents" (1997).

A sketch is a sorted ``array<bigint>``. Only sketches of the same width and scale are comparable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_size,
    array_union,
    coalesce,
    col,
    conv,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import let

SHINGLE_WORDS = 5
SCALE = 4

_HASH_BITS = 63


def sketch(text: Column, width: int = SHINGLE_WORDS, scale: int = SCALE) -> Column:
    """Build a sketch of the full text, sampling one in ``scale`` shingles of ``width`` words.

    Text is lowercased and split on ASCII whitespace. A text with fewer than ``width`` words is a
    single shingle. If no hash is below the threshold, the minimum hash is kept so that short texts
    remain distinguishable. The sketch is empty only if the text is null or has no words.
    """

    def hash_shingles(word_hashes: Column) -> Column:
        starts = sequence(lit(0), greatest(F.size(word_hashes) - width, lit(0)))
        hashes = transform(
            starts,
            lambda start: shiftrightunsigned(
                xxhash64(*(get(word_hashes, start + i) for i in range(width))),
                64 - _HASH_BITS,
            ),
        )
        return when(F.size(word_hashes) > 0, hashes).otherwise(array())

    words = array_remove(split(lower(coalesce(text, lit(""))), r"\s+"), "")
    hashes = let(transform(words, lambda word: xxhash64(word)), hash_shingles)
    return _filter_below_threshold(hashes, scale)


def merge(*sketches: Column, scale: int = SCALE) -> Column:
    """Merge sketches by union. A larger ``scale`` downsamples the result."""
    return _filter_below_threshold(flatten(array_compact(array(*sketches))), scale)


def resemblance(one: Column, other: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
    return _size_ratio(array_intersect(one, other), array_union(one, other))


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of ``part`` shingles found in ``whole``; 1 if ``part`` is empty."""
    return _size_ratio(array_intersect(part, whole), part)


def sketch_to_hex(hashes: Column) -> Column:
    """Serialize a sketch as 16 hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def sketch_from_hex(fingerprint: Column) -> Column:
    """Deserialize a sketch written by ``sketch_to_hex``."""
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))


def with_fingerprints(
    docs: DataFrame, text: str = "text", width: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """Add or replace the ``sketch`` and ``fingerprint`` columns.

    Identical texts of any length get identical values. Duplicate rows are preserved, and empty
    input returns an empty DataFrame.
    """
    sketched_df = docs.withColumn("sketch", sketch(col(text), width, scale))
    return sketched_df.withColumn("fingerprint", sketch_to_hex(col("sketch")))


def _filter_below_threshold(hashes: Column, scale: int) -> Column:
    def apply_threshold(values: Column) -> Column:
        threshold = greatest(lit((1 << _HASH_BITS) // scale - 1), array_min(values))
        return let(
            threshold, lambda limit: F.filter(values, lambda value: value <= limit)
        )

    return sort_array(array_distinct(let(hashes, apply_threshold)))


def _size_ratio(subset: Column, superset: Column) -> Column:
    total = array_size(superset)
    return let(
        total, lambda size: when(size == 0, 1.0).otherwise(array_size(subset) / size)
    )
