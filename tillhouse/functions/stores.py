"""Parse and normalise the JSON store metadata in each till row."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get_json_object,
    json_array_length,
    lit,
    regexp_replace,
    struct,
    substring_index,
    trim,
    when,
)

from tillhouse.functions.text import normalize_code, title_case

_FIELDS = ("store_id", "city", "region")

# Standard till layout: the three keys in order, with no escape sequences.
_UNESCAPED_VALUE_PATTERN = r' ?"[^"\\\x00-\x1f]*+"'
_STANDARD_LAYOUT_PATTERN = (
    r"\A\{"
    + ", ?".join(f'"{field}":{_UNESCAPED_VALUE_PATTERN}' for field in _FIELDS)
    + r"\}\z"
)

# Strict RFC 8259 JSON tokens. Spark's parser is more lenient, e.g. it accepts single quotes.
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_JSON_TOKENS_PATTERN = rf"\A\s*+\{{(?:[ \t\r\n{{}}\[\]:,]|{_JSON_STRING_PATTERN}|{_JSON_NUMBER_PATTERN}|true|false|null)*+\z"


def parse_store(metadata: Column) -> Column:
    """Parse JSON into a struct of raw ``store_id``, ``city`` and ``region``; null if malformed.

    Numbers keep their original formatting. For duplicate keys, the first non-null value is used.
    Initialising a JSON parser is the most expensive step in reading a till row, so the standard
    layout uses a substring fast path and all other input falls back to the parser.
    """
    fast_path_fields = [
        substring_index(substring_index(metadata, '"', 4 * position), '"', -1).alias(
            field
        )
        for position, field in enumerate(_FIELDS, start=1)
    ]
    is_standard = metadata.rlike(_STANDARD_LAYOUT_PATTERN)
    return when(is_standard, struct(*fast_path_fields)).otherwise(
        _parse_any_layout(metadata)
    )


def is_complete_store(store: Column) -> Column:
    """Return true if all three fields of a parsed store are non-null. Blank values are allowed."""
    return (
        store["store_id"].isNotNull()
        & store["city"].isNotNull()
        & store["region"].isNotNull()
    )


def clean_store(store: Column) -> list[Column]:
    """Return the normalised ``store_id``, ``city`` and ``region`` columns of a parsed store."""
    return [
        trim(store["store_id"]).alias("store_id"),
        title_case(store["city"]).alias("city"),
        normalize_code(store["region"]).alias("region"),
    ]


def _parse_any_layout(metadata: Column) -> Column:
    """Extract each field separately, which preserves whole-stage codegen, unlike ``from_json``."""

    def extract_field(field: str) -> Column:
        quoted_json = regexp_replace(
            metadata, rf'("{field}"\s*:\s*)({_JSON_NUMBER_PATTERN})', '$1"$2"'
        )
        return get_json_object(quoted_json, f"$.{field}").alias(field)

    return when(_is_single_json_object(metadata), struct(*map(extract_field, _FIELDS)))


def _is_single_json_object(text: Column) -> Column:
    """Return true if the text is exactly one JSON object.

    The parser stops after the first value, so wrap the text in an array and count the elements.
    A second count with an extra element detects input that closes the array itself, since its
    count does not change.
    """

    def count_elements(suffix: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix)))

    return (
        text.rlike(_JSON_TOKENS_PATTERN)
        & (count_elements("]") == 1)
        & (count_elements(",0]") == 2)
    )
