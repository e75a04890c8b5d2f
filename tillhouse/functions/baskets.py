"""Parse basket strings such as ``2x BW-1731|-1x BK-1064`` into signed quantities and item codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    trim,
    upper,
    when,
)

# Matches a full token: a signed quantity, an x, whitespace and an item code.
TOKEN_PATTERN = r"\A(-?\d+)\s*[xX]\s+(\S+)\z"
# Matches a quantity anywhere in a basket, ignoring token boundaries.
QUANTITY_PATTERN = r"(-?\d+)\s*[xX]\s"

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def split_basket(basket: Column) -> Column:
    """Split a basket into untrimmed tokens, including empty ones."""
    return split(basket, r"\|")


def token_count(basket: Column) -> Column:
    """Count the ``split_basket`` tokens without building the array. Null for a null basket."""
    return octet_length(basket) - octet_length(replace(basket, lit("|"))) + 1


def parse_token(token: Column) -> tuple[Column, Column]:
    """Parse a token into its quantity and upper-cased item code. Both are null if it is malformed.

    If the quantity overflows 32 bits (e.g. a scanned barcode), it is null but the code is kept.
    """
    trimmed = trim(token)
    quantity = regexp_extract(trimmed, TOKEN_PATTERN, 1).try_cast("int")
    code = nullif(upper(regexp_extract(trimmed, TOKEN_PATTERN, 2)), lit(""))
    return quantity, code


def is_readable_basket(basket: Column) -> Column:
    """Return true if ``parse_token`` yields a quantity for every token; false for a null basket.

    Nine digits always fit in a 32-bit integer, so a single regex pass validates nearly every
    basket. Quantities are only extracted and range-checked for baskets with longer numbers.
    """
    quantities = regexp_extract_all(basket, lit(r"(?:\A|\|) *(-?\d+)"), 1).cast(
        "array<double>"
    )
    all_in_range = (array_min(quantities) >= _INT_MIN) & (
        array_max(quantities) <= _INT_MAX
    )
    return (
        when(basket.rlike(_build_basket_pattern(r"\d{1,9}+")), True)
        .when(basket.rlike(_build_basket_pattern(r"\d++")), all_in_range)
        .otherwise(False)
    )


def has_return(basket: Column) -> Column:
    """Return true if any token starts with a minus sign."""
    return basket.rlike(r"(?:\A|\|) *+-")


def loose_quantities(basket: Column) -> Column:
    """Extract every number followed by an x, without tokenising the basket."""
    return regexp_extract_all(basket, lit(QUANTITY_PATTERN), 1).try_cast("array<int>")


def _build_basket_pattern(digits_pattern: str) -> str:
    # Possessive quantifiers prevent a regex stack overflow on long baskets.
    token_pattern = rf" *+-?{digits_pattern}\s*+[xX]\s++[^\s|]++ *+"
    return rf"\A{token_pattern}(?:\|{token_pattern})*+\z"
