"""Money and ratio expressions. Money uses decimals, so sums are exact and order-independent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace, try_divide, when

from tillhouse.schemas import MONEY, MONEY_TOTAL

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"


def parse_money(text: Column) -> Column:
    """Parse a price, ignoring ``$`` and whitespace. Return null on invalid input or overflow."""
    cleaned = regexp_replace(text, r"[$\s]", "")
    return when(cleaned.rlike(_DECIMAL_PATTERN), cleaned.try_cast(MONEY))


def total(amount: Column | str, sql_type: str = "bigint") -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0)).try_cast(sql_type)


def money_total(amount: Column | str) -> Column:
    """Sum a money column as the wide decimal type used in reports, defaulting to 0."""
    return total(amount, MONEY_TOTAL)


def money_per(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` rounded half away from zero to cents, or null if ``count`` is 0."""
    return try_divide(amount, count).cast(MONEY_TOTAL)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null on division by zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ``ratio`` as a percentage."""
    return ratio(numerator * 100, denominator)
