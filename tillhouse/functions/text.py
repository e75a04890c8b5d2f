"""Normalise codes, names, labels, descriptions and contact details."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    concat,
    element_at,
    get,
    initcap,
    left,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    split,
    substr,
    transform,
    trim,
    upper,
    when,
)

from tillhouse.schemas import GUEST_ID, UNKNOWN_ID, UNKNOWN_LABEL

# Patterns for the delimiter between category and item name, and for a valid email address.
CATEGORY_SEPARATOR = r"\s[-|]\s"
EMAIL_PATTERN = r"\A[^@\s]+@[^@\s]+\.[^@\s]+\z"


def is_missing(text: Column) -> Column:
    """Return true for a null or empty string."""
    return text.isNull() | (text == "")


def normalize_code(text: Column) -> Column:
    """Trim and upper-case a code."""
    return upper(trim(text))


def title_case(text: Column) -> Column:
    """Trim, collapse repeated spaces and capitalise each word. Only spaces delimit words."""

    def capitalize(word: Column) -> Column:
        return concat(upper(left(word, lit(1))), substr(word, lit(2)))

    cleaned = regexp_replace(trim(text), " {2,}", " ")
    fallback = array_join(transform(split(lower(cleaned), " "), capitalize), " ")
    # initcap uses title case, which can differ from upper case outside ASCII: U+00DF becomes Ss, not SS.
    return when(octet_length(text) == length(text), initcap(cleaned)).otherwise(
        fallback
    )


def normalize_name(text: Column) -> Column:
    """Title-case a name and reorder ``Last, First``. Text after a second comma is dropped."""
    parts = split(text, ",", 3)
    reordered = concat(get(parts, 1), lit(" "), get(parts, 0))
    return title_case(when(text.contains(","), reordered).otherwise(text))


def normalize_label(text: Column, default: str) -> Column:
    """Title-case a label, returning ``default`` if it is null or blank."""
    return when(trim(text) != "", title_case(text)).otherwise(default)


def normalize_email(text: Column) -> Column:
    """Trim and lower-case an email address, returning null if it is blank."""
    return when(trim(text) != "", lower(trim(text)))


def normalize_member_email(text: Column) -> Column:
    """Normalise a loyalty email. The vendor also uses the string ``null`` for missing values."""
    return nullif(normalize_email(text), lit("null"))


def is_email(address: Column) -> Column:
    """Return true if the address has no whitespace, exactly one @ and a dot in the domain."""
    return address.rlike(EMAIL_PATTERN)


def classify_contact(contact: Column) -> Column:
    """Classify a normalised contact as ``guest`` if null, otherwise ``email`` or ``invalid``."""
    return (
        when(contact.isNull(), "guest")
        .when(is_email(contact), "email")
        .otherwise("invalid")
    )


def customer_key(contact: Column, contact_type: Column) -> Column:
    """Return a sale's customer key: the email, or a placeholder if it is missing or invalid."""
    placeholder = when(contact.isNull(), GUEST_ID).otherwise(UNKNOWN_ID)
    return when(contact_type == "email", contact).otherwise(placeholder)


def split_category(description: Column) -> tuple[Column, Column]:
    """Split a description at its first separator into category and sub-category.

    Without a separator the category is ``Unknown`` and the whole text is the sub-category.
    """
    parts = split(trim(description), CATEGORY_SEPARATOR, 2)
    category = when(array_size(parts) == 2, trim(get(parts, 0))).otherwise(
        UNKNOWN_LABEL
    )
    return category, trim(element_at(parts, -1))
