"""Audit the effect of each cleaning rule on actual feed values.

Each audit lists every distinct ``raw_value`` with its cleaned value and number of ``occurrences``.
Use it to investigate nulls reported by a check, or to compare results when a rule changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from tillhouse.functions import baskets, numbers, stores, text, times
from tillhouse.operators.frames import union_all
from tillhouse.schemas import NO_TIER
from tillhouse.sources.feeds import read_feed

_CATALOGS = ("catalog_feed", "catalog_revisions")


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the item codes in the current and historical catalogs."""
    values = _count_feed_values(spark, data_dir, "item_code", *_CATALOGS)
    return values.withColumn("item_code", text.normalize_code(values.raw_value))


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the price strings in the current and historical catalogs into amounts."""
    values = _count_feed_values(spark, data_dir, "unit_price", *_CATALOGS)
    return values.withColumn("unit_price", numbers.parse_money(values.raw_value))


def split_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split current and historical catalog descriptions into category and subcategory."""
    values = _count_feed_values(spark, data_dir, "description", *_CATALOGS)
    category, sub_category = text.split_category(values.raw_value)
    return values.withColumns(
        {"item_category": category, "item_category_sub": sub_category}
    )


def normalize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase loyalty emails and convert missing-value placeholders to null."""
    values = _count_feed_values(spark, data_dir, "cust_email", "loyalty_feed")
    return values.withColumn(
        "cust_email", text.normalize_member_email(values.raw_value)
    )


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert store city names to title case."""
    metadata_counts = _count_feed_values(spark, data_dir, "store_metadata", "till_feed")
    city = stores.parse_store(metadata_counts.raw_value)["city"].alias("raw_value")
    values = metadata_counts.groupBy(city).agg(
        F.sum("occurrences").alias("occurrences")
    )
    return values.withColumn("city", text.title_case(values.raw_value))


def normalize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize member names to "First Last" order in title case."""
    values = _count_feed_values(spark, data_dir, "full_name", "loyalty_feed")
    return values.withColumn("full_name", text.normalize_name(values.raw_value))


def normalize_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw loyalty tiers to labels."""
    values = _count_feed_values(spark, data_dir, "tier", "loyalty_feed")
    return values.withColumn("tier", text.normalize_label(values.raw_value, NO_TIER))


def cast_timestamp_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date and time strings in loyalty records into timestamps."""
    values = _count_feed_values(spark, data_dir, "updated_at", "loyalty_feed")
    return values.withColumn("updated_at", times.parse_iso_time(values.raw_value))


def parse_timestamp_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sale times in both till formats into timestamps."""
    values = _count_feed_values(spark, data_dir, "sale_timestamp", "till_feed")
    return values.withColumn("sale_timestamp", times.parse_sale_time(values.raw_value))


def classify_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and classify the customer contacts in the till feed."""
    values = _count_feed_values(spark, data_dir, "customer_contact", "till_feed")
    contact = text.normalize_email(values.raw_value)
    return values.withColumns(
        {"customer_contact": contact, "contact_type": text.classify_contact(contact)}
    )


def resolve_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each contact in the till feed to the customer key its sales are attributed to."""
    contacts = classify_contact(spark, data_dir)
    customer_id = text.customer_key(contacts.customer_contact, contacts.contact_type)
    return contacts.select("raw_value", "occurrences", customer_id.alias("customer_id"))


def extract_store_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the store id, city and region from the store metadata JSON."""
    values = _count_feed_values(spark, data_dir, "store_metadata", "till_feed")
    parsed = values.withColumn("store", stores.parse_store(values.raw_value))
    return parsed.select(*values.columns, *stores.clean_store(parsed.store))


def parse_item_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each basket token into a quantity and an item code."""
    till = read_feed(spark, data_dir, "till_feed")
    values = _count_values(till.select(explode(baskets.split_basket(till.items_sold))))
    quantity, code = baskets.parse_token(values.raw_value)
    return values.withColumns({"quantity": quantity, "item_code": code})


def _count_feed_values(
    spark: SparkSession, data_dir: str, column: str, *feeds: str
) -> DataFrame:
    return _count_values(
        union_all(read_feed(spark, data_dir, f).select(column) for f in feeds)
    )


def _count_values(values: DataFrame) -> DataFrame:
    return (
        values.toDF("raw_value")
        .groupBy("raw_value")
        .agg(count("*").alias("occurrences"))
    )
