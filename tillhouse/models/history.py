"""Price and loyalty tier history (SCD Type 2). The star schema holds only current values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.text import is_missing
from tillhouse.models import silver
from tillhouse.operators.timeline import build_validity_periods
from tillhouse.operators.versions import first_per_key


def build_price_history(revisions: DataFrame) -> DataFrame:
    """Build validity periods for item prices, using the lowest price if a day has several."""
    catalog = silver.stg_catalog(revisions, keep=["delivered_on"])
    valid_prices = catalog.filter(
        ~is_missing(col("item_code")) & col("unit_price").isNotNull()
    )
    daily_prices = valid_prices.groupBy("item_code", "delivered_on").agg(
        F.min("unit_price").alias("unit_price")
    )
    return build_validity_periods(
        daily_prices, ["item_code"], "delivered_on", "unit_price"
    )


def get_tier_observations(loyalty: DataFrame) -> DataFrame:
    """Return one tier per email and update timestamp, dropping records where either is null."""
    keys = ["cust_email", "updated_at"]
    valid_records = silver.loyalty_records(loyalty).dropna(subset=keys)
    return first_per_key(valid_records, keys, [silver.record_precedence()]).select(
        *keys, "tier"
    )


def build_tier_history(loyalty: DataFrame) -> DataFrame:
    """Build validity periods for each member's loyalty tier."""
    return build_validity_periods(
        get_tier_observations(loyalty), ["cust_email"], "updated_at", "tier"
    )
