"""Dimension lookups that enrich a DataFrame with attributes by joining on the dimension key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tillhouse.models.gold import INFERRED_CUSTOMER
from tillhouse.models.lineage import Tables
from tillhouse.models.screening import to_transactions
from tillhouse.schemas import (
    ACCEPTED_TILL,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_ITEM,
    DIM_STORE,
    TableSpec,
)

DIMENSIONS = (DIM_DATE, DIM_STORE, DIM_ITEM, DIM_CUSTOMER)
LOCATION_COLUMNS = ("city", "region")


def find_dimension(attribute: str) -> TableSpec:
    """Return the dimension that contains the column ``attribute``."""
    for dimension in DIMENSIONS:
        if attribute in dimension.types:
            return dimension
    raise ValueError(f"no dimension has a column {attribute!r}")


def get_sale_locations(tables: Tables) -> DataFrame | None:
    """Return each transaction's city and region from its till row, or None if unavailable."""
    if "transactions" in tables:
        return tables["transactions"].select("tx_id", *LOCATION_COLUMNS)
    if ACCEPTED_TILL in tables:
        return to_transactions(tables[ACCEPTED_TILL]).select("tx_id", *LOCATION_COLUMNS)
    return None


def with_attributes(
    df: DataFrame, tables: Tables, attributes: Sequence[str]
) -> DataFrame:
    """Join attributes from a single dimension without dropping or duplicating rows.

    Raises ``ValueError`` if a store has conflicting attributes, since the join would be ambiguous.
    """
    if set(attributes) <= set(INFERRED_CUSTOMER):
        return _with_customer_class(df, tables[DIM_CUSTOMER.name], attributes)
    dimension = find_dimension(attributes[0])
    lookup_df = tables[dimension.name].select(*dimension.key, *attributes)
    if dimension is DIM_STORE:
        lookup_df = lookup_df.distinct()
        if (
            conflict := lookup_df.groupBy(*dimension.key)
            .count()
            .filter("count > 1")
            .first()
        ):
            raise ValueError(
                f"store {conflict.store_id} has more than one {' and '.join(attributes)}; ask the "
                "warehouse that has the till rows, which say where each sale was made"
            )
    return df.join(lookup_df, list(dimension.key))


def _with_customer_class(
    df: DataFrame, customers: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Join attributes of non-inferred customers, using the inferred defaults for unmatched rows.

    Inferred customers all share the same values, and finding them would require scanning the sales.
    """
    non_inferred_df = customers.filter(
        col("customer_type") != INFERRED_CUSTOMER["customer_type"]
    )
    defaults = struct(
        *(lit(INFERRED_CUSTOMER[name]).alias(name) for name in attributes)
    )
    lookup_df = non_inferred_df.select("customer_id", struct(*attributes).alias("_own"))
    return (
        df.join(lookup_df, "customer_id", "left")
        .withColumn("_own", coalesce("_own", defaults))
        .select(*df.columns, "_own.*")
    )
