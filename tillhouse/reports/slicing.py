"""Filter the star schema by date range and dimension values, like dashboard slicers."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.models.gold import INFERRED_CUSTOMER
from tillhouse.models.lineage import Tables, override_tables
from tillhouse.reports.attributes import DIMENSIONS, find_dimension
from tillhouse.schemas import FCT_ORDER_ITEMS, FCT_ORDERS, TableSpec


@dataclass(frozen=True)
class Selection:
    """An inclusive date range and value filters on any dimension columns.

    An unset date bound or an empty collection of values applies no filter.
    """

    first_day: date | None = None
    last_day: date | None = None
    values: Mapping[str, Collection[Any]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for attribute, values in self.values.items():
            find_dimension(attribute)
            if isinstance(values, str):
                raise TypeError(
                    f"the values of {attribute} must be a list, not one text"
                )

    def values_on(self, dimension: TableSpec) -> dict[str, Collection[Any]]:
        """Return the non-empty value filters on a dimension, keyed by column."""
        return {
            name: v for name, v in self.values.items() if v and name in dimension.types
        }


def slice_star(star: Tables, selection: Selection) -> Tables:
    """Return the star with its fact tables filtered by a selection.

    Orders have no item key, so item filters apply only to order lines. Column values are unchanged:
    a line's ``order_fraction`` still refers to its whole transaction.
    """
    facts = (FCT_ORDERS, FCT_ORDER_ITEMS)
    return override_tables(
        star, {fact.name: _filter_fact(star, fact, selection) for fact in facts}
    )


def _filter_fact(star: Tables, fact: TableSpec, selection: Selection) -> DataFrame:
    fact_df = star[fact.name]
    if selection.first_day:
        fact_df = fact_df.filter(col("date_day") >= selection.first_day)
    if selection.last_day:
        fact_df = fact_df.filter(col("date_day") <= selection.last_day)
    for dimension in DIMENSIONS:
        (join_key,) = dimension.key
        filters = selection.values_on(dimension) if join_key in fact.types else {}
        if join_key in filters:
            fact_df = fact_df.filter(col(join_key).isin(*filters.pop(join_key)))
        if filters:
            fact_df = _filter_by_dimension(
                fact_df, star[dimension.name], join_key, filters
            )
    return fact_df.select(fact.columns)


def _filter_by_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    filters: Mapping[str, Collection[Any]],
) -> DataFrame:
    condition = reduce(
        and_, (col(column).isin(*values) for column, values in filters.items())
    )
    if all(
        c in INFERRED_CUSTOMER and INFERRED_CUSTOMER[c] in filters[c] for c in filters
    ):
        # All inferred customers match. Anti-join on the excluded keys to avoid computing them.
        return fact_df.join(
            dim_df.filter(~condition.eqNullSafe(True)).select(join_key),
            join_key,
            "left_anti",
        )
    return fact_df.join(
        dim_df.filter(condition).select(join_key), join_key, "left_semi"
    )
