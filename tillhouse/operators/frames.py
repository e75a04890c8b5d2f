"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a small number of literal rows.

    Passing the rows as an Arrow table embeds them in the query plan, so Spark knows their size and
    does not start a Python worker to read them.
    """
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string with every column nullable."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in df.dtypes)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each once per row regardless of downstream use.

    Predicate pushdown inlines a projected expression into the filter once per reference. Wrapping
    the expressions in a generator prevents this.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))
