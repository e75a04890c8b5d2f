"""Helpers to build feeds and compare results. All people, addresses and stores are synthetic."""

import csv
import json
from collections import Counter
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tillhouse.operators.frames import create_literal_df
from tillhouse.plain_sql import build_plain_sql
from tillhouse.schemas import CATALOG, LOYALTY, TILL
from tillhouse.sources.feeds import FEED_SCHEMAS
from tillhouse.sources.warehouse import Warehouse

ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "date": pa.date32()}

WEEK_1 = date(2026, 3, 9)
WEEK_2 = date(2026, 3, 16)
WEEK_3 = date(2026, 3, 23)

SAMPLE_CATALOG = [
    ("TEA", "Brews - Tea", "$2.00"),
    ("BUN", "Bakes - Bun", "3.50"),
    ("POT", "Gear | Pot", "20"),
]


def store(store_id="N1", city="Ashby", region="QA1"):
    return json.dumps({"store_id": store_id, "city": city, "region": region})


def make_sale(
    tx_id,
    basket="1x TEA",
    at="2026-03-02 09:00:00",
    contact=None,
    where=store(),
    on=WEEK_1,
):
    return (tx_id, at, contact, basket, where, on)


def make_loyalty_record(email, name="Ann Lee", tier="Gold", at="2026-01-01", on=WEEK_1):
    return (email, name, tier, at, on)


def make_feed_df(spark, name, rows):
    return create_literal_df(spark, rows, FEED_SCHEMAS[name])


def feeds(spark, till=(), loyalty=(), catalog=tuple(SAMPLE_CATALOG)):
    rows_by_feed = {"till_feed": till, "loyalty_feed": loyalty, "catalog_feed": catalog}
    return {
        name: make_feed_df(spark, name, rows) for name, rows in rows_by_feed.items()
    }


def write_feed_folder(feed_dir: Path, **tables) -> Path:
    """Write all seven feed tables as Parquet. Omitted tables are written empty."""
    feed_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in FEED_SCHEMAS.items():
        columns = dict(column.split() for column in ddl.split(", "))
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), feed_dir / f"{name}.parquet")
    return feed_dir


def write_vendor_files(
    inbox: Path, till=(), loyalty=(), catalog=tuple(SAMPLE_CATALOG)
) -> Path:
    """Write one CSV file per feed, each in its feed's subfolder."""
    for feed, rows in {TILL: till, LOYALTY: loyalty, CATALOG: catalog}.items():
        write_csv(inbox / feed.name / "week.csv", feed, rows)
    return inbox


def write_csv(path: Path, feed, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [feed.columns, *(row[: len(feed.columns)] for row in rows)]
        )


def evaluate(spark, column_fn, values):
    """Apply a column function to each string and return the results in input order."""
    input_df = create_literal_df(spark, enumerate(values), "position int, text string")
    results = (
        input_df.repartition(1).select("position", column_fn(col("text"))).collect()
    )
    return [result for _, result in sorted(results, key=lambda row: row.position)]


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset, rounding doubles to ten significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def connect_duckdb(feed_dir):
    connection = duckdb.connect()
    for name in FEED_SCHEMAS:
        connection.sql(f"CREATE TABLE {name} AS FROM '{feed_dir}/{name}.parquet'")
    return connection


def run_reference_sql(feed_dir, name):
    """Run the named query's reference SQL in DuckDB and return the rows."""
    return connect_duckdb(feed_dir).sql(build_plain_sql(name)).fetchall()


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopped_at_publish(count=1, after=False):
    """Inject a failure before (or ``after``) the ``count``-th publish; assert the block raises."""
    original_publish, calls = Warehouse.publish, []

    def publish_with_failure(*args):
        calls.append(args)
        if len(calls) != count or after:
            original_publish(*args)
        if len(calls) == count:
            raise RuntimeError("simulated stop")

    with mock.patch.object(Warehouse, "publish", publish_with_failure):
        with pytest.raises(Exception, match="simulated stop"):
            yield
