"""Readers for feeds already loaded into Parquet, with one ``<name>.parquet`` table per feed."""

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators.frames import union_all
from tillhouse.schemas import CATALOG, LOYALTY, TILL, Feed


def _build_string_ddl(feed: Feed) -> str:
    return ", ".join(f"{column} string" for column in feed.columns)


_ARCHIVED_LINES_DDL = "file_name string, line_no bigint, line_text string"

FEED_SCHEMAS = {
    "catalog_feed": _build_string_ddl(CATALOG),
    "catalog_revisions": f"{_build_string_ddl(CATALOG)}, delivered_on date",
    "loyalty_feed": f"{_build_string_ddl(LOYALTY)}, delivered_on date",
    "till_feed": f"{_build_string_ddl(TILL)}, delivered_on date",
    "catalog_csv": _ARCHIVED_LINES_DDL,
    "loyalty_csv": _ARCHIVED_LINES_DDL,
    "till_csv": _ARCHIVED_LINES_DDL,
}


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed table with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


class FeedFolder(Mapping[str, DataFrame]):
    """Mapping of feed names to the tables in a data directory, read lazily on access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_feed(self._spark, self._data_dir, name)

    def __contains__(self, name: object) -> bool:
        return name in FEED_SCHEMAS

    def __iter__(self) -> Iterator[str]:
        return iter(FEED_SCHEMAS)

    def __len__(self) -> int:
        return len(FEED_SCHEMAS)


def get_latest_delivery_date(*feed_dfs: DataFrame) -> date | None:
    """Return the latest ``delivered_on`` across the feeds, or None if all are empty."""
    dates_df = union_all(df.select("delivered_on") for df in feed_dfs)
    return dates_df.agg(F.max("delivered_on")).first()[0]


def split_by_delivery_date(
    df: DataFrame, cutoff_date: date | None
) -> tuple[DataFrame, DataFrame]:
    """Split a feed into rows delivered before ``cutoff_date`` and rows delivered on or after it."""
    is_before_cutoff = col("delivered_on") < lit(cutoff_date).cast("date")
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
