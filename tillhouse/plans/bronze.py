"""Ingestion of vendor files into the all-string Bronze tables."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from tillhouse.functions.numbers import total
from tillhouse.models.lineage import Tables
from tillhouse.operators.changes import fingerprint_of
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.plans.layers import register_views
from tillhouse.schemas import BRONZE, FEEDS, LEDGER, Feed
from tillhouse.session import map_concurrently
from tillhouse.sources.vendor_files import LOADED, read_vendor_files
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FILE_REPORT = "file_report"


def load_bronze(input_dir: str, warehouse: Warehouse, strict: bool = False) -> Tables:
    """Overwrite the three Bronze tables from the files under ``catalog``, ``loyalty`` and ``till``.

    The tables are registered as temp views and returned by name. Each file's status is written to
    ``file_report``. A rejected file is skipped or, if ``strict``, fails the load and leaves the
    tables unchanged.
    """
    spark, draft = warehouse.spark, warehouse.draft()

    def load_feed(feed: Feed) -> DataFrame:
        files = read_vendor_files(spark, f"{input_dir}/{feed.name}", feed, strict)
        records = files.records().select(*feed.columns)
        observation = Observation()
        draft.replace(
            feed.bronze_table,
            records.observe(observation, fingerprint_of(records)),
            BRONZE,
        )
        draft.set_origin(feed.bronze_table, observation.get["fingerprint"])
        return files.report()

    report = draft.replace(
        FILE_REPORT, union_all(map_concurrently(spark, load_feed, FEEDS)), LEDGER
    )
    draft.publish()
    if rejected_count := report.filter(col("status") != LOADED).count():
        log.warning(
            "%d vendor files were refused; the table %s names them",
            rejected_count,
            FILE_REPORT,
        )
    bronze_tables = {feed.bronze_table: warehouse[feed.bronze_table] for feed in FEEDS}
    register_views(bronze_tables)
    return bronze_tables


def profile_text_columns(tables: Tables) -> DataFrame:
    """Return row, null, distinct and character counts for each column of all-string tables."""
    unpivoted_df = union_all(
        df.unpivot([], None, "column_name", "value").withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    value_counts = unpivoted_df.groupBy("table_name", "column_name", "value").count()
    # List all columns explicitly so that those of empty tables also appear in the result.
    columns = [(name, column) for name, df in tables.items() for column in df.columns]
    columns_df = create_literal_df(
        unpivoted_df.sparkSession, columns, "table_name string, column_name string"
    )
    value, count = col("value"), col("count")
    return (
        union_all([value_counts, columns_df])
        .groupBy("table_name", "column_name")
        .agg(
            total(count).alias("row_count"),
            total(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            total(length(value) * count).alias("total_chars"),
        )
    )
