"""Streaming ingestion of till CSV files from an inbox directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.models import silver
from tillhouse.schemas import QUARANTINE, SILVER, TILL
from tillhouse.session import run_concurrently
from tillhouse.sources.line_files import scan_lines
from tillhouse.sources.vendor_files import LOADED, inspect_files
from tillhouse.sources.warehouse import Draft
from tillhouse.streaming.sink import into_warehouse

TILL_HEADERS = "till_headers"
REFUSED_FILES = "refused_files"


def watch_till_files(
    spark: SparkSession, inbox_dir: str, warehouse_dir: str
) -> DataStreamWriter:
    """Append each new file's cleaned order headers to ``till_headers`` exactly once.

    Files must be moved into the inbox atomically, with names that don't start with an underscore
    or a dot. A file that cannot be repaired is recorded in ``refused_files`` and skipped without
    failing the stream.
    """

    def process_batch(draft: Draft, lines_df: DataFrame, _batch_id: int) -> None:
        files = inspect_files(lines_df, inbox_dir, TILL)
        rejected_df = files.report().filter(col("status") != LOADED)
        run_concurrently(
            spark,
            lambda: draft.append(
                TILL_HEADERS, extract_file_headers(files.records()), SILVER
            ),
            lambda: draft.append(REFUSED_FILES, rejected_df, QUARANTINE),
        )

    stream_df = scan_lines(spark.readStream, inbox_dir)
    return into_warehouse(stream_df, warehouse_dir, TILL_HEADERS, process_batch)


def extract_file_headers(records_df: DataFrame) -> DataFrame:
    """Return cleaned order headers from till records, with ``file_name`` as the first column."""
    headers_df = silver.stg_pos_orders(records_df, keep=["file_name"])
    return headers_df.select("file_name", *headers_df.columns[:-1])
