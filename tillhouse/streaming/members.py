"""Streaming upsert of the latest record for each loyalty member."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.models import silver
from tillhouse.schemas import SILVER
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sink import fold_into_warehouse

LATEST_MEMBERS = "latest_members"


def upsert_latest_members(
    loyalty_df: DataFrame, warehouse_dir: str, compaction_interval: int = 16
) -> DataStreamWriter:
    """Upsert the latest record for each email address. Read the result with ``latest_members``.

    Records are ordered by event time, not arrival time. A micro-batch updates members throughout
    the table, so the table is rewritten only once every ``compaction_interval`` batches.
    """
    records_df = silver.loyalty_records(loyalty_df).dropna(subset=["cust_email"])
    with_count_df = records_df.withColumn("records_seen", lit(1))
    return fold_into_warehouse(
        with_count_df,
        warehouse_dir,
        LATEST_MEMBERS,
        SILVER,
        _aggregate_latest_records,
        compaction_interval,
    )


def latest_members(warehouse: Warehouse) -> DataFrame:
    """Return the latest record and the ``records_seen`` count for each email address."""
    return _aggregate_latest_records(warehouse[LATEST_MEMBERS])


def _aggregate_latest_records(records: DataFrame) -> DataFrame:
    latest = min_by(
        struct("full_name", "tier", "updated_at"), silver.record_precedence()
    )
    return (
        records.groupBy("cust_email")
        .agg(latest.alias("latest"), F.sum("records_seen").alias("records_seen"))
        .select("cust_email", "latest.*", "records_seen")
    )
