"""The end-to-end weekly pipeline, from vendor files to the dashboard export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.numbers import money_total
from tillhouse.plans.bronze import load_bronze
from tillhouse.plans.export import export_gold
from tillhouse.plans.refresh import RefreshResult, refresh_warehouse
from tillhouse.schemas import MONEY_TOTAL, REVENUE_COLUMNS, STAR_TABLES
from tillhouse.sources.warehouse import Warehouse


def run_weekly_refresh(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    export_dir: str,
    strict: bool = False,
) -> RefreshResult:
    """Repair and load the files, build and validate the warehouse, and export Gold if all passed.

    Each of the three steps stages its output before replacing existing data, so an interrupted
    run is safe to retry.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_bronze(input_dir, warehouse, strict)
    refresh_result = refresh_warehouse(warehouse, warehouse)
    if not refresh_result.has_errors:
        export_gold(warehouse, Warehouse(spark, export_dir))
    return refresh_result


def describe_weekly_refresh(
    spark: SparkSession, refresh_result: RefreshResult, export_dir: str
) -> DataFrame:
    """Return each table's refresh result and export flag, plus exported revenue for fact tables."""
    table_name = col("table_name")
    is_exported = lit(False)
    revenue = lit(None).cast(MONEY_TOTAL)
    if not refresh_result.has_errors:
        export = Warehouse(spark, export_dir)
        is_exported = table_name.isin(*STAR_TABLES)
        for fact_table, revenue_col in REVENUE_COLUMNS.items():
            total_revenue = export[fact_table].agg(money_total(revenue_col)).scalar()
            revenue = when(table_name == fact_table, total_revenue).otherwise(revenue)
    return refresh_result.frame(spark).withColumns(
        {"exported": is_exported, "exported_revenue": revenue}
    )
