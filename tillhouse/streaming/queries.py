"""Queries that replay feed tables through the streaming jobs into a scratch warehouse.

Each job is stopped and resumed from its checkpoint between micro-batches. Each query returns the
stored table after the final batch.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse import scratch
from tillhouse.models.lineage import plan_star, plan_warehouse
from tillhouse.plans.star import get_orders_with_delivery_date
from tillhouse.schemas import TILL
from tillhouse.sources.feeds import read_feed
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import files, members
