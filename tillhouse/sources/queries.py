"""Queries over vendor CSV files, stored in the data directory as tables of archived lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.operators.frames import union_all
from tillhouse.schemas import FEEDS, LOYALTY, TILL, Feed
from tillhouse.session import map_concurrently
from tillhouse.sources.feeds import read_feed
