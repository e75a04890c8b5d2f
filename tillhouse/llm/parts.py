"""Salting helpers that split an oversized group across tasks without losing any row pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64


def hash_bucket(num_buckets_col: str, key_col: str) -> Column:
    """Hash ``key_col`` to a bucket index below the row's value of ``num_buckets_col``."""
    return pmod(xxhash64(key_col, lit(num_buckets_col)), col(num_buckets_col))


def replicate_for_salted_join(
    build_df: DataFrame, probe_df: DataFrame, key_col: str
) -> DataFrame:
    """Replicate rows so that each build/probe pair in a group shares one ``(part, visit)`` salt.

    Every row must carry its group's salt bucket counts: ``parts`` for the build side and ``visits``
    for the probe side. In the result, ``is_visitor`` marks the probe rows.
    """

    def explode_salts(num_buckets_col: str) -> Column:
        return explode(sequence(lit(0), col(num_buckets_col) - 1))

    salted_build = build_df.withColumns(
        {"part": hash_bucket("parts", key_col), "is_visitor": lit(False)}
    )
    salted_probe = probe_df.withColumns(
        {"visit": hash_bucket("visits", key_col), "is_visitor": lit(True)}
    )
    return salted_build.withColumn("visit", explode_salts("visits")).unionByName(
        salted_probe.withColumn("part", explode_salts("parts"))
    )
