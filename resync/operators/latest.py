"""Keeping one row per key by an explicit ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep, per ``keys``, the first row under ``order`` (ties must be resolved by it).

    Written as ``row_number() = 1`` so Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task forwards at most
    one row per key, so a key holding a large share of the rows does not
    land whole on one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank_in_key", F.row_number().over(w))
              .where(F.col("_rank_in_key") == 1)
              .drop("_rank_in_key"))
