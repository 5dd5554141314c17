"""Intermediate results as written tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from resync.plans.workspace import new_workspace


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps reuse it, and survive lost executors."""
    path = new_workspace(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
