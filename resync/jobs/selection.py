"""Jobs that decide which contacts need a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from resync.operators import selection as sel
from resync.sources.tables import read_table


def stale_keys(spark: SparkSession, tables_dir: str, cap: int | None = sel.DEFAULT_CAP) -> DataFrame:
    """Up to ``cap`` smallest contacts changed since their last sync or never synced,
    skipping contacts in the error ledger."""
    return sel.stale_keys(read_table(spark, tables_dir, "contact_feed"),
                          read_table(spark, tables_dir, "profile_history"),
                          read_table(spark, tables_dir, "sync_errors"), cap)


def stale_keys_no_ledger(spark: SparkSession, tables_dir: str, cap: int | None = sel.DEFAULT_CAP) -> DataFrame:
    """The selection without the ledger check, so past failures are retried."""
    return sel.stale_keys(read_table(spark, tables_dir, "contact_feed"),
                          read_table(spark, tables_dir, "profile_history"), None, cap)


def key_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed contact: latest modification time and latest successful sync date."""
    return sel.key_watermarks(read_table(spark, tables_dir, "contact_feed"),
                              read_table(spark, tables_dir, "profile_history"))


def exclude_failed(spark: SparkSession, tables_dir: str, null_aware: bool = False) -> DataFrame:
    """Feed contacts not in the error ledger; ``null_aware`` gives SQL NOT IN meaning."""
    keys = read_table(spark, tables_dir, "contact_feed").select("vanid").where("vanid IS NOT NULL").distinct()
    return sel.exclude_failed(keys, read_table(spark, tables_dir, "sync_errors"), null_aware)
