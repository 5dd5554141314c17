"""Choosing the contacts a sync run refreshes.

A contact needs a refresh when it changed in the CRM after its last
successful sync, or was never synced.  Contacts whose lookup failed before
sit in the error ledger and are skipped.

Plan shape: the change feed (the largest table, with a hot placeholder
contact) and the history are each reduced to one row per contact **before**
they meet, so the join sees unique keys and no changes-x-syncs fan-out; both
aggregates partially combine map-side and are hash-partitioned on ``vanid``,
so the join reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resync.functions.dates import sync_date

KEY = "vanid"
DEFAULT_CAP = 10_000


def contact_modifications(feed: DataFrame) -> DataFrame:
    """Per non-null contact, its latest modification (NULL if all are NULL)."""
    return (feed.where(F.col(KEY).isNotNull())
                .groupBy(KEY)
                .agg(F.max("datemodified").alias("max_datemodified")))


def last_syncs(history: DataFrame) -> DataFrame:
    """Per contact with a readable sync stamp, the date of its latest sync."""
    return (history.select(KEY, sync_date("date_updated").alias("_sync"))
                   .where(F.col("_sync").isNotNull())
                   .groupBy(KEY)
                   .agg(F.max("_sync").alias("last_sync")))


def key_watermarks(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Per feed contact: latest modification and latest sync date.

    History keys absent from the feed give no row; deletes are not
    propagated.  Columns: ``vanid, max_datemodified, last_sync``.
    """
    return contact_modifications(feed).join(last_syncs(history), KEY, "left")


def needs_refresh(max_modified="max_datemodified", last_sync="last_sync"):
    """Stale when never synced, or changed strictly after midnight of the sync day.

    The stamp has no time, so an edit at 09:00 on the sync day counts as
    newer; truncating the change to a date would lose such edits.
    """
    m, s = F.col(max_modified), F.col(last_sync)
    # A synced contact without any change time is up to date, not unknown.
    return s.isNull() | F.coalesce(m > s.cast("timestamp_ntz"), F.lit(False))


def exclude_failed(keys: DataFrame, ledger: DataFrame, null_aware: bool = False) -> DataFrame:
    """Drop keys present in the error ledger.

    By default NULL ledger keys are ignored and the step is a plain
    ``left_anti`` join, which Spark may plan as sort-merge for a large
    ledger.  With ``null_aware=True`` it has SQL ``NOT IN`` meaning: a single
    NULL ledger key empties the result.  That check is an uncorrelated
    ``EXISTS`` subquery evaluated once, rather than the broadcast null-aware
    anti join ``NOT IN`` would plan.
    """
    failed = ledger.select(KEY).where(F.col(KEY).isNotNull())
    kept = keys.join(failed, KEY, "left_anti")
    if null_aware:
        kept = kept.where(~ledger.where(F.col(KEY).isNull()).exists())
    return kept


def cap_batch(keys: DataFrame, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """Keep the ``cap`` smallest keys; ``None`` lifts the cap.

    Ordering by key makes runs repeatable; high keys wait while a backlog
    exceeds the cap.  The top-N is a bounded ``TakeOrderedAndProject``.
    """
    if cap is None:
        return keys
    return keys.orderBy(KEY).limit(cap)


def stale_contacts(feed: DataFrame, history: DataFrame, ledger: DataFrame | None = None,
                   null_aware: bool = False) -> DataFrame:
    """Every contact needing a refresh (no cap), with its watermarks.

    Columns: ``vanid, max_datemodified, last_sync``.
    """
    stale = key_watermarks(feed, history).where(needs_refresh())
    if ledger is not None:
        stale = exclude_failed(stale, ledger, null_aware)
    return stale


def stale_keys(feed: DataFrame, history: DataFrame, ledger: DataFrame | None = None,
               cap: int | None = DEFAULT_CAP, null_aware: bool = False) -> DataFrame:
    """Keys a sync run refreshes: stale, not failed before, the ``cap`` smallest.

    Pass ``ledger=None`` for the variant that retries past failures.
    """
    return cap_batch(stale_contacts(feed, history, ledger, null_aware).select(KEY), cap)
