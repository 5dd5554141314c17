"""Monitoring and cleaning the CRM change feed.

The feed is the largest table and one bulk-import placeholder contact holds
a large share of its rows.  Per-contact aggregates here combine partially on
the map side, and distinct counts are planned by Spark as a two-level
aggregation keyed by (contact, value), so the hot contact's rows spread over
many tasks instead of landing on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resync.sources.tables import CONTACT_FEED

FEED_COLUMNS = [f.name for f in CONTACT_FEED]


def feed_dedup(feed: DataFrame) -> DataFrame:
    """The feed with exact re-deliveries removed (all eight columns equal, NULL equal to NULL)."""
    return feed.select(*FEED_COLUMNS).distinct()


def late_feed_rows(feed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per load day: rows loaded, rows landing more than ``late_after_days`` after their change,
    and the largest lag in whole seconds."""
    lag = F.timestamp_diff("SECOND", F.col("datemodified"), F.col("loaded_at"))
    late = F.col("loaded_at") > F.col("datemodified") + F.make_dt_interval(F.lit(late_after_days))
    return (feed.groupBy(F.to_date("loaded_at").alias("load_date"))
                .agg(F.count(F.lit(1)).alias("loaded_rows"),
                     F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
                     F.max(lag).alias("max_lag_seconds")))


def modification_counts(feed: DataFrame) -> DataFrame:
    """Per contact: feed rows, distinct change times, first and last change."""
    return (feed.where(F.col("vanid").isNotNull())
                .groupBy("vanid")
                .agg(F.count(F.lit(1)).alias("feed_rows"),
                     F.countDistinct("datemodified").alias("changes"),
                     F.min("datemodified").alias("first_modified"),
                     F.max("datemodified").alias("last_modified")))


def top_modified_contacts(feed: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` contacts with the most distinct changes, ties to the smaller id, ranked from 1.

    The top-k is a bounded ``TakeOrderedAndProject``; the rank is numbered
    over those ``k`` rows only.
    """
    counts = (feed.where(F.col("vanid").isNotNull())
                  .groupBy("vanid").agg(F.countDistinct("datemodified").alias("changes")))
    top = counts.orderBy(F.col("changes").desc(), F.col("vanid").asc()).limit(k)
    w = Window.orderBy(F.col("changes").desc(), F.col("vanid").asc())
    return top.select(F.row_number().over(w).alias("rank"), "vanid", "changes")


def quarantine_feed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows failing a check, with the first reason that applies.

    Reasons: ``null_vanid``, ``null_datemodified``, ``loaded_before_modified``,
    ``modified_before_created``.  Passing rows are not returned.
    """
    reason = (F.when(F.col("vanid").isNull(), "null_vanid")
               .when(F.col("datemodified").isNull(), "null_datemodified")
               .when(F.col("loaded_at") < F.col("datemodified"), "loaded_before_modified")
               .when(F.col("datemodified") < F.col("datecreated"), "modified_before_created"))
    return feed.withColumn("reason", reason).where(F.col("reason").isNotNull())
