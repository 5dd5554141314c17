"""Cheap approximate summaries of very large tables.

Distinct counts use HyperLogLog++ sketches and quantiles the Greenwald-Khanna
summary, both built into Spark and merged map-side.  Heavy hitters use its
frequent-items sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resync.functions.text import normalise_label
from resync.operators.contacts import sync_lags

# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01


def approx_distinct_modified_by_month(feed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct contacts changed per calendar month."""
    return (feed.where(F.col("vanid").isNotNull() & F.col("datemodified").isNotNull())
                .groupBy(F.trunc("datemodified", "month").cast("date").alias("month"))
                .agg(F.approx_count_distinct("vanid", rsd).cast("double").alias("contacts_estimate")))


def approx_distinct_contacts_per_source(feed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct contacts per normalised change source (NULL is its own group)."""
    return (feed.groupBy(normalise_label("change_source").alias("source"))
                .agg(F.approx_count_distinct("vanid", rsd).cast("double").alias("contacts_estimate")))


def approx_sync_lag_quantiles(feed: DataFrame, history: DataFrame, qs=(0.5, 0.9, 0.99),
                              accuracy: int = 10_000) -> DataFrame:
    """Estimated quantiles of days between each contact's latest change and latest sync.

    ``accuracy`` bounds the rank error at 1/accuracy of the contact count.
    """
    est = sync_lags(feed, history).agg(
        F.percentile_approx("lag_days", list(qs), accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "lag_days")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("lag_days").cast("bigint"))


def approx_top_modified_contacts(feed: DataFrame, report_share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Contacts holding at least about ``report_share`` of the feed's rows, with their estimated row counts.

    One pass with Spark's frequent-items sketch, which merges map-side.  Its
    error is a few rows in ``tracked``, far below the share asked for.
    """
    most = int(1 / report_share) + 1  # no more contacts can have the share
    summary = feed.where(F.col("vanid").isNotNull()).agg(
        F.expr(f"approx_top_k(vanid, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (summary.select("total", F.explode("top").alias("found"))
                   .where(F.col("found.count") >= F.col("total") * report_share)
                   .select("found.item", F.col("found.count").cast("double").alias("rows_estimate"))
                   .withColumnRenamed("item", "vanid"))
