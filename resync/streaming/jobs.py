"""Continuous versions of the sync jobs.

Each ``start_*`` function starts a streaming query from landing locations
into a :class:`StreamPaths` root and returns it.  Its ``trigger`` takes
``DataStreamWriter.trigger`` keywords: ``None`` consumes what has landed and
stops (``availableNow``), ``{"processingTime": "5 minutes"}`` keeps the query
running.  Each ``stream_*`` job starts its query that way, waits for it and
returns what the sink holds.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resync.functions.paths import path_native_vanid
from resync.jobs import DEFAULT_RUN_DATE
from resync.operators.latest import first_by
from resync.operators.profiles import profile_columns
from resync.operators.responses import failure_text, with_document
from resync.operators.selection import exclude_failed, last_syncs, needs_refresh
from resync.plans import snapshot
from resync.plans.sync import SyncTargets, drain_backlog, seed_targets
from resync.plans.workspace import new_workspace
from resync.sources.documents import is_usable
from resync.sources.sinks import append_once, read_batches as read_table_batches
from resync.sources.tables import (
    API_RESPONSES,
    CONTACT_FEED,
    read_table,
    table_path,
)
from resync.streaming.core import append_to_files, batch_writer, read_batches, read_stream, run_available, start

FEED_COLUMNS = [f.name for f in CONTACT_FEED]


class StreamPaths:
    """Checkpoint and output folders of one streaming job, under one root."""

    def __init__(self, root: str):
        self.root = root
        self.checkpoint = os.path.join(root, "checkpoint")
        self.sink = os.path.join(root, "sink")


def _paths(spark: SparkSession, name: str, root: str | None) -> StreamPaths:
    return StreamPaths(root or new_workspace(spark, name))


# -- stateless: flatten and route -----------------------------------------

def flattened_stream(responses: DataFrame, run_date: dt.date) -> DataFrame:
    """Every usable fetch (not only the latest) flattened, keyed by path and fetch time."""
    docs = with_document(responses).where(is_usable("status", "doc"))
    return docs.select("path", "fetched_at", *profile_columns("doc", run_date))


def errors_stream(responses: DataFrame) -> DataFrame:
    """Every fetch that is not a usable document, as a ledger row with its path."""
    docs = with_document(responses)
    bad = ~F.coalesce(is_usable("status", "doc"), F.lit(False))
    return docs.where(bad).select(path_native_vanid("path").alias("vanid"), "path",
                                  failure_text().alias("error"))


def start_flatten_responses(spark: SparkSession, responses_location: str, p: StreamPaths,
                            run_date: dt.date = DEFAULT_RUN_DATE, *, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None):
    """Flatten landed lookups as they arrive into a Parquet history sink."""
    src = read_stream(spark, responses_location, API_RESPONSES, max_files_per_trigger)
    return append_to_files(flattened_stream(src, run_date), p.sink, p.checkpoint, trigger)


def stream_flatten_responses(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                             root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flatten landed lookups as they arrive into a history sink; returns the sink."""
    p = _paths(spark, "stream_flatten_responses", root)
    run_available(start_flatten_responses(spark, table_path(tables_dir, "api_responses"), p, run_date,
                                          max_files_per_trigger=max_files_per_trigger))
    return spark.read.parquet(p.sink)


def start_route_errors(spark: SparkSession, responses_location: str, p: StreamPaths, *,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Route failed lookups as they arrive into a Parquet ledger sink."""
    src = read_stream(spark, responses_location, API_RESPONSES, max_files_per_trigger)
    return append_to_files(errors_stream(src), p.sink, p.checkpoint, trigger)


def stream_route_errors(spark: SparkSession, tables_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Route failed lookups as they arrive into a ledger sink; returns the sink."""
    p = _paths(spark, "stream_route_errors", root)
    run_available(start_route_errors(spark, table_path(tables_dir, "api_responses"), p,
                                     max_files_per_trigger=max_files_per_trigger))
    return spark.read.parquet(p.sink)


# -- stateful over the change feed ------------------------------------------

WATERMARK_LOG = T.StructType([
    T.StructField("vanid", T.LongType()),
    T.StructField("max_datemodified", T.TimestampNTZType()),
])


def start_key_watermarks(spark: SparkSession, feed_location: str, p: StreamPaths, *,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Per-contact latest modification kept as streaming state.

    The aggregation state lives in the checkpoint; each micro-batch emits
    the contacts it changed (update mode), stored by batch id in a change
    log.  No watermark is set, so rows landing late still count.
    """
    feed = read_stream(spark, feed_location, CONTACT_FEED, max_files_per_trigger)
    state = (feed.where(F.col("vanid").isNotNull())
                 .groupBy("vanid").agg(F.max("datemodified").alias("max_datemodified")))
    writer = (state.writeStream.outputMode("update")
                   .option("checkpointLocation", p.checkpoint)
                   .foreachBatch(batch_writer(p.sink)))
    return start(writer, trigger)


def current_watermarks(spark: SparkSession, p: StreamPaths) -> DataFrame:
    """Compacted change log: each contact's latest modification (state is monotone)."""
    return (read_batches(spark, p.sink, WATERMARK_LOG)
            .groupBy("vanid").agg(F.max("max_datemodified").alias("max_datemodified")))


def stream_key_watermarks(spark: SparkSession, tables_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Each contact's latest modification from the streamed feed, with its last sync date."""
    p = _paths(spark, "stream_key_watermarks", root)
    run_available(start_key_watermarks(spark, table_path(tables_dir, "contact_feed"), p,
                                       max_files_per_trigger=max_files_per_trigger))
    history = read_table(spark, tables_dir, "profile_history")
    return current_watermarks(spark, p).join(last_syncs(history), "vanid", "left")


def stream_stale_keys(spark: SparkSession, tables_dir: str, root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The uncapped set of contacts needing a refresh, kept current from the streamed feed."""
    p = _paths(spark, "stream_stale_keys", root)
    run_available(start_key_watermarks(spark, table_path(tables_dir, "contact_feed"), p,
                                       max_files_per_trigger=max_files_per_trigger))
    history = read_table(spark, tables_dir, "profile_history")
    ledger = read_table(spark, tables_dir, "sync_errors")
    state = current_watermarks(spark, p).join(last_syncs(history), "vanid", "left").where(needs_refresh())
    return exclude_failed(state, ledger).select("vanid")


def start_feed_dedup(spark: SparkSession, feed_location: str, p: StreamPaths, *, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None):
    """Append first-seen feed rows to a Parquet sink, dropping re-deliveries.

    The seen-row set is streaming state.  It is kept without a watermark:
    copies of a row may arrive arbitrarily far apart.
    """
    feed = read_stream(spark, feed_location, CONTACT_FEED, max_files_per_trigger)
    return append_to_files(feed.dropDuplicates(FEED_COLUMNS), p.sink, p.checkpoint, trigger)


def stream_feed_dedup(spark: SparkSession, tables_dir: str, root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """First-seen feed rows appended to a sink; re-deliveries in later micro-batches are dropped."""
    p = _paths(spark, "stream_feed_dedup", root)
    run_available(start_feed_dedup(spark, table_path(tables_dir, "contact_feed"), p,
                                   max_files_per_trigger=max_files_per_trigger))
    return spark.read.parquet(p.sink).select(*FEED_COLUMNS)


DAY_LOG = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("vanid", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def start_modifications_per_day(spark: SparkSession, feed_location: str, p: StreamPaths, *,
                                trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Per (day of modification, contact) row counts as streaming state, late rows included.

    State is a one-day event-time window per contact holding its row count;
    each micro-batch logs the windows it touched.
    """
    feed = read_stream(spark, feed_location, CONTACT_FEED, max_files_per_trigger)
    windows = (feed.where(F.col("datemodified").isNotNull())
                   .groupBy(F.window("datemodified", "1 day").alias("w"), "vanid")
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.col("w.start").cast("date").alias("day"), "vanid", "rows"))
    writer = (windows.writeStream.outputMode("update").option("checkpointLocation", p.checkpoint)
                     .foreachBatch(batch_writer(p.sink)))
    return start(writer, trigger)


def modifications_per_day(spark: SparkSession, p: StreamPaths) -> DataFrame:
    """Changes and changed contacts per day from the logged windows.

    Counts only grow, so the compacted log keeps each window's largest count.
    """
    per_key = read_batches(spark, p.sink, DAY_LOG).groupBy("day", "vanid").agg(F.max("rows").alias("rows"))
    return per_key.groupBy("day").agg(F.sum("rows").cast("bigint").alias("feed_rows"),
                                      F.count("vanid").alias("contacts"))


def stream_modifications_per_day(spark: SparkSession, tables_dir: str, root: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Changes and changed contacts per day of modification, late rows included."""
    p = _paths(spark, "stream_modifications_per_day", root)
    run_available(start_modifications_per_day(spark, table_path(tables_dir, "contact_feed"), p,
                                              max_files_per_trigger=max_files_per_trigger))
    return modifications_per_day(spark, p)


# -- merging into a snapshot --------------------------------------------------

def start_upsert_profiles(spark: SparkSession, responses_location: str, p: StreamPaths,
                          run_date: dt.date = DEFAULT_RUN_DATE, *, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None):
    """Keep a one-row-per-contact profile snapshot current from arriving usable lookups.

    Per contact the snapshot at ``p.sink`` keeps the best fetch so far (greatest
    fetch time, then path, then payload) beside its profile.  Each micro-batch
    merges the contacts for which it has a better one, so the result does not
    depend on arrival order, and nothing is held in memory between batches.
    """
    target = p.sink
    src = read_stream(spark, responses_location, API_RESPONSES, max_files_per_trigger)
    usable = (with_document(src).where(is_usable("status", "doc"))
                 .select(*profile_columns("doc", run_date), F.col("fetched_at").alias("last_fetched"), "path", "payload"))
    snapshot.initialise(spark, target, spark.createDataFrame([], usable.schema))
    fetch = ("last_fetched", "path", "payload")

    def merge(batch: DataFrame, batch_id: int) -> None:
        best = first_by(batch.repartition("vanid"), ["vanid"], [F.col(c).desc() for c in fetch])
        stored = snapshot.read(spark, target, batch_id).select("vanid", F.struct(*fetch).alias("stored"))
        better = best.join(stored, "vanid", "left").where(F.col("stored").isNull() | (F.struct(*fetch) > F.col("stored")))
        snapshot.replace_keys(spark, target, better.select(*batch.columns), batch_id)

    writer = usable.writeStream.option("checkpointLocation", p.checkpoint).foreachBatch(merge)
    return start(writer, trigger)


def stream_upsert_profiles(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                           root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A one-row-per-contact profile table kept current by merging each arriving usable lookup."""
    p = _paths(spark, "stream_upsert_profiles", root)
    run_available(start_upsert_profiles(spark, table_path(tables_dir, "api_responses"), p, run_date,
                                        max_files_per_trigger=max_files_per_trigger))
    return snapshot.read(spark, p.sink).drop("path", "payload")


# -- sync runs triggered by the feed ------------------------------------------

SYNC_LOG = T.StructType([T.StructField("vanid", T.LongType()), T.StructField("outcome", T.StringType()),
                         T.StructField("error", T.StringType()), T.StructField("batch_id", T.LongType())])


# Rows of the per-batch change log a feed-triggered sync selects from.
CHANGE_LOG = T.StructType([T.StructField("vanid", T.LongType()),
                           T.StructField("datemodified", T.TimestampNTZType())])


def start_incremental_sync(spark: SparkSession, feed_location: str, responses: DataFrame, p: StreamPaths,
                           targets: SyncTargets, run_date: dt.date = DEFAULT_RUN_DATE,
                           cap: int | None = 10_000, *, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None):
    """Run a sync into ``targets`` each time change-feed rows arrive.

    The feed is reduced as it streams: streaming state keeps each contact's
    latest modification, and every micro-batch appends the contacts it
    touched, with their latest modification, to a change log under
    ``p.root``.  A sync of the whole backlog, with the outcome of as many capped
    runs as it needs (one id per micro-batch, so a replayed batch resumes its
    sync rather than starting another), then selects over that log, which has the same per-contact latest modifications as the whole
    landed feed but at most one row per contact and micro-batch, however
    many feed rows a contact has.  Each run's outcome per key is stored by
    batch id in ``p.sink``.
    """
    change_log = os.path.join(p.root, "changes")

    def trigger_sync(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("vanid", F.col("max_datemodified").alias("datemodified"))
        append_once(spark, changed, change_log, f"{batch_id:09d}", CHANGE_LOG)
        feed = read_table_batches(spark, change_log, CHANGE_LOG)
        drain_backlog(spark, feed, responses, targets, run_date, cap, f"stream-{batch_id:09d}", at_once=True) \
            .select("vanid", "outcome", "error").withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("overwrite").parquet(os.path.join(p.sink, f"batch-{batch_id:09d}"))

    src = read_stream(spark, feed_location, CONTACT_FEED, max_files_per_trigger)
    latest = (src.where(F.col("vanid").isNotNull())
                 .groupBy("vanid").agg(F.max("datemodified").alias("max_datemodified")))
    writer = (latest.writeStream.outputMode("update").option("checkpointLocation", p.checkpoint)
                    .foreachBatch(trigger_sync))
    return start(writer, trigger)


def stream_incremental_sync(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                            cap: int | None = 10_000, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run a sync each time change-feed rows arrive, instead of on a schedule.

    History and ledger are copied into the job's folder first; returns
    ``batch_id, vanid, outcome, error`` for every key each run attempted.
    """
    p = _paths(spark, "stream_incremental_sync", root)
    targets = SyncTargets(history=os.path.join(p.root, "history"), ledger=os.path.join(p.root, "ledger"),
                          state=os.path.join(p.root, "state"))
    seed_targets(spark, read_table(spark, tables_dir, "profile_history"),
                 read_table(spark, tables_dir, "sync_errors"), targets)
    responses = read_table(spark, tables_dir, "api_responses")
    run_available(start_incremental_sync(spark, table_path(tables_dir, "contact_feed"), responses, p, targets,
                                         run_date, cap, max_files_per_trigger=max_files_per_trigger))
    return read_batches(spark, p.sink, SYNC_LOG).select("batch_id", "vanid", "outcome", "error")
