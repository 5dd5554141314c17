"""Streaming jobs over a feed split into files, consumed across a restart.

The input is written as several files in order of its time column; the
first query run sees only the first files, then the rest land and the query
is started again with the same checkpoint.  The final sink must equal the
batch result, so a restart neither repeats nor skips rows.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from resync.jobs import monitoring, selection, sync
from resync.operators import profiles
from resync.plans.workspace import new_workspace
from resync.sources.tables import read_table
from resync.streaming import jobs as streams
from tests.compare import spark_rows
from tests.conftest import tables

SF = tables("sf0.01")


def split_landing(spark, name, order_col, parts, root):
    """Write table ``name`` as ``parts`` files in ``order_col`` order; return their paths."""
    df = read_table(spark, SF, name)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(order_col).asc_nulls_first())))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(root, f"part-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


class Landing:
    """A tables folder whose streamed table arrives in two deliveries."""

    def __init__(self, spark, name, order_col, parts=4):
        self.spark = spark
        self.root = new_workspace(spark, f"landing-{name}").removeprefix("file:")
        staged = split_landing(spark, name, order_col, parts, os.path.join(self.root, "staged"))
        self.tables = os.path.join(self.root, "tables")
        self.folder = os.path.join(self.tables, f"{name}.parquet")
        os.makedirs(self.folder)
        for other in ("contact_feed", "profile_history", "sync_errors", "api_responses",
                      "contact_external_ids", "custom_fields_catalog"):
            if other != name:
                os.symlink(os.path.join(SF, f"{other}.parquet"), os.path.join(self.tables, f"{other}.parquet"))
        self.staged = staged
        self.delivered = 0

    def deliver(self, upto):
        for p in self.staged[self.delivered:upto]:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.link(os.path.join(p, f), os.path.join(self.folder, f"{os.path.basename(p)}-{f}"))
        self.delivered = upto


def run_twice(spark, name, order_col, job):
    land = Landing(spark, name, order_col)
    root = new_workspace(spark, f"stream-{job.__name__}")
    land.deliver(2)
    job(spark, land.tables, root=root, max_files_per_trigger=1)
    land.deliver(4)
    return job(spark, land.tables, root=root, max_files_per_trigger=1)


@pytest.mark.parametrize("job,batch", [
    (streams.stream_key_watermarks, selection.key_watermarks),
    (streams.stream_feed_dedup, monitoring.feed_dedup),
])
def test_feed_streams_equal_batch_results(spark, job, batch):
    got = run_twice(spark, "contact_feed", "loaded_at", job)
    assert spark_rows(got) == spark_rows(batch(spark, SF))


def test_stream_stale_keys_equals_uncapped_selection(spark):
    got = run_twice(spark, "contact_feed", "loaded_at", streams.stream_stale_keys)
    assert spark_rows(got) == spark_rows(selection.stale_keys(spark, SF, cap=None))


def test_stream_modifications_per_day(spark):
    got = run_twice(spark, "contact_feed", "loaded_at", streams.stream_modifications_per_day)
    feed = read_table(spark, SF, "contact_feed").where(F.col("datemodified").isNotNull())
    expected = feed.groupBy(F.to_date("datemodified").alias("day")).agg(
        F.count(F.lit(1)).alias("feed_rows"), F.countDistinct("vanid").alias("contacts"))
    assert spark_rows(got) == spark_rows(expected)


def test_stream_flatten_counts_every_fetch(spark):
    got = run_twice(spark, "api_responses", "fetched_at", streams.stream_flatten_responses)
    responses = read_table(spark, SF, "api_responses")
    expected = streams.flattened_stream(responses, dt.date(2027, 1, 1))
    assert spark_rows(got) == spark_rows(expected)
    latest_only = profiles.flatten_profiles(responses, dt.date(2027, 1, 1))
    assert got.count() >= latest_only.count()


def test_stream_route_errors(spark):
    got = run_twice(spark, "api_responses", "fetched_at", streams.stream_route_errors)
    assert spark_rows(got) == spark_rows(streams.errors_stream(read_table(spark, SF, "api_responses")))
    assert got.where(F.col("error").isNull() | (F.length("error") > 999)).count() == 0


def test_stream_upsert_profiles_is_order_independent(spark):
    got = run_twice(spark, "api_responses", "fetched_at", streams.stream_upsert_profiles)
    responses = read_table(spark, SF, "api_responses")
    from resync.operators.latest import first_by
    from resync.sources.documents import is_usable, parse_payload
    usable = responses.withColumn("doc", parse_payload("payload")).where(is_usable("status", "doc")) \
        .withColumn("vanid", F.col("doc")["vanId"])
    best = first_by(usable, ["vanid"], [F.col("fetched_at").desc(), F.col("path").desc(), F.col("payload").desc()])
    expected = best.select(*profiles.profile_columns("doc", dt.date(2027, 1, 1)),
                           F.col("fetched_at").alias("last_fetched"))
    assert spark_rows(got) == spark_rows(expected)
    assert got.count() == got.select("vanid").distinct().count()


def test_stream_incremental_sync_attempts_each_key_once_per_run(spark):
    got = run_twice(spark, "contact_feed", "loaded_at", streams.stream_incremental_sync)
    per_batch = got.groupBy("batch_id", "vanid").count().where("count > 1")
    assert per_batch.count() == 0
    assert got.where(~F.col("outcome").isin("enriched", "error")).count() == 0


def test_stream_incremental_sync_in_one_batch_equals_one_run(spark):
    got = streams.stream_incremental_sync(spark, SF)
    assert got.select("batch_id").distinct().count() == 1
    assert spark_rows(got.select("vanid", "outcome", "error")) == spark_rows(sync.incremental_sync(spark, SF))


def test_running_query_takes_deliveries_as_they_land(spark):
    # One query kept running on a processing-time trigger sees each delivery once.
    land = Landing(spark, "contact_feed", "loaded_at")
    p = streams.StreamPaths(new_workspace(spark, "stream-running"))
    land.deliver(1)
    q = streams.start_feed_dedup(spark, land.folder, p, trigger={"processingTime": "1 second"})
    try:
        q.processAllAvailable()
        first = spark.read.parquet(p.sink).count()
        land.deliver(4)
        q.processAllAvailable()
        assert q.isActive
    finally:
        q.stop()
    got = spark.read.parquet(p.sink).select(*streams.FEED_COLUMNS)
    want = monitoring.feed_dedup(spark, SF)
    assert 0 < first < got.count()
    assert spark_rows(got) == spark_rows(want.select(*streams.FEED_COLUMNS))
