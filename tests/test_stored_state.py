"""Snapshots, bucketed tables and fetches that go on where they stopped; all rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from resync.jobs import sync as jobs
from resync.operators.responses import latest_responses
from resync.operators.selection import stale_keys
from resync.plans import snapshot
from resync.plans.fetch import Fetcher, land_documents
from resync.plans.workspace import list_subfolders, new_workspace
from resync.sources import sinks
from resync.sources.tables import API_RESPONSES, CONTACT_FEED, PROFILE_HISTORY, SYNC_ERRORS
from resync.streaming import jobs as streams
from tests.compare import spark_rows


def test_a_merge_of_one_contact_rewrites_one_bucket(spark):
    target, day = new_workspace(spark, "snapshot-test"), dt.date(2027, 1, 1)
    rows = {i: f"old {i}" for i in range(300)}
    table = lambda some: spark.createDataFrame([(i, text, *[None] * 9) for i, text in some.items()], PROFILE_HISTORY)
    snapshot.initialise(spark, target, table(rows).withColumn("last_sync", F.lit(day)))
    for n in range(snapshot.FULL_EVERY + 2):
        batch = {n: f"new {n}"} if n else {0: "new 0", 900: "first seen"}
        rows |= batch
        version = snapshot.merge(spark, target, table(batch), day).rsplit("/", 1)[1]
        written = len(list_subfolders(spark, f"{target}/{version}"))
        assert written == (snapshot.BUCKETS if n + 1 == snapshot.FULL_EVERY else len(batch))
    assert {r.vanid: r.dob for r in snapshot.read(spark, target).collect()} == rows
    assert snapshot.read(spark, target).count() == len(rows)


def test_a_merge_works_its_rows_out_once(spark):
    target, day, seen = new_workspace(spark, "snapshot-test"), dt.date(2027, 1, 1), spark.sparkContext.accumulator(0)

    def counted(dob):
        seen.add(1)
        return dob

    batch = spark.createDataFrame([(i, "1990", *[None] * 9) for i in range(20)], PROFILE_HISTORY)
    snapshot.initialise(spark, target, batch.limit(0).withColumn("last_sync", F.lit(day)))
    snapshot.merge(spark, target, batch.withColumn("dob", F.udf(counted)("dob")), day)
    assert seen.value == 20 and snapshot.read(spark, target).count() == 20


def test_selection_reads_a_bucketed_history_without_a_shuffle(spark):
    noon = dt.datetime(2026, 7, 1, 12)
    feed = spark.createDataFrame([(i, noon, *[None] * 6) for i in range(50)], CONTACT_FEED)
    history = spark.createDataFrame([(i, *[None] * 8, f"07/0{1 + i % 2}/2026", None) for i in range(40)], PROFILE_HISTORY)
    ledger = spark.createDataFrame([(49, "404")], SYNC_ERRORS)
    name = "bucketed_history_" + new_workspace(spark, "x").rsplit("-", 1)[1]
    sinks.append_bucketed(spark, history, name, buckets=8, location=new_workspace(spark, name))
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    found, plain = (stale_keys(feed, table, ledger) for table in (spark.table(name), history))
    assert shuffles(found) < shuffles(plain)  # the history's own is gone
    assert spark_rows(found) == spark_rows(plain)


class Answers(Fetcher):
    """Answers each request with its path, but fails at one of them."""

    def __init__(self, bad=None):
        self.bad = bad

    def fetch(self, path, expand):
        if path == self.bad:
            raise OSError("connection lost")
        return 200, f'{{"path":"{path}","by":"{self.bad}"}}', None


def test_a_stopped_fetch_keeps_its_finished_portions(spark):
    target = new_workspace(spark, "fetch-test")
    requests = spark.createDataFrame([(f"people/{i}", "x") for i in range(60)], "path string, expand string")
    bad = requests.where(F.pmod(F.xxhash64("path"), F.lit(4)) == 2).first().path
    with pytest.raises(Exception, match="connection lost"):
        land_documents(spark, requests, lambda: Answers(bad), target, portions=4, partitions=2)
    landed = land_documents(spark, requests.limit(0), lambda: Answers(), target, portions=4, partitions=2).collect()
    assert sorted(r.path for r in landed) == sorted(f"people/{i}" for i in range(60))
    early = sum(bad in r.payload.split('"by"')[1] for r in landed)
    assert 0 < early < 60


def test_first_sync_of_an_empty_feed(spark, tmp_path):
    for name, schema in (("contact_feed", CONTACT_FEED), ("api_responses", API_RESPONSES)):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert jobs.first_sync(spark, str(tmp_path)).collect() == []


def test_a_streamed_snapshot_keeps_no_payloads_in_memory(spark, tmp_path):
    day, late = dt.datetime(2026, 6, 1), dt.datetime(2026, 7, 1)
    document = lambda i, born: f'{{"vanId":{i},"dateOfBirth":"{born}"}}'
    # Ties on time and path go to the greatest payload, whichever batch brings it.
    batches = [[("people/1", document(1, "1980"), day), ("people/2", document(2, "1999"), day), ("people/3", document(3, "1970"), late)],
               [("people/1", document(1, "1990"), day), ("people/2", document(2, "1950"), day), ("people/3", document(3, "2000"), day)]]
    for rows in batches:
        spark.createDataFrame([(path, 200, text, None, at) for path, text, at in rows], API_RESPONSES).coalesce(1) \
            .write.mode("append").parquet(str(tmp_path / "api_responses.parquet"))
        found = streams.stream_upsert_profiles(spark, str(tmp_path), root=str(tmp_path / "run")).collect()
    assert {r.vanid: r.dob for r in found} == {1: "1990", 2: "1999", 3: "1970"}
    assert not (tmp_path / "run" / "checkpoint" / "state").exists()


def test_latest_responses_sort_payloads_only_after_the_shuffle(spark):
    plan = latest_responses(spark.createDataFrame([], API_RESPONSES))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
