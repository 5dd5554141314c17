"""Purges, added custom fields and lookups by external id; all rows built here are made up for the tests."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from resync.jobs import sync as jobs
from resync.operators.requests import requests_by_external_id
from resync.plans import purge
from resync.plans.workspace import is_committed, new_workspace
from resync.sources.documents import is_json_object, parse_payload
from resync.sources.tables import (API_RESPONSES, CONTACT_EXTERNAL_IDS, CONTACT_FEED, PROFILE_HISTORY, SYNC_ERRORS,
                                   read_table)
from tests import expected_docs as docs
from tests.compare import assert_same, spark_rows
from tests.conftest import tables

NOON = dt.datetime(2026, 7, 1, 12)


def stored(spark):
    profile = lambda vanid: (vanid, *[None] * 10)
    landed = lambda path, payload: (path, 200, payload, None, NOON)
    feed = spark.createDataFrame([(1, *[None] * 7), (2, *[None] * 7), (None, *[None] * 7)], CONTACT_FEED)
    rows = {
        "profile_history": ([profile(1), profile(7), profile(7), profile(8)], PROFILE_HISTORY),
        "sync_errors": ([(None, "x"), (7, "404"), (2, "404")], SYNC_ERRORS),
        "contact_external_ids": ([(1, "ext", "a", NOON), (9, " EXT", "b", NOON), (2, "ext", "b", NOON),
                                  (1, "vanid", "12", NOON)], CONTACT_EXTERNAL_IDS),
        "api_responses": ([landed("people/1", '{"vanId":1}'), landed("people/1", '{"vanId":7}'),
                           landed("people/7", None), landed("people/07", None), landed("people/2", '{"vanId":7}]'),
                           landed("people/12", '{"vanId":1}')], API_RESPONSES),
        "external_id_responses": ([landed("people/ext:a", '{"vanId":1}'), landed("people/ext:b", '{"vanId":2}'),
                                   landed("people/ext:b", '{"vanId":2}')], API_RESPONSES),
    }
    return feed, {name: spark.createDataFrame(*table) for name, table in rows.items()}


def test_purge_erases_every_row_of_a_deleted_contact_and_nothing_else(spark):
    feed, before = stored(spark)
    target = new_workspace(spark, "purge-test")
    report = {tuple(r) for r in purge.purge_deleted(spark, feed, before, target).collect()}
    assert report == {(7, 2, 1, 0, 2), (8, 1, 0, 0, 0), (9, 0, 0, 1, 2), (12, 0, 0, 0, 1)}
    after = {name: read_table(spark, target, name) for name in before}
    left = {name: [r[0] for r in table.collect()] for name, table in after.items()}
    assert left["profile_history"] == [1] and Counter(left["sync_errors"]) == {None: 1, 2: 1}
    assert Counter(left["contact_external_ids"]) == {1: 2, 2: 1}
    assert Counter(left["api_responses"]) == {"people/1": 1, "people/07": 1, "people/2": 1}
    assert left["external_id_responses"] == ["people/ext:a"]
    assert purge.purge_deleted(spark, feed, after, new_workspace(spark, "purge-test")).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_second_purge_of_the_given_tables_finds_nothing(spark, scale):
    target = new_workspace(spark, "purge-test")
    assert jobs.purge_deleted_contacts(spark, tables(scale), target).count() > 0
    after = {name: read_table(spark, target, name) for name in (*purge.KEYED_TABLES, *purge.RESPONSE_TABLES)}
    feed = read_table(spark, tables(scale), "contact_feed")
    assert purge.purge_deleted(spark, feed, after, new_workspace(spark, "purge-test")).count() == 0


def test_a_stopped_purge_goes_on(spark, monkeypatch):
    feed, before = stored(spark)
    target = new_workspace(spark, "purge-test")
    write, done = purge._committed, []

    def stops(session, df, folder):
        if len(done) == 5:
            raise RuntimeError("stopped")
        done.append(folder)
        return write(session, df, folder)

    monkeypatch.setattr(purge, "_committed", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        purge.purge_deleted(spark, feed, before, target)
    monkeypatch.setattr(purge, "_committed", write)
    times = {folder: os.path.getmtime(os.path.join(folder.removeprefix("file:"), "_SUCCESS")) for folder in done}
    assert purge.purge_deleted(spark, feed, before, target).count() == 4
    assert times == {folder: os.path.getmtime(os.path.join(folder.removeprefix("file:"), "_SUCCESS")) for folder in done}
    assert all(is_committed(spark, os.path.join(target, f"{name}.parquet")) for name in before)


def test_shared_external_ids_are_never_requested(spark):
    held = [(1, "ext", "b"), (1, "dwid", "z"), (1, "EXT ", "b"), (2, "ext", "s"), (3, "ext", "s"), (3, "ext", "q"), (4, "ext", "only")]
    ids = spark.createDataFrame([(*h, NOON) for h in held], CONTACT_EXTERNAL_IDS)
    wanted = spark.createDataFrame([(1,), (2,), (3,), (5,)], "vanid long")
    assert {tuple(r) for r in requests_by_external_id(wanted, ids).collect()} == {
        (1, "people/dwid:z"), (2, None), (3, "people/ext:q")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_matches_the_documents(spark, scale):
    folder = tables(scale)
    failed = {r["vanid"] for r in docs.rows(folder, "sync_errors")}
    synced = {r["vanid"] for r in docs.rows(folder, "profile_history")} - failed - {None}
    latest, expected = docs.latest(docs.rows(folder, "api_responses")), Counter()
    for vanid in synced:
        found = docs.usable(latest[f"people/{vanid}"]) if f"people/{vanid}" in latest else None
        fields = found and found.get("customFields")
        expected[(vanid, "enriched", found["vanId"], docs.decode(fields, 21), docs.raw(fields, 33), docs.decode(fields, 40))
                 if found else (vanid, "error", None, None, None, None)] += 1
    assert_same(spark_rows(jobs.backfill_custom_fields(spark, folder)), expected)


def test_run_counts_are_kept_and_made_again_if_lost(spark):
    folder = tables("odd")
    targets = jobs.sync_targets(spark, folder, "counts-test")
    run = jobs.sync_run(spark, folder, targets)
    run.run()
    kept = run.report()
    assert kept["selected"] == run.result().count() == kept["enriched"] + kept["errors"]
    other = jobs.sync_run(spark, folder, targets, run_id=run.run_id)
    assert other.report() == kept
    os.remove(run.counts_path.removeprefix("file:"))
    assert other.report() == kept


@pytest.mark.parametrize("text, vanid", [
    ('{"vanId": 5}', 5), (' {"vanId": 5} ', 5), ('{"vanId": 5}]', None), ('{"vanId": 5}] junk', None), ('{"vanId": 5} junk', None),
    ('{"vanId": 5},{"vanId": 6}', None), ('{"vanId": 5, "score": NaN}', None), ("{'vanId': 5}", None), ("[5]", None), ("", None),
    ('{"vanId": 5, "dateOfBirth": {"year": 1}}', 5)])
def test_only_a_json_object_is_a_document(spark, text, vanid):
    df = spark.createDataFrame([(text,)], "payload string")
    found = df.select(parse_payload("payload")["vanId"].alias("vanid"), is_json_object("payload").alias("ok")).first()
    assert found.vanid == vanid and bool(found.ok) == (vanid is not None)


def test_a_purge_writes_the_erased_list_before_it_filters_responses(spark):
    from resync.plans.workspace import is_committed, new_workspace
    from tests.conftest import tables
    target = new_workspace(spark, "purge-test")
    jobs.purge_deleted_contacts(spark, tables("sf0.001"), target)
    assert is_committed(spark, f"{target}/_purge/erased")
