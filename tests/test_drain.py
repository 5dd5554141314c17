"""Draining a backlog in many small rounds; all contacts and documents are made up for the tests."""

import datetime as dt

import pytest

from resync.jobs import sync as jobs
from resync.streaming import jobs as streams
from resync.sources.tables import API_RESPONSES, CONTACT_FEED, PROFILE_HISTORY, SYNC_ERRORS

DAY = dt.date(2027, 1, 1)
CONTACTS = range(1, 61)
# Contacts whose document names another one, some in chains, and contacts that changed after the run date.
NAMES = {1: 2, 2: 9, 3: 30, 9: 40, 30: 31, 31: 55, 12: 11, 20: 50, 21: 50, 50: 60}
CHANGED_LATER = {40, 55}


def tables(spark):
    feed = [(i, dt.datetime(2027, 1, 2) if i in CHANGED_LATER else dt.datetime(2026, 5, 1), *[None] * 6) for i in CONTACTS]
    found = [(f"people/{i}", 200, f'{{"vanId":{NAMES.get(i, i)}}}', None, dt.datetime(2026, 6, 1)) for i in CONTACTS if i % 7]
    return spark.createDataFrame(feed, CONTACT_FEED), spark.createDataFrame(found, API_RESPONSES)


def in_turn(cap):
    """The rounds as separate runs would do them, one contact after the other."""
    rounds, synced, left, number = {}, set(), list(CONTACTS), 0
    while chosen := [i for i in left if i not in synced or i in CHANGED_LATER][:cap]:
        number += 1
        rounds |= dict.fromkeys(chosen, number)
        synced |= {NAMES.get(i, i) for i in chosen if i % 7}
        left = [i for i in left if i > chosen[-1]]
    return rounds


def jobs_run(spark):
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)


def test_a_streamed_sync_takes_no_more_jobs_for_more_rounds(spark, tmp_path):
    made = {"contact_feed": tables(spark)[0], "api_responses": tables(spark)[1],
            "profile_history": spark.createDataFrame([], PROFILE_HISTORY), "sync_errors": spark.createDataFrame([], SYNC_ERRORS)}
    for name, table in made.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    spent = []
    for cap in (30, 4):
        before = jobs_run(spark)
        found = streams.stream_incremental_sync(spark, str(tmp_path), DAY, cap).collect()
        assert sorted(r.vanid for r in found) == sorted(in_turn(cap))
        spent.append(jobs_run(spark) - before)
    assert spent[1] <= spent[0] + 20


def test_a_first_sync_takes_no_more_jobs_for_more_rounds(spark, tmp_path):
    for name, table in zip(("contact_feed", "api_responses"), tables(spark)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    spent = []
    for cap in (60, 5):
        before = jobs_run(spark)
        assert sorted(r.requested_vanid for r in jobs.first_sync(spark, str(tmp_path), cap=cap).collect()) == list(CONTACTS)
        spent.append(jobs_run(spark) - before)
    assert spent[1] <= spent[0] + 3
