"""Publishable counts and differences between stored profiles and documents; all rows are made up."""

import datetime as dt
import random
from collections import Counter
from itertools import product

from resync.jobs import history as jobs
from resync.operators import contacts, history as hist
from resync.sources.tables import HISTORY_COLUMNS, PROFILE_HISTORY
from tests.conftest import tables


def count_people(people, smallest):
    counts = Counter()
    for hub, race, gender, dob in people:
        pieces = [{p for p in (text or "").split(",") if p} or {None} for text in (race, gender)]
        year = (dob or "")[:4]
        decade = int(year) // 10 * 10 if len(year) == 4 and year.isdigit() else None
        for used in product([False, True], repeat=4):
            name = ",".join(d for d, u in zip(contacts.DIMENSIONS, used) if u)
            options = [values if u else {None} for values, u in zip(({hub}, *pieces, {decade}), used)]
            counts.update((name, *values) for values in product(*options))
    return {key: n for key, n in counts.items() if n >= smallest}


def test_publishable_demographics(spark):
    rng = random.Random(2)
    people = [(rng.choice([None, "", "North", "South"]), rng.choice([None, "", "A", "A,B", "B,A,A", ",C"]),
               rng.choice([None, "F", "M,F"]), rng.choice([None, "1989", "1990-01-02", "04/05/1990", "199"]))
              for _ in range(400)]
    found = contacts.publishable_demographics(
        spark.createDataFrame(people, "hub string, race string, gender string, dob string"), 7).collect()
    want = count_people(people, 7)
    assert len(found) == len(want)
    assert {tuple(r)[:-1]: r.people for r in found} == want


def test_publishable_demographics_of_merged_people(spark):
    people = [(r.hub, r.race, r.gender, r.dob) for r in jobs.merged_person_profiles(spark, tables()).collect()]
    found = jobs.publishable_demographics(spark, tables()).collect()
    assert {tuple(r)[:-1]: r.people for r in found} == count_people(people, 10)


def test_reconcile_profiles(spark):
    def row(vanid, stamp, **values):
        values |= {"vanid": vanid, "date_updated": stamp}
        return tuple(values.get(c) for c in HISTORY_COLUMNS)

    stored = spark.createDataFrame([
        row(1, "01/01/2026", hub="A"), row(1, "02/01/2026", hub="B", race=""), row(2, "02/01/2026", hub="A"),
        row(3, "02/02/2026", hub="A"), row(4, "soon", hub="A")] * 2, PROFILE_HISTORY)
    midnight = dt.datetime(2026, 2, 2)
    documents = spark.createDataFrame([
        ("people/1", midnight, *row(1, None, hub="B")), ("people/ext:9", midnight, *row(1, None, hub="C")),
        ("people/ext:1", midnight, *row(2, None, hub="A")), ("people/ext:2", midnight, *row(2, None, hub="D")),
        ("people/3", midnight, *row(3, None, hub="E")), ("people/4", midnight, *row(4, None, hub="E")),
    ], "path string, fetched_at timestamp_ntz, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in PROFILE_HISTORY))
    found = hist.reconcile_profiles(stored, documents, spark.createDataFrame([(2,), (3,)], "vanid long")).collect()
    day = dt.date(2026, 2, 1)
    assert sorted(map(tuple, found)) == [
        (1, "race", "", None, day, midnight, False), (2, "hub", "A", "D", day, midnight, True)]


def test_migration_sets_aside_what_it_cannot_date(spark, tmp_path):
    target = str(tmp_path / "migrated")
    typed = jobs.migrate_history(spark, tables(), target)
    aside = spark.read.parquet(f"{target}/quarantine")
    assert aside.count() > 0
    assert typed.count() + aside.count() == jobs.dedup_history(spark, tables()).count()
