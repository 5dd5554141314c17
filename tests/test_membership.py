"""Membership over time and merged people against plain Python; all rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

from resync.operators import history as hist
from resync.sources.tables import HISTORY_COLUMNS, PROFILE_HISTORY


def history_rows(seed=3):
    rng = random.Random(seed)
    rows = []
    for _ in range(400):
        values = dict.fromkeys(HISTORY_COLUMNS)
        day = dt.date(2020, 9, 1) + dt.timedelta(days=rng.randrange(500))
        values.update(vanid=rng.choice([None, *range(60)]), hub=rng.choice([None, "North", "South", "north"]),
                      active=rng.choice([None, "true", " TRUE\t", "false"]),
                      date_updated=rng.choice([day.strftime("%m/%d/%Y")] * 9 + ["soon"]))
        rows.append(tuple(values[c] for c in HISTORY_COLUMNS))
    return rows + rows[:50]


def profiles_at(rows, day):
    """Hub and active flag per contact as of ``day``; ties go to the greatest hub, then flag."""
    best = {}
    for r in rows:
        r = dict(zip(HISTORY_COLUMNS, r))
        if r["date_updated"] == "soon":
            continue
        synced = dt.datetime.strptime(r["date_updated"], "%m/%d/%Y").date()
        rank = (synced, r["hub"] or "", r["active"] or "")
        if synced <= day and rank >= best.get(r["vanid"], (rank,))[0]:
            best[r["vanid"]] = (rank, (r["hub"], (r["active"] or "").strip().lower() == "true"))
    return {vanid: state for vanid, (_, state) in best.items()}


def test_membership_by_month(spark):
    rows = history_rows()
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(11, 26)]  # December 2020 to February 2022
    at = [profiles_at(rows, (m + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)) for m in months]
    want = {}
    for month, was, now in zip(months[1:], at, at[1:]):
        members = Counter(hub for hub, _ in now.values())
        active_was, active_now = ({(v, hub) for v, (hub, active) in state.items() if active} for state in (was, now))
        for hub in set(members) | {hub for hub, _ in was.values()}:
            count = lambda pairs: sum(h == hub for _, h in pairs)
            want[month, hub] = (members[hub], count(active_now), count(active_now - active_was),
                                count(active_was - active_now))
    found = hist.membership_by_month(spark.createDataFrame(rows, PROFILE_HISTORY), months[1], months[-1]).collect()
    assert len(found) == len(want)
    assert {(r.month, r.hub): tuple(r)[2:] for r in found} == want


def test_hub_left_by_all_has_one_more_row(spark):
    row = lambda hub, stamp: tuple({"vanid": 1, "hub": hub, "date_updated": stamp}.get(c) for c in HISTORY_COLUMNS)
    rows = spark.createDataFrame([row("A", "05/05/2019"), row("B", "02/02/2021")], PROFILE_HISTORY)
    found = hist.membership_by_month(rows, dt.date(2021, 1, 1), dt.date(2021, 4, 1)).collect()
    assert sorted((r.month.month, r.hub, r.members) for r in found) == [
        (1, "A", 1), (2, "A", 0), (2, "B", 1), (3, "B", 1), (4, "B", 1)]


def test_merged_people_are_counted_once(spark):
    rows = history_rows()
    survivors = {1: 2, 3: 2, 4: 99, 5: None}
    table = spark.createDataFrame([(k, v) for k, v in survivors.items()], "requested_vanid long, survivor_vanid long")
    found = hist.merged_person_profiles(spark.createDataFrame(rows, PROFILE_HISTORY), table).collect()
    alone, folded = profiles_at(rows, dt.date.max), defaultdict(int)
    for vanid in alone:
        folded[survivors.get(vanid) or vanid] += 1
    moved = [(survivors.get(r[0]) or r[0], *r[1:]) for r in rows]
    assert {r.vanid: r.records for r in found} == folded
    assert {r.vanid: r.hub for r in found} == {v: hub for v, (hub, _) in profiles_at(moved, dt.date.max).items()}
