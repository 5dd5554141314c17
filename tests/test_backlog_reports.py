"""Committee lag report and backlog forecast against plain-Python statements of the same rules."""

import datetime as dt
import math

import pytest

from resync.operators import contacts
from resync.sources.tables import PROFILE_HISTORY, SYNC_ERRORS

FEED = "vanid bigint, datemodified timestamp_ntz, committee_id bigint"


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def history_rows(spark, rows):
    full = [(k, None, None, None, None, None, None, None, None, d, None) for k, d in rows]
    return spark.createDataFrame(full, PROFILE_HISTORY)


def parse_stamp(s):
    try:
        if s and len(s) == 10 and s[2] == "/" and s[5] == "/":
            return dt.datetime.strptime(s, "%m/%d/%Y").date()
    except ValueError:
        pass
    return None


def last_syncs(history):
    out = {}
    for k, d in history:
        day = parse_stamp(d)
        if day is not None:
            out[k] = max(out.get(k, day), day)
    return out


def latest_changes(feed):
    out = {}
    for k, m, _ in feed:
        if k is None:
            continue
        if m is not None:
            out[k] = max(out[k], m) if out.get(k) else m
        else:
            out.setdefault(k, None)
    return out


def expected_lags(feed, history, percents=(50, 90)):
    syncs, changes = last_syncs(history), latest_changes(feed)
    lag = {k: (m.date() - syncs[k]).days for k, m in changes.items() if m is not None and k in syncs}
    by_committee = {}
    for k, _, c in set((k, None, c) for k, _, c in feed if k is not None):
        if k in lag:
            by_committee.setdefault(c, []).append(lag[k])
    rows = {}
    for c, lags in by_committee.items():
        lags.sort()
        qs = tuple(lags[math.ceil(len(lags) * p / 100) - 1] for p in percents)
        rows[c] = (len(lags), sum(1 for x in lags if x > 0), sum(lags) / len(lags), *qs, max(lags))
    return rows


# Made-up feed: contacts in two committees, a hot contact, NULL keys and times, unreadable stamps.
FEED_ROWS = (
    [(1, ts("2001-01-10 08:00"), 10), (1, ts("2001-01-03 00:00"), 20), (2, ts("2001-01-05 00:00"), 10),
     (3, ts("2001-01-01 00:00"), 10), (4, None, 10), (5, ts("2001-01-20 00:00"), 20),
     (None, ts("2001-01-20 00:00"), 10), (6, ts("2001-01-04 23:59"), 20), (7, ts("2001-01-06 00:00"), 10),
     (8, ts("2001-01-09 00:00"), 30)]
    + [(9, ts("2001-01-01 00:00") + dt.timedelta(hours=h), 10) for h in range(300)]
)
HISTORY_ROWS = [(1, "01/05/2001"), (2, "01/05/2001"), (2, "12/30/2000"), (3, "01/05/2001"), (4, "01/05/2001"),
                (5, "N/A"), (6, "01/04/2001"), (7, "1/2/2001"), (9, "01/02/2001"), (11, "01/01/2001")]


def test_sync_lag_by_committee_matches_brute_force(spark):
    feed = spark.createDataFrame(FEED_ROWS, FEED)
    got = {r.committee_id: tuple(r)[1:] for r in
           contacts.sync_lag_by_committee(feed, history_rows(spark, HISTORY_ROWS)).collect()}
    expected = expected_lags(FEED_ROWS, HISTORY_ROWS)
    assert set(got) == set(expected) == {10, 20}
    for c, row in expected.items():
        assert got[c][:2] == row[:2] and got[c][3:] == row[3:]
        assert abs(got[c][2] - row[2]) < 1e-9


def test_sync_lag_quantiles_are_nearest_rank(spark):
    # Ten contacts in one made-up committee, lags 0..9 days.
    feed = [(k, ts("2001-02-01 00:00") + dt.timedelta(days=k), 1) for k in range(10)]
    history = [(k, "02/01/2001") for k in range(10)]
    row = contacts.sync_lag_by_committee(spark.createDataFrame(feed, FEED), history_rows(spark, history),
                                         percents=(10, 50, 90, 100)).collect()[0]
    assert (row.p10_lag_days, row.p50_lag_days, row.p90_lag_days, row.p100_lag_days) == (0, 4, 8, 9)
    assert (row.synced_contacts, row.behind, row.max_lag_days) == (10, 9, 9)


def test_sync_lag_percents_must_be_whole_percentages(spark):
    feed = spark.createDataFrame([(1, ts("2001-01-01 10:00"), 1)], FEED)
    for bad in [(0,), (101,), (0.5,)]:
        with pytest.raises(ValueError):
            contacts.sync_lag_by_committee(feed, history_rows(spark, []), percents=bad)


def expected_forecast(feed, history, ledger, cap, window_days):
    syncs, changes = last_syncs(history), latest_changes(feed)
    failed = {k for k, _ in ledger if k is not None}
    backlog = sum(1 for k, m in changes.items()
                  if k not in failed and (k not in syncs or (m is not None and m > dt.datetime.combine(
                      syncs[k], dt.time()))))
    pairs = {(k, m.date()) for k, m, _ in feed if k is not None and m is not None}
    last = max((d for _, d in pairs), default=None)
    recent = sum(1 for _, d in pairs if last is not None and (last - d).days < window_days)
    rate = recent / window_days
    runs = 0 if backlog == 0 else (None if rate >= cap else math.ceil(backlog / (cap - rate)))
    return backlog, rate, cap, runs


def test_backlog_drain_forecast_matches_brute_force(spark):
    ledger = [(3, "404 Client Error"), (None, "400 Client Error")]
    feed = spark.createDataFrame(FEED_ROWS, FEED)
    history = history_rows(spark, HISTORY_ROWS)
    ledger_df = spark.createDataFrame(ledger, SYNC_ERRORS)
    for cap, window in [(3, 7), (10_000, 28), (2, 14), (20, 1)]:
        got = tuple(contacts.backlog_drain_forecast(feed, history, ledger_df, cap, window).collect()[0])
        want = expected_forecast(FEED_ROWS, HISTORY_ROWS, ledger, cap, window)
        assert got[0] == want[0] and got[2:] == want[2:], (cap, window, got, want)
        assert abs(got[1] - want[1]) < 1e-9


def test_backlog_drain_forecast_empty_backlog(spark):
    feed = spark.createDataFrame([(1, ts("2001-01-01 10:00"), 1)], FEED)
    got = contacts.backlog_drain_forecast(feed, history_rows(spark, [(1, "01/02/2001")]),
                                          spark.createDataFrame([], SYNC_ERRORS)).collect()[0]
    assert (got.backlog, got.runs_needed, got.cap) == (0, 0, 10_000)
    assert abs(got.daily_changes - 1 / 28) < 1e-12


def test_backlog_drain_forecast_rejects_empty_window_or_cap(spark):
    feed = spark.createDataFrame([(1, ts("2001-01-01 10:00"), 1)], FEED)
    history, ledger = history_rows(spark, []), spark.createDataFrame([], SYNC_ERRORS)
    with pytest.raises(ValueError):
        contacts.backlog_drain_forecast(feed, history, ledger, cap=0)
    with pytest.raises(ValueError):
        contacts.backlog_drain_forecast(feed, history, ledger, window_days=0)
