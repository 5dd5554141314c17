import datetime as dt

from resync.operators import selection as sel
from resync.sources.tables import PROFILE_HISTORY, SYNC_ERRORS

FEED = "vanid bigint, datemodified timestamp_ntz"


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def history_rows(spark, rows):
    full = [(k, None, None, None, None, None, None, None, None, d, None) for k, d in rows]
    return spark.createDataFrame(full, PROFILE_HISTORY)


def test_selection_edge_cases(spark):
    # Made-up contacts and ledger rows covering each selection case.
    feed = spark.createDataFrame([
        (1, ts("2001-01-10 00:00")), (2, ts("2001-01-10 00:00")), (3, ts("2001-01-05 00:00")),
        (4, ts("2001-01-05 09:00")), (5, ts("2001-01-02 00:00")), (6, ts("2001-01-10 00:00")),
        (7, None), (8, None), (None, ts("2001-01-10 00:00")), (1, ts("2001-01-10 00:00")),
    ], FEED)
    history = history_rows(spark, [(2, "01/05/2001"), (3, "01/05/2001"), (4, "01/05/2001"),
                                   (5, "12/15/2000"), (5, "01/05/2001"), (8, "01/05/2001"),
                                   (9, "01/05/2001"), (3, "01/05/2001")])
    ledger = spark.createDataFrame([(6, "404 Client Error"), (6, "404 Client Error")], SYNC_ERRORS)
    got = sorted(r.vanid for r in sel.stale_keys(feed, history, ledger).collect())
    assert got == [1, 2, 4, 7]
    with_null = ledger.unionByName(spark.createDataFrame([(None, "400 Client Error")], SYNC_ERRORS))
    assert sorted(r.vanid for r in sel.stale_keys(feed, history, with_null).collect()) == [1, 2, 4, 7]
    assert sel.stale_keys(feed, history, with_null, null_aware=True).count() == 0
    no_ledger = sorted(r.vanid for r in sel.stale_keys(feed, history, None).collect())
    assert no_ledger == [1, 2, 4, 6, 7]


def test_unreadable_sync_stamps_count_as_never_synced(spark):
    feed = spark.createDataFrame([(k, ts("2001-01-01 00:00")) for k in range(1, 7)], FEED)
    history = history_rows(spark, [(1, "2001-01-05"), (2, "N/A"), (3, None), (4, "1/5/2001"),
                                   (5, "02/30/2001"), (6, "01/05/2001")])
    got = sorted(r.vanid for r in sel.stale_keys(feed, history, None).collect())
    assert got == [1, 2, 3, 4, 5]


def test_cap_takes_smallest_keys(spark):
    feed = spark.createDataFrame([(k, ts("2001-01-01 00:00")) for k in range(200, 0, -1)], FEED)
    history = history_rows(spark, [])
    got = [r.vanid for r in sel.stale_keys(feed, history, None, cap=50).collect()]
    assert sorted(got) == list(range(1, 51))
    assert sel.stale_keys(feed, history, None, cap=None).count() == 200


def test_watermarks_keep_hot_contact_as_one_row(spark):
    rows = [(100000117, ts("2001-01-01 00:00") + dt.timedelta(minutes=i)) for i in range(5000)]
    rows += [(1, None), (1, None), (2, ts("2001-03-01 00:00"))]
    feed = spark.createDataFrame(rows, FEED)
    w = {r.vanid: r for r in sel.key_watermarks(feed, history_rows(spark, [(2, "03/02/2001")])).collect()}
    assert len(w) == 3
    assert w[100000117].max_datemodified == ts("2001-01-01 00:00") + dt.timedelta(minutes=4999)
    assert w[1].max_datemodified is None and w[1].last_sync is None
    assert w[2].last_sync == dt.date(2001, 3, 2)


def test_stale_keys_plan_has_no_cartesian_or_python(spark):
    feed = spark.createDataFrame([(1, ts("2001-01-01 00:00"))], FEED)
    plan = sel.stale_keys(feed, history_rows(spark, []),
                          spark.createDataFrame([], SYNC_ERRORS))._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
