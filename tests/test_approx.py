"""Approximate jobs stay within their stated error bounds of the exact answers."""

from pyspark.sql import functions as F

from resync.functions.text import normalise_label
from resync.jobs import monitoring
from resync.operators.contacts import sync_lags
from resync.sources.tables import read_table
from tests.conftest import tables

SCALES = [tables("sf0.01"), tables("odd")]


def test_distinct_per_month_within_five_percent(spark):
    for sf in SCALES:
        feed = read_table(spark, sf, "contact_feed").where(F.col("vanid").isNotNull() & F.col("datemodified").isNotNull())
        exact = {r.m: r.n for r in feed.groupBy(F.trunc("datemodified", "month").cast("date").alias("m"))
                 .agg(F.countDistinct("vanid").alias("n")).collect()}
        est = {r.month: r.contacts_estimate for r in monitoring.approx_distinct_modified_by_month(spark, sf).collect()}
        assert est.keys() == exact.keys()
        assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_distinct_per_source_within_five_percent(spark):
    for sf in SCALES:
        feed = read_table(spark, sf, "contact_feed")
        exact = {r.s: r.n for r in feed.groupBy(normalise_label("change_source").alias("s"))
                 .agg(F.countDistinct("vanid").alias("n")).collect()}
        est = {r.source: r.contacts_estimate for r in monitoring.approx_distinct_contacts_per_source(spark, sf).collect()}
        assert est.keys() == exact.keys()
        assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
        assert "bulk upload" in est


def test_lag_quantiles_within_rank_bounds(spark):
    for sf in SCALES:
        lags = sorted(r.lag_days for r in sync_lags(read_table(spark, sf, "contact_feed"),
                                                    read_table(spark, sf, "profile_history")).collect())
        n = len(lags)
        for r in monitoring.approx_sync_lag_quantiles(spark, sf).collect():
            lo = lags[max(0, int((r.q - 0.01) * n) - 1)]
            hi = lags[min(n - 1, int((r.q + 0.01) * n))]
            assert lo <= r.lag_days <= hi


def test_heavy_hitters(spark):
    for sf in SCALES:
        feed = read_table(spark, sf, "contact_feed").where(F.col("vanid").isNotNull())
        total = feed.count()
        exact = {r.vanid: r["count"] for r in feed.groupBy("vanid").count().collect()}
        got = {r.vanid: r.rows_estimate for r in monitoring.approx_top_modified_contacts(spark, sf).collect()}
        assert {k for k, v in exact.items() if v >= 0.01 * total} <= got.keys()
        assert not {k for k, v in exact.items() if v < 0.005 * total} & got.keys()
        assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in got)
        assert 100000117 in got


def test_heavy_hitter_just_above_the_share_is_reported(spark):
    # Made-up feed: every partition holds 30 local contacts with 31 rows each and
    # 60 rows of contact 7, so each partition's summary cuts contact 7 to about
    # half its rows; contact 7 still holds just over 6% of all rows.
    from resync.operators.approx import approx_top_modified_contacts
    rows = []
    for part in range(40):
        rows += [(1_000_000 + part * 100 + k,) for k in range(30) for _ in range(31)]
        rows += [(7,)] * 60
    feed = spark.sparkContext.parallelize(rows, 40).toDF("vanid long")
    total = len(rows)
    got = {r.vanid: r.rows_estimate for r in approx_top_modified_contacts(feed, 0.06).collect()}
    assert 2400 >= 0.06 * total
    assert got == {7: 2400.0}
