from pyspark.sql import functions as F

from resync.jobs import monitoring
from resync.operators import identity
from resync.plans.workspace import new_workspace
from tests.conftest import tables

SF = tables("sf0.01")


def walk(edges, k):
    seen, hops = {k}, 0
    while k in edges:
        k = edges[k]
        hops += 1
        if k in seen:
            return None, None
        seen.add(k)
    return k, hops


def test_chains_cycles_and_long_walks(spark):
    edges = {1: 2, 2: 3, 3: 4, 10: 11, 11: 10, 12: 10, 20: 21}
    edges.update({100 + i: 101 + i for i in range(40)})
    df = spark.createDataFrame(list(edges.items()), "requested_vanid bigint, document_vanid bigint")
    got = {r.requested_vanid: (r.survivor_vanid, r.hops)
           for r in identity.resolve_chains(spark, df, new_workspace(spark, "chains")).collect()}
    assert got == {k: walk(edges, k) for k in edges}
    assert got[1] == (4, 3) and got[10] == (None, None) and got[12] == (None, None) and got[100] == (140, 40)


def test_contact_with_two_edges_keeps_the_latest_fetch(spark):
    # Made-up edges: contact 1 is named by two lookup paths whose documents disagree.
    rows = [(1, 2, "2026-07-01 00:00:00"), (1, 3, "2026-08-01 00:00:00"), (3, 4, "2026-07-01 00:00:00"),
            (5, 6, "2026-07-01 00:00:00"), (5, 7, "2026-07-01 00:00:00")]
    df = (spark.createDataFrame(rows, "requested_vanid bigint, document_vanid bigint, fetched_at string")
               .withColumn("fetched_at", F.to_timestamp_ntz("fetched_at")))
    got = {r.requested_vanid: (r.survivor_vanid, r.hops)
           for r in identity.resolve_chains(spark, df, new_workspace(spark, "chains")).collect()}
    assert got == {1: (4, 2), 3: (4, 1), 5: (7, 1)}


def test_resolve_merged_vanids_matches_a_plain_walk(spark):
    edges = {r.requested_vanid: r.document_vanid for r in monitoring.vanid_mismatch_report(spark, SF).collect()}
    got = {r.requested_vanid: (r.survivor_vanid, r.hops) for r in monitoring.resolve_merged_vanids(spark, SF).collect()}
    assert got == {k: walk(edges, k) for k in edges}
    survivors = {s for s, _ in got.values() if s is not None}
    assert not survivors & set(edges)


def test_external_ids_resolution(spark):
    conflicts = monitoring.external_id_conflicts(spark, SF)
    assert conflicts.where(F.col("holders") < 2).count() == 0
    assert conflicts.where(F.size("vanids") != F.col("holders")).count() == 0
    res = monitoring.resolve_external_ids(spark, SF)
    assert res.where(F.col("agrees").isNotNull() & (F.col("vanid").isNull() | F.col("document_vanid").isNull())).count() == 0
    assert res.groupBy("path", "vanid").count().where("count > 1").count() == 0
