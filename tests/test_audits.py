"""Audit and snapshot jobs checked against plain-Python readings of the documents."""

import datetime as dt
import json
from collections import Counter

import pytest

from resync.jobs import documents, history, monitoring, sync
from resync.operators import audits
from resync.sources.tables import API_RESPONSES
from tests import expected_docs as X
from tests.compare import assert_same, canon, spark_rows
from tests.conftest import data_root

CODED = (19, 12, 7, 8, 9)


def folder(scale):
    return f"{data_root()}/{scale}"


def usable_latest(d):
    for path, r in X.latest(X.rows(d, "api_responses")).items():
        doc = X.usable(r)
        if doc is not None:
            yield path, doc


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unknown_code_audit(spark, scale):
    d = folder(scale)
    exp = Counter()
    for path, doc in usable_latest(d):
        cf = doc.get("customFields")
        if not isinstance(cf, list):
            continue
        for pos, e in enumerate(cf, start=1):
            if not isinstance(e, dict) or not X.is_int(e.get("customFieldId")) or e["customFieldId"] not in CODED:
                continue
            value = X.as_text(e.get("assignedValue"))
            code, opts = X.code_of(e.get("assignedValue")), X.options_of(e)
            if value is None:
                reason = "null_value"
            elif code is None:
                reason = "not_integer"
            elif opts is None:
                reason = "null_options"
            elif not any(isinstance(o, dict) and X.is_int(o.get("id")) and o["id"] == code for o in opts):
                reason = "unknown_code"
            else:
                continue
            exp[(path, pos, e["customFieldId"], value, reason)] += 1
    assert_same(spark_rows(monitoring.unknown_code_audit(spark, d)), exp)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_option_drift(spark, scale):
    d = folder(scale)
    catalog = {r["custom_field_id"]: r["available_values"] for r in X.rows(d, "custom_fields_catalog")
               if r["available_values"] is not None}
    found = {}
    for path, doc in usable_latest(d):
        for e in doc.get("customFields") or []:
            if not isinstance(e, dict) or e.get("customFieldId") not in catalog:
                continue
            opts = X.options_of(e)
            if opts is None:
                continue
            cat = catalog[e["customFieldId"]]
            cat_names = {c["id"]: c["name"] for c in cat}
            doc_ids = set()
            for o in opts:
                oid, name = o.get("id"), X.as_text(o.get("name"))
                doc_ids.add(oid)
                if oid in cat_names:
                    if name != cat_names[oid]:
                        found.setdefault((e["customFieldId"], oid, "renamed", name, cat_names[oid]), set()).add(path)
                else:
                    found.setdefault((e["customFieldId"], oid, "extra_in_document", name, None), set()).add(path)
            for c in cat:
                if c["id"] not in doc_ids:
                    found.setdefault((e["customFieldId"], c["id"], "missing_in_document", None, c["name"]),
                                     set()).add(path)
    exp = Counter({(*k, len(v)): 1 for k, v in found.items()})
    assert_same(spark_rows(monitoring.catalog_option_drift(spark, d)), exp)


def test_option_lists_are_parsed_once_and_count_a_document_once(spark):
    entry = lambda *options: {"customFieldId": 7, "customField": {"availableValues": [{"id": i, "name": n} for i, n in options]}}
    shown = [[entry((1, "a"), (3, "c")), entry((3, "c"), (1, "b"))], [entry((1, "a"), (3, "c"))], [entry((1, "a"), (2, "b"))]]
    responses = spark.createDataFrame([
        (f"people/{i}", 200, json.dumps({"vanId": i, "customFields": e}), None, dt.datetime(2026, 1, 1))
        for i, e in enumerate(shown)], API_RESPONSES)  # made up for this test
    catalog = spark.createDataFrame([(7, [(1, "a"), (2, "b")])],
                                    "custom_field_id long, available_values array<struct<id:long,name:string>>")
    found = audits.catalog_option_drift(responses, catalog)
    assert sorted(found.collect(), key=lambda r: r.option_id) == [
        (7, 1, "renamed", "b", "a", 1), (7, 2, "missing_in_document", None, "b", 2), (7, 3, "extra_in_document", "c", None, 2)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_join_relabelled(spark):
    d = folder("odd")
    exp = Counter()
    for path, doc in usable_latest(d):
        exp[(path, ",".join(X.relabel(n) for n in X.names(doc.get("selfReportedRaces"), "reportedRaceName")),
             ",".join(X.names(doc.get("selfReportedGenders"), "reportedGenderName")))] += 1
    assert_same(spark_rows(documents.join_relabelled(spark, d)), exp)


def test_append_history_is_prior_rows_plus_batch(spark):
    d = folder("odd")
    prior = Counter(tuple(canon(r[c]) for c in X.HISTORY) for r in X.rows(d, "profile_history"))
    batch = Counter(tuple(canon(v) for v in row[1:]) for row in X.flatten_profiles(d))
    assert_same(spark_rows(sync.append_history(spark, d)), prior + batch)


def test_upsert_snapshot_replaces_and_inserts(spark):
    d = folder("odd")
    current = {r.vanid: tuple(canon(x) for x in r) for r in history.latest_profiles(spark, d).collect()}
    by_vanid = {}
    for row in X.flatten_profiles(d):
        path, vanid = row[0], row[1]
        best = by_vanid.get(vanid)
        native = path == f"people/{vanid}"
        key = (native, path)
        if best is None or key > best[0]:
            by_vanid[vanid] = (key, row[1:])
    merged = dict(current)
    for vanid, (_, row) in by_vanid.items():
        merged[vanid] = tuple(canon(v) for v in row) + ("2027-01-01",)
    got = spark_rows(history.upsert_profile_snapshot(spark, d))
    assert_same(got, Counter(merged.values()))
    assert sum(got.values()) == len(merged)


def test_retry_transient_errors_rewrites_the_ledger(spark, tmp_path):
    from pyspark.sql import functions as F

    from resync.sources.tables import read_table
    d = folder("odd")
    target = str(tmp_path / "ledger")
    released = monitoring.retry_transient_errors(spark, d, target=target)
    kept = spark.read.parquet(target)
    ledger = read_table(spark, d, "sync_errors")
    released_keys = {r.vanid for r in released.collect()}
    assert not released_keys & {r.vanid for r in kept.collect()}
    assert kept.count() + released.agg(F.sum("entries")).first()[0] == ledger.count()
    assert kept.where(F.col("vanid").isNull()).count() == ledger.where(F.col("vanid").isNull()).count()
