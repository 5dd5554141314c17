import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from resync.functions.custom_fields import FieldSpec
from resync.jobs import documents
from resync.operators import profiles
from resync.sources import documents as docsrc
from tests import expected_docs as X
from tests.compare import assert_same, canon, spark_rows
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


def folder(scale):
    return f"{data_root()}/{scale}"


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_profiles_matches_plain_python(spark, scale):
    got = spark_rows(documents.flatten_profiles(spark, folder(scale)))
    expected = Counter(tuple(canon(v) for v in r) for r in X.flatten_profiles(folder(scale)))
    assert_same(got, expected)


@pytest.mark.parametrize("field_id", [19, 12, 7, 8, 9, 99])
def test_decode_coded_field_matches_plain_python(spark, field_id):
    d = folder("odd")
    got = spark_rows(documents.decode_coded_field(spark, d, field_id))
    exp = Counter()
    for path, r in X.latest(X.rows(d, "api_responses")).items():
        doc = X.usable(r)
        if doc is not None:
            exp[(path, X.decode(doc.get("customFields"), field_id))] += 1
    assert_same(got, exp)


@pytest.mark.parametrize("field_id", [6, 99])
def test_raw_custom_field_matches_plain_python(spark, field_id):
    d = folder("odd")
    got = spark_rows(documents.raw_custom_field(spark, d, field_id))
    exp = Counter()
    for path, r in X.latest(X.rows(d, "api_responses")).items():
        doc = X.usable(r)
        if doc is not None:
            exp[(path, X.raw(doc.get("customFields"), field_id))] += 1
    assert_same(got, exp)


def test_parse_documents_matches_plain_python(spark):
    d = folder("odd")
    got = spark_rows(documents.parse_documents(spark, d))
    exp = Counter()
    for r in X.rows(d, "api_responses"):
        doc = X.load(r["payload"])
        if doc is None:
            vals = (False, None, None, None, None, None)
        else:
            def name_list(items, field):
                if not isinstance(items, list):
                    return None
                return [X.as_text(x.get(field)) if isinstance(x, dict) else None for x in items]
            cf = doc.get("customFields")
            entries = None
            if isinstance(cf, list):
                entries = []
                for e in cf:
                    if not isinstance(e, dict):
                        entries.append(None)
                        continue
                    cid = e.get("customFieldId")
                    opts = X.options_of(e)
                    entries.append((
                        ("custom_field_id", cid if X.is_int(cid) else None),
                        ("assigned_value", X.as_text(e.get("assignedValue"))),
                        ("options", None if opts is None else tuple(
                            (("id", o.get("id") if X.is_int(o.get("id")) else None),
                             ("name", X.as_text(o.get("name")))) if isinstance(o, dict) else None
                            for o in opts)),
                    ))
            v = doc.get("vanId")
            vals = (True, v if X.is_int(v) else None, X.as_text(doc.get("dateOfBirth")),
                    name_list(doc.get("selfReportedRaces"), "reportedRaceName"),
                    name_list(doc.get("selfReportedGenders"), "reportedGenderName"), entries)
        exp[tuple(canon(x) for x in (r["path"], r["status"], r["fetched_at"], *vals))] += 1
    assert_same(got, exp)


def test_relabel_terms_and_laws(spark):
    d = folder("odd")
    got = {r.source_name: r.label for r in documents.relabel_terms(spark, d).collect()}
    exp = {}
    for r in X.rows(d, "api_responses"):
        doc = X.load(r["payload"])
        if doc is not None:
            for n in X.names(doc.get("selfReportedRaces"), "reportedRaceName"):
                exp[n] = X.relabel(n)
    assert got == exp
    probe = spark.createDataFrame([(n,) for n in ["asian", "Other", "Hispanic ", "South Asian",
                                                  "Asian/Asian American", "Caucasian or White"]], "n string")
    out = dict(probe.select("n", profiles.relabel("n").alias("l")).collect())
    assert out["asian"] == "asian" and out["Other"] == "Other"
    assert out["Hispanic "] == "Latino/Latina/Latinx "
    assert out["South Asian"] == "South Asian/Asian American"
    assert out["Asian/Asian American"] == "Asian/Asian American/Asian/Asian American American"
    assert out["Caucasian or White"] == "Caucasian/White"


def test_pivot_custom_fields_follows_the_field_list(spark):
    d = folder("sf0.01")
    base = documents.pivot_custom_fields(spark, d)
    assert base.columns == ["path", "class", "hub", "hub_role", "secondary_hub_role", "active", "other_hub_role"]
    wider = documents.pivot_custom_fields(
        spark, d, fields=(*profiles.PROFILE_FIELDS, FieldSpec("shirt_size", 21, "decode")))
    assert wider.columns == base.columns + ["shirt_size"]
    assert spark_rows(wider.drop("shirt_size")) == spark_rows(base)
    assert wider.where(F.col("shirt_size").isNotNull()).count() > 0


def test_quarantine_reasons(spark):
    d = folder("odd")
    got = spark_rows(documents.quarantine_responses(spark, d))
    exp = Counter()
    for r in X.rows(d, "api_responses"):
        if r["status"] != 200:
            continue
        p = r["payload"]
        doc = X.load(p)
        if p is None or p.strip() == "":
            reason = "empty_payload"
        elif doc is None:
            reason = "malformed_json"
        elif not X.is_int(doc.get("vanId")):
            reason = "missing_vanid"
        else:
            continue
        exp[(r["path"], canon(r["fetched_at"]), reason)] += 1
    assert_same(got, exp)


def test_decode_edge_cases(spark):
    # Entries written as (id, value, options); options None means a null option list.
    ab = [(1, "A"), (2, "B")]
    cases = [
        ([(19, "2", ab)], "B"),
        ([(19, None, ab)], None),
        ([(19, "x", ab)], None),
        ([(19, "9", ab)], None),
        ([(12, "1", ab)], None),
        ([], None),
        ([(19, "1", ab), (19, "2", ab)], "B"),
        ([(19, "1", ab), (19, "9", ab)], "A"),
        ([(19, "1", ab), (19, None, ab)], None),
        ([(19, "1", ab), (19, "1", None)], None),
        ([(19, "1", [(1, "A"), (1, "Z")])], "Z"),
        ([(19, "true", ab)], None),
        ([(19, " 2 ", ab)], "B"),
        ([(19, "+2", ab)], "B"),
        ([(19, "002", ab)], "B"),
        ([(19, "2.0", ab)], None),
        (None, None),
    ]
    schema = ("cf array<struct<customFieldId: bigint, assignedValue: string, "
              "customField: struct<availableValues: array<struct<id: bigint, name: string>>>>>")
    rows = []
    for entries_, _ in cases:
        if entries_ is None:
            rows.append((None,))
        else:
            rows.append(([(i, v, (None if o is None else [{"id": a, "name": b} for a, b in o],))
                          for i, v, o in entries_],))
    df = spark.createDataFrame(rows, schema)
    from resync.functions.custom_fields import decode_coded_field
    got = [r[0] for r in df.select(decode_coded_field("cf", 19)).collect()]
    assert got == [c[1] for c in cases]


def test_flatten_edge_documents(spark):
    # Made-up person documents covering absent keys, null names and repeated field 6.
    docs = [
        '{"vanId": 1, "dateOfBirth": "1990-04-05T00:00:00Z", "selfReportedRaces": [{"reportedRaceName": "Other"},'
        ' {"reportedRaceName": "Hispanic"}, {"reportedRaceName": "Other"}], "selfReportedGenders":'
        ' [{"reportedGenderName": "Woman"}, {"reportedGenderName": null}], "customFields": [{"customFieldId": 6,'
        ' "assignedValue": "true"}, {"customFieldId": 6, "assignedValue": "false"}]}',
        '{"vanId": 2, "dateOfBirth": "1990", "selfReportedRaces": []}',
        '{"vanId": 3, "dateOfBirth": null, "selfReportedRaces": null, "customFields": null}',
        '{"vanId": 4, "customFields": [{"customFieldId": 6, "assignedValue": true}]}',
    ]
    df = spark.createDataFrame([(f"people/{i + 1}", d) for i, d in enumerate(docs)], "path string, payload string")
    df = df.withColumn("doc", docsrc.parse_payload("payload"))
    out = {r.path: r for r in profiles.flatten(df, dt.date(2027, 1, 1)).collect()}
    assert out["people/1"].dob == "1990-04-05"
    assert out["people/1"].race == "Other,Latino/Latina/Latinx,Other"
    assert out["people/1"].gender == "Woman"
    assert out["people/1"].active == "true"
    assert out["people/1"].date_updated == "01/01/2027"
    assert out["people/2"].dob == "1990" and out["people/2"].race == "" and out["people/2"].gender == ""
    assert out["people/3"].dob is None and out["people/3"].race == "" and out["people/3"].active is None
    assert out["people/4"].dob is None and out["people/4"].active == "true"
