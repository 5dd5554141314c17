"""Contact details and duplicate contacts; all documents and contacts are made up for the tests."""

import datetime as dt
import json
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import types as T

from resync.operators import details
from resync.operators.responses import usable_documents
from resync.plans.components import components
from resync.plans.newest import newest_documents
from resync.sources.tables import API_RESPONSES, CONTACT_EXTERNAL_IDS

DAY = dt.datetime(2026, 7, 1)


def response(path, day, **document):
    return (path, 200, json.dumps(document), None, DAY + dt.timedelta(days=day))


def test_sections_outlive_responses_without_them(spark):
    mail = lambda name: [{"email": name, "isPreferred": True, "subscriptionStatus": "S"}]
    rows = [
        response("people/1", 0, vanId=1, emails=mail("old@mail.example"), phones=[{"phoneNumber": " 55 "}, None]),
        response("people/1", 1, vanId=1, emails=mail("A@mail.example") * 2, phones=None),
        response("people/ext:x", 2, vanId=1, addresses=[{"addressLine1": "1 Elm", "addressLine2": "", "city": "Ek"}]),
        response("people/2", 0, vanId=2, emails=mail("gone@mail.example")),
        response("people/2", 1, vanId=2, emails=[]),
        response("people/3", 0, vanId=3, emails=mail("a@mail.example")),
        response("people/3", 0, vanId=3, emails=mail("b@mail.example")),
        response("people/4", 0, vanId="4", emails=mail("text-id@mail.example")),
        ("people/5", 200, '{"vanId": 5, "emails": [', None, DAY), ("people/6", 404, None, "gone", DAY),
    ]
    found = details.contact_details(spark.createDataFrame(rows * 2, API_RESPONSES)).collect()
    assert sorted(tuple(r)[:-1] for r in found if r.section != "phones") == [
        (1, "addresses", 1, "1 Elm, Ek", None, None),
        (1, "emails", 1, "A@mail.example", True, "S"), (1, "emails", 2, "A@mail.example", True, "S"),
        (3, "emails", 1, "b@mail.example", True, "S")]
    assert [(r.position, r.value) for r in sorted(found) if r.section == "phones"] == [(1, " 55 "), (2, None)]
    assert {r.fetched_at for r in found if r.section == "phones"} == {DAY}


def test_identifying_values_compare_normalised(spark):
    ids = spark.createDataFrame([(1, " EXT", "a", DAY), (2, "ext", "a", DAY), (2, "ext", "", DAY)], CONTACT_EXTERNAL_IDS)
    documents = spark.createDataFrame([
        response("people/1", 0, vanId=1, emails=[{"email": " Ann@Mail.example"}, {"email": None}], phones=None),
        response("people/2", 0, vanId=2, phones=[{"phoneNumber": "+1 (55) 5"}, {"phoneNumber": "none"}]),
    ], API_RESPONSES)
    assert sorted(map(tuple, details.identifying_values(ids, documents).collect())) == [
        ("emails", "ann@mail.example", 1), ("id ext", "a", 1), ("id ext", "a", 2), ("phones", "1555", 2)]


def test_newest_documents_are_those_of_the_latest_payloads(spark):
    rows = [
        response("people/1", 0, vanId=1, note="b"), response("people/1", 0, vanId=9, note="a"),
        response("people/2", 0, vanId=2), response("people/2", 0, vanId=2, note="same values"),
        response("people/3", 0, vanId=3), ("people/3", 404, None, "gone", DAY + dt.timedelta(days=1)),
        ("people/4", 200, "{broken", None, DAY), response("people/4", 0, vanId=4),
        response(None, 0, vanId=5), response(None, 0, vanId=6), ("people/7", None, '{"vanId": 7}', None, None),
    ]
    responses = spark.createDataFrame(rows * 2, API_RESPONSES)
    schema = T.StructType([T.StructField("vanId", T.LongType())])
    found = newest_documents(responses, schema)
    whole = usable_documents(responses).select("path", "fetched_at", "doc.vanId").collect()
    assert Counter(map(tuple, found.select("path", "fetched_at", "doc.vanId").collect())) == Counter(map(tuple, whole))


def test_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["emails", "phones"]), str(rng.randrange(150)), rng.randrange(300)) for _ in range(260)]
    rows += [("phones", "office", v) for v in range(5)] + [("phones", "home", v) for v in range(200, 204)]
    held = {}
    for kind, value, vanid in rows:
        held.setdefault((kind, value), set()).add(vanid)
    group = {v: v for _, _, v in rows}
    for vanids in held.values():
        for a, b in combinations(vanids, 2) if len(vanids) <= 4 else ():
            low, high = sorted((group[a], group[b]))
            group = {v: low if g == high else g for v, g in group.items()}
    want = {v: g for v, g in group.items() if list(group.values()).count(g) > 1}
    links = details.shared_value_links(spark.createDataFrame(rows * 2, "kind string, value string, vanid long"), 4)
    found = components(links).collect()
    assert len(found) == len(want)
    assert {r.id: r.component for r in found} == want
