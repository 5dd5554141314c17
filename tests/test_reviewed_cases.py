"""Cases that once went wrong; all rows are made up for the tests."""

import datetime as dt
import io
import os
import urllib.error

import pytest
from pyspark.sql import functions as F

from resync.functions.text import normalise_id_type, normalise_label
from resync.operators.responses import usable_documents
from resync.operators.selection import needs_refresh
from resync.plans import fetch
from resync.sources import sinks
from resync.sources.documents import document_vanid, is_json_object, parse_payload
from resync.sources.tables import PROFILE_HISTORY, SYNC_ERRORS

RESPONSE = "path string, status int, payload string, error string, fetched_at timestamp_ntz"


def test_synced_contact_without_change_time_is_up_to_date(spark):
    rows = spark.sql("SELECT cast(NULL AS timestamp_ntz) AS max_datemodified, date'2026-01-01' AS last_sync")
    assert rows.select(needs_refresh()).first()[0] is False


@pytest.mark.parametrize("payload, good", [
    ('{"vanId": 5}', True), ('{"vanId": 5} trailing', False), ("{'vanId': 5}", False),
    ('{"vanId": 5},{"vanId": 6}', False), ("[5]", False), ("{", False), (None, False)])
def test_only_one_json_object_is_a_document(spark, payload, good):
    row = spark.createDataFrame([(payload,)], "p string").select(
        F.coalesce(is_json_object("p"), F.lit(False)), document_vanid(parse_payload("p"))).first()
    assert (row[0], row[1] == 5) == (good, good)


def test_documents_are_parsed_once(spark):
    plan = usable_documents(spark.createDataFrame([], RESPONSE))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_any_white_space_around_labels_is_dropped(spark):
    row = spark.createDataFrame([("\text\n",)], "v string").select(normalise_id_type("v"), normalise_label("v")).first()
    assert tuple(row) == ("ext", "ext")


def test_csv_keeps_text_that_looks_like_null(spark, tmp_path):
    rows = [(1, "\\N"), (2, None), (3, ""), (4, "\\\\x")]
    sinks.write_csv(spark.createDataFrame(rows, SYNC_ERRORS), str(tmp_path / "c"))
    assert sorted(map(tuple, sinks.read_csv(spark, str(tmp_path / "c"), SYNC_ERRORS).collect())) == rows


def test_type_conflict_with_a_column_added_later_is_rejected(spark, tmp_path):
    table = str(tmp_path / "t")
    sinks.append_batch(spark.createDataFrame([(1,)], "vanid long"), table, "a")
    sinks.evolve_and_append(spark, spark.createDataFrame([(2, "x")], "vanid long, race string"), table, "b")
    with pytest.raises(sinks.SchemaConflict):
        sinks.evolve_and_append(spark, spark.createDataFrame([(3, 7)], "vanid long, race int"), table, "c")
    assert sinks.read_evolved(spark, table, PROFILE_HISTORY).count() == 2


def test_http_fetcher_retries_and_reports_errors(monkeypatch):
    asked = []

    def refuse(request, timeout):
        asked.append(request.full_url)
        code = 503 if len(asked) < 3 else 404
        raise urllib.error.HTTPError(request.full_url, code, "Gone", {}, io.BytesIO())

    monkeypatch.setattr(fetch.urllib.request, "urlopen", refuse)
    monkeypatch.setattr(fetch.time, "sleep", lambda seconds: None)
    status, payload, error = fetch.HttpFetcher("https://crm.example/v4/", "u", "k").fetch("people/1", "customFields")
    assert (status, payload, len(asked)) == (404, None, 3)
    assert error.startswith("404 Client Error: Gone for url: https://crm.example/v4/people/1?")


def test_fetch_needs_an_endpoint():
    with pytest.raises(ValueError, match="resync.crm.url"):
        fetch.fetcher_from_conf({})
