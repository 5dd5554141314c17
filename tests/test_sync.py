import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from resync.jobs import selection, sync as jobs
from resync.plans.workspace import new_workspace
from resync.sources import sinks
from resync.sources.tables import HISTORY_COLUMNS, PROFILE_HISTORY, read_table
from tests.compare import spark_rows
from tests.conftest import tables

SF = tables("sf0.01")


def fresh_targets(spark, name):
    return jobs.sync_targets(spark, SF, name)


def state_of(spark, targets):
    return (spark_rows(sinks.read_history(spark, targets.history)),
            spark_rows(sinks.read_ledger(spark, targets.ledger)))


@pytest.fixture(scope="module")
def uninterrupted(spark):
    targets = fresh_targets(spark, "uninterrupted-run")
    result = jobs.sync_run(spark, SF, targets).run()
    return spark_rows(result), state_of(spark, targets), targets


def test_run_invariants(spark, uninterrupted):
    result, (hist, ledger), targets = uninterrupted
    outcomes = Counter(r[1] for r in result.elements())
    assert outcomes["enriched"] + outcomes["error"] == sum(result.values())
    assert Counter((r[0],) for r in result.elements()) == spark_rows(selection.stale_keys(spark, SF))
    base_hist = spark_rows(read_table(spark, SF, "profile_history"))
    base_ledger = spark_rows(read_table(spark, SF, "sync_errors"))
    assert sum(hist.values()) == sum(base_hist.values()) + outcomes["enriched"]
    assert sum(ledger.values()) == sum(base_ledger.values()) + outcomes["error"]
    assert all(r[2] is None for r in result if r[1] == "enriched")
    assert all(r[2] is not None and len(r[2]) <= 999 for r in result if r[1] == "error")


@pytest.mark.parametrize("stop_after", ["selection", "staged", "history_cut", "history", "ledger_cut"])
def test_restart_has_the_effect_of_one_run(spark, uninterrupted, stop_after):
    expected_result, expected_state, _ = uninterrupted
    targets = fresh_targets(spark, f"restart-{stop_after}")
    run = jobs.sync_run(spark, SF, targets)
    run.staged_selection()
    if stop_after != "selection":
        run.stage()
    if stop_after == "history_cut":
        run.history_rows().limit(5).write.parquet(os.path.join(run.history_batch, "cut-short"))
    if stop_after in ("history", "ledger_cut"):
        run.append_history()
    if stop_after == "ledger_cut":
        run.error_rows().limit(2).write.parquet(os.path.join(run.ledger_batch, "cut-short"))
    restarted = jobs.resume_sync(spark, SF, targets)
    assert spark_rows(restarted) == expected_result
    assert state_of(spark, targets) == expected_state


def test_first_sync_attempts_every_contact_once_in_small_runs(spark):
    contacts = [r.vanid for r in read_table(spark, SF, "contact_feed").where("vanid IS NOT NULL")
                .select("vanid").distinct().collect()]
    found = jobs.first_sync(spark, SF, cap=len(contacts) // 3).collect()
    # Some documents belong to a contact that a later run has yet to look up.
    assert any(r.vanid is not None and r.vanid > r.requested_vanid for r in found)
    assert sorted(r.requested_vanid for r in found) == sorted(contacts)


def test_csv_round_trip_keeps_empty_null_and_awkward_text(spark, tmp_path):
    # Made-up profile rows whose text exercises quoting.
    rows = [
        (1, None, "", "Woman", 'said "hi", left', "line one\nline two", "São Verdelo Hub", None, "true",
         "01/01/2027", "\\N-looking? no"),
        (2, "1990-01-01", "Asian/Asian American,Other", "", None, None, None, None, None, "01/01/2027", ""),
        (3, " 1990", "Hispanic ", "  Woman", None, None, None, None, " true ", "01/01/2027", "\t"),
    ]
    df = spark.createDataFrame(rows, PROFILE_HISTORY)
    folder = str(tmp_path / "csv")
    sinks.write_csv(df, folder)
    back = sinks.read_csv(spark, folder, PROFILE_HISTORY)
    assert spark_rows(back) == spark_rows(df)
    assert open(os.path.join(folder, [f for f in os.listdir(folder) if f.endswith(".csv")][0]),
                encoding="utf-8").readline().startswith("vanid,dob,race")


def test_export_returns_the_appended_history_rows(spark):
    targets = fresh_targets(spark, "export")
    run = jobs.sync_run(spark, SF, targets)
    run.run()
    exported = sinks.read_csv(spark, os.path.join(targets.csv, run.run_id, "history"), PROFILE_HISTORY)
    appended = spark.read.parquet(run.history_batch)
    assert spark_rows(exported) == spark_rows(appended)
    errors = spark.read.options(header="true").csv(os.path.join(targets.csv, run.run_id, "errors"))
    assert errors.columns == ["vanid", "error"]


def test_append_keeps_duplicates_and_empty_batch_keeps_schema(spark):
    target = os.path.join(new_workspace(spark, "append-test"), "history")
    batch = read_table(spark, SF, "profile_history").limit(10)
    sinks.append_once(spark, batch, target, "a", PROFILE_HISTORY)
    sinks.append_once(spark, batch, target, "b", PROFILE_HISTORY)
    sinks.append_once(spark, spark.createDataFrame([], PROFILE_HISTORY), target, "empty", PROFILE_HISTORY)
    back = sinks.read_history(spark, target)
    assert back.count() == 20 and back.columns == HISTORY_COLUMNS
    assert spark.read.parquet(sinks.batch_folder(target, "empty")).columns == HISTORY_COLUMNS


def test_evolving_append_adds_columns_and_rejects_conflicts(spark):
    target = os.path.join(new_workspace(spark, "evolve-test"), "narrow")
    narrow = read_table(spark, SF, "profile_history").select("vanid", "dob", "race", "active", "date_updated")
    sinks.append_once(spark, narrow, target, "initial")
    batch = read_table(spark, SF, "profile_history").limit(7)
    out = jobs.append_evolving(spark, target, batch)
    assert out.columns == HISTORY_COLUMNS
    assert out.count() == narrow.count() + 7
    assert out.where(F.col("gender").isNotNull()).count() <= 7
    bad = batch.withColumn("race", F.lit(1))
    local = target.removeprefix("file:")
    before = sorted(os.listdir(local))
    with pytest.raises(sinks.SchemaConflict):
        sinks.evolve_and_append(spark, bad, target, "bad")
    assert sorted(os.listdir(local)) == before


def test_bucketed_history_aggregates_without_shuffle(spark):
    df = jobs.append_by_key(spark, SF)
    plan_text = df.groupBy("vanid").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan_text
    expected = jobs.append_history(spark, SF)
    assert spark_rows(df) == spark_rows(expected)


def test_requests_and_expansions(spark):
    reqs = jobs.plan_requests(spark, SF)
    assert reqs.where(F.col("id_type").isNull() & ~F.col("path").rlike("^people/")).count() == 0
    assert reqs.where(F.col("id_type") != F.lower(F.trim("id_type"))).count() == 0
    full = jobs.restrict_expansions(spark, SF, db_code=1).select("expand").distinct().collect()
    voter = jobs.restrict_expansions(spark, SF, db_code=0).select("expand").distinct().collect()
    assert len(full) == 1 and len(voter) == 1
    assert full[0].expand.split(",")[:3] == ["contributionHistory", "addresses", "phones"]
    assert "recordedAddresses" in full[0].expand
    assert not {"codes", "contributionHistory", "organizationRoles"} & set(voter[0].expand.split(","))
    assert len(full[0].expand.split(",")) == 19 and len(voter[0].expand.split(",")) == 16


def test_route_errors_cut_long_text(spark):
    # A made-up server error page longer than the ledger keeps.
    long_error = "500 Server Error: " + "x" * 1200
    df = spark.createDataFrame(
        [("people/42", 500, None, long_error, dt.datetime(2026, 6, 1)),
         ("people/ext:X42", 200, '{"vanId": 42}', None, dt.datetime(2026, 6, 1))],
        "path string, status int, payload string, error string, fetched_at timestamp_ntz")
    from resync.operators.responses import route_errors
    out = {r.path: r for r in route_errors(df).collect()}
    assert len(out["people/42"].error) == 999 and out["people/42"].vanid == 42 and not out["people/42"].ok
    assert out["people/ext:X42"].ok and out["people/ext:X42"].vanid == 42


def test_fetch_lands_one_row_per_request(spark):
    from resync.plans.fetch import Fetcher, fetch_documents

    class Fake(Fetcher):
        # An in-process stand-in for the CRM: even ids answer, odd ids are not found.
        def fetch(self, path, expand):
            k = int(path.split("/")[1])
            if k % 2 == 0:
                return 200, '{"vanId": %d}' % k, None
            return 404, None, f"404 Client Error: Not Found for url: {path}"

    reqs = spark.createDataFrame([(f"people/{k}", "customFields") for k in range(40)], "path string, expand string")
    landed = fetch_documents(reqs, Fake, partitions=4).collect()
    assert sorted(r.path for r in landed) == sorted(f"people/{k}" for k in range(40))
    assert all((r.status == 200) == (int(r.path.split("/")[1]) % 2 == 0) for r in landed)
    assert all(r.fetched_at is not None for r in landed)
