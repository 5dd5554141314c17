"""Plan checks: the profile work stays in the JVM and scans read only what they need."""

import datetime as dt

from resync.jobs import documents, history, selection
from resync.plans.fetch import Fetcher, fetch_documents
from tests.conftest import tables

SF = tables("sf0.01")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_and_selection_plans(spark):
    flat = physical(documents.flatten_profiles(spark, SF, dt.date(2027, 1, 1)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert bad not in flat
    assert "WindowGroupLimit" in flat
    stale = physical(selection.stale_keys(spark, SF))
    assert "ReadSchema: struct<vanid:bigint,datemodified:timestamp_ntz>" in stale
    assert "ReadSchema: struct<vanid:bigint,date_updated:string>" in stale
    assert "PushedFilters: [IsNotNull(vanid)]" in stale


def test_report_plans_stay_in_the_jvm_and_prune_scans(spark):
    lag = physical(history.sync_lag_by_committee(spark, SF))
    forecast = physical(history.backlog_drain_forecast(spark, SF))
    hubs = physical(history.hub_transfers(spark, SF))
    for plan in (lag, forecast, hubs):
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan
    assert "ReadSchema: struct<vanid:bigint,committee_id:bigint>" in lag
    assert "ReadSchema: struct<vanid:bigint,datemodified:timestamp_ntz>" in forecast
    assert "WindowGroupLimit" in hubs


class MadeUpCrm(Fetcher):
    """Answers every lookup with a short document made up for the test."""

    def fetch(self, path, expand):
        return 200, f'{{"vanId": {path.rpartition("/")[2]}}}', None


def test_fetch_lands_one_row_per_request(spark):
    requests = spark.createDataFrame([(f"people/{i}", "x") for i in range(5)], "path string, expand string")
    found = fetch_documents(requests, lambda: MadeUpCrm(), partitions=2).collect()
    assert {r.path: r.payload for r in found} == {f"people/{i}": f'{{"vanId": {i}}}' for i in range(5)}
