"""Fetching person documents from the CRM API, partition by partition.

The selected keys become request rows (path and ``$expand`` list); requests
are spread over a bounded number of partitions, and each partition opens one
client, fetches its requests and yields landed response rows with the same
layout as ``api_responses``.  The partition count bounds the load put on
the API.  HTTP failures become rows (status and error text); transport
failures fail the task so that Spark retries it, and a retried task's
output replaces the failed attempt's when written through a file sink.
"""

from __future__ import annotations

import base64
import datetime as dt
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resync.plans.workspace import is_committed
from resync.sources.tables import API_RESPONSES

LANDED_SCHEMA = API_RESPONSES


class Fetcher:
    """One client per partition: ``fetch(path, expand) -> (status, payload, error)``."""

    def fetch(self, path: str, expand: str) -> tuple[int, str | None, str | None]:
        raise NotImplementedError

    def close(self) -> None:
        pass


@dataclass
class HttpFetcher(Fetcher):
    """GET ``<base_url>/<path>?$expand=<sections>`` with basic authentication.

    Statuses 429 and 5xx are retried with exponential back-off up to
    ``retries`` times; the last answer is landed.  Error text follows the
    ``<status> <Client|Server> Error: <reason> for url: <url>`` form the
    ledger stores.
    """

    base_url: str
    username: str
    api_key: str
    timeout: float = 30.0
    retries: int = 3
    backoff: float = 1.0

    def fetch(self, path: str, expand: str) -> tuple[int, str | None, str | None]:
        query = urllib.parse.urlencode({"$expand": expand}, safe=",$")
        url = f"{self.base_url.rstrip('/')}/{path}?{query}"
        token = base64.b64encode(f"{self.username}:{self.api_key}".encode()).decode()
        req = urllib.request.Request(url, headers={"Authorization": f"Basic {token}",
                                                   "Accept": "application/json"})
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8"), None
            except urllib.error.HTTPError as e:
                if (e.code == 429 or e.code >= 500) and attempt < self.retries:
                    time.sleep(self.backoff * (2 ** attempt))
                    continue
                kind = "Client" if e.code < 500 else "Server"
                return e.code, None, f"{e.code} {kind} Error: {e.reason} for url: {url}"
        raise AssertionError("unreachable")


def _fetch_partitions(make_fetcher: Callable[[], Fetcher]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = make_fetcher()
        try:
            for b in batches:
                out = {"path": [], "status": [], "payload": [], "error": [], "fetched_at": []}
                for path, expand in zip(b["path"], b["expand"]):
                    status, payload, error = client.fetch(path, expand)
                    out["path"].append(path)
                    out["status"].append(status)
                    out["payload"].append(payload)
                    out["error"].append(error)
                    out["fetched_at"].append(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                yield pd.DataFrame(out).astype({"status": "int32"})
        finally:
            client.close()
    return run


def fetch_documents(requests: DataFrame, make_fetcher: Callable[[], Fetcher], partitions: int = 8) -> DataFrame:
    """Land one response row per request (``path``, ``expand``) using per-partition clients.

    ``make_fetcher`` is called once per partition on the executor, so
    clients (connections, credentials) are never shipped or shared.
    """
    spread = requests.select("path", "expand").repartition(partitions, "path")
    return spread.mapInPandas(_fetch_partitions(make_fetcher), LANDED_SCHEMA)


def fetcher_from_conf(conf: dict[str, str]) -> Callable[[], Fetcher]:
    """An HTTP fetcher factory from settings, or an error if no endpoint is set.

    Settings: ``resync.crm.url``, ``resync.crm.user``, ``resync.crm.key``.
    """
    url = conf.get("resync.crm.url")
    if not url:
        raise ValueError("set resync.crm.url to the endpoint of the CRM API")
    user, key = conf.get("resync.crm.user", ""), conf.get("resync.crm.key", "")
    return lambda: HttpFetcher(url, user, key)


def land_documents(spark: SparkSession, requests: DataFrame, make_fetcher: Callable[[], Fetcher], target: str,
                   portions: int = 16, partitions: int = 8) -> DataFrame:
    """Fetch all requests into ``target``, portion by portion, and return the landed rows.

    The requests are fixed first.  A fetch started again with the same target asks only for
    portions that did not commit, so a failure costs one portion of requests at most.
    """
    fixed = os.path.join(target, "requests")
    if not is_committed(spark, fixed):
        requests.select("path", "expand").write.mode("overwrite").parquet(fixed)
    for portion in range(portions):
        folder = os.path.join(target, f"landed-{portion:05d}")
        if not is_committed(spark, folder):
            mine = spark.read.parquet(fixed).where(F.pmod(F.xxhash64("path"), F.lit(portions)) == portion)
            fetch_documents(mine, make_fetcher, partitions).write.mode("overwrite").parquet(folder)
    return spark.read.schema(LANDED_SCHEMA).parquet(os.path.join(target, "landed-*"))
