"""Sync runs and the sinks they write, as ready-made jobs.

Each job copies the existing history and ledger into fresh target tables in
a workspace under the session's checkpoint folder, then runs there; the
input tables are never modified.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resync.functions.custom_fields import PROFILE_FIELDS, FieldSpec
from resync.functions.paths import native_path
from resync.functions.text import DEFAULT_EXPANSIONS, SYNC_EXPANSIONS, VOTER_FILE_UNAVAILABLE, cut_error
from resync.jobs import DEFAULT_RUN_DATE
from resync.operators import profiles
from resync.operators.requests import (expand_text, plan_requests as plan_requests_op, requests_by_external_id,
                                       restricted_expansions)
from resync.operators.responses import latest_responses
from resync.operators.selection import DEFAULT_CAP, exclude_failed, stale_keys as stale_keys_op
from resync.plans import purge, sync as plan
from resync.plans.fetch import Fetcher, fetcher_from_conf, land_documents
from resync.plans.workspace import new_workspace
from resync.sources import sinks
from resync.sources.tables import HISTORY_COLUMNS, PROFILE_HISTORY, SYNC_ERRORS, read_table, source_query as run_sql


def sync_targets(spark: SparkSession, tables_dir: str, name: str) -> plan.SyncTargets:
    """Fresh targets seeded with copies of the existing history and ledger."""
    ws = new_workspace(spark, name)
    targets = plan.SyncTargets(history=os.path.join(ws, "history"), ledger=os.path.join(ws, "ledger"),
                               state=os.path.join(ws, "state"), csv=os.path.join(ws, "csv"))
    plan.seed_targets(spark, read_table(spark, tables_dir, "profile_history"),
                      read_table(spark, tables_dir, "sync_errors"), targets)
    return targets


def sync_run(spark: SparkSession, tables_dir: str, targets: plan.SyncTargets,
             run_date: dt.date = DEFAULT_RUN_DATE, cap: int | None = DEFAULT_CAP,
             run_id: str | None = None) -> plan.SyncRun:
    """A sync run over the feed and responses of ``tables_dir`` into ``targets``."""
    return plan.SyncRun(spark, read_table(spark, tables_dir, "contact_feed"),
                        read_table(spark, tables_dir, "api_responses"), targets, run_date, cap, run_id)


def incremental_sync(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                     cap: int | None = DEFAULT_CAP) -> DataFrame:
    """One sync run: ``vanid, outcome, error`` for every selected key."""
    targets = sync_targets(spark, tables_dir, "incremental_sync")
    return sync_run(spark, tables_dir, targets, run_date, cap).run()


def resume_sync(spark: SparkSession, tables_dir: str, targets: plan.SyncTargets,
                run_date: dt.date = DEFAULT_RUN_DATE, cap: int | None = DEFAULT_CAP,
                run_id: str | None = None) -> DataFrame:
    """Finish a run that stopped part-way, or run it if it never started.

    The run's staged selection and lookups are reused, so keys the partial
    writes made look fresh are still handled, and only the appends that did
    not commit are (re)done.
    """
    return sync_run(spark, tables_dir, targets, run_date, cap, run_id).run()


def run_counts(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
               cap: int | None = DEFAULT_CAP) -> DataFrame:
    """``selected, enriched, errors`` of one sync run."""
    targets = sync_targets(spark, tables_dir, "run_counts")
    run = sync_run(spark, tables_dir, targets, run_date, cap)
    run.run()
    return run.counts()


def export_sync_csv(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                    cap: int | None = DEFAULT_CAP) -> DataFrame:
    """Run a sync, write CSV copies of both batches, and read the history copy back."""
    targets = sync_targets(spark, tables_dir, "export_sync_csv")
    run = sync_run(spark, tables_dir, targets, run_date, cap)
    run.run()
    return sinks.read_csv(spark, os.path.join(targets.csv, run.run_id, "history"), PROFILE_HISTORY)


def drain_backlog(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                  cap: int = DEFAULT_CAP) -> DataFrame:
    """Capped sync rounds until no stale contact is left to attempt."""
    targets = sync_targets(spark, tables_dir, "drain_backlog")
    return plan.drain_backlog(spark, read_table(spark, tables_dir, "contact_feed"),
                              read_table(spark, tables_dir, "api_responses"), targets, run_date, cap)


def append_history(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Append flattened profiles to a copy of the history; return the whole table after it."""
    target = os.path.join(new_workspace(spark, "append_history"), "history")
    sinks.append_once(spark, read_table(spark, tables_dir, "profile_history"), target, "initial", PROFILE_HISTORY)
    batch = profiles.flatten_profiles(read_table(spark, tables_dir, "api_responses"), run_date).drop("path")
    sinks.append_once(spark, batch, target, f"sync-{run_date.isoformat()}", PROFILE_HISTORY)
    return sinks.read_history(spark, target)


def first_sync(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
               cap: int = DEFAULT_CAP) -> DataFrame:
    """Begin with an empty warehouse and sync every contact of the feed, in capped runs.

    One row per contact: the requested id, the outcome, and its row in the new history.
    """
    root = new_workspace(spark, "first_sync")
    targets = plan.SyncTargets(*(os.path.join(root, name) for name in ("history", "ledger", "state")))
    sinks.init_target(spark, targets.history, PROFILE_HISTORY)
    sinks.init_target(spark, targets.ledger, SYNC_ERRORS)
    plan.drain_backlog(spark, read_table(spark, tables_dir, "contact_feed"),
                       read_table(spark, tables_dir, "api_responses"), targets, run_date, cap, "first", attempt_all=True)
    return plan.drained(spark, targets, "first").select(
        F.col("key").alias("requested_vanid"), "outcome", "error", *HISTORY_COLUMNS)


def external_id_sync(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Sync every stale contact that has an external id, looked up by it instead of its own id.

    One row per contact: ``vanid, path, outcome, document_vanid, error``.  Contacts whose ids are
    all shared with others go to the error ledger.
    """
    targets = sync_targets(spark, tables_dir, "external_id_sync")
    feed = read_table(spark, tables_dir, "contact_feed")
    stale = stale_keys_op(feed, sinks.read_history(spark, targets.history), sinks.read_ledger(spark, targets.ledger), cap=None)
    requests = requests_by_external_id(stale, read_table(spark, tables_dir, "contact_external_ids"))
    run = plan.SyncRun(spark, feed, read_table(spark, tables_dir, "external_id_responses"), targets, run_date,
                       cap=None, selection=requests)
    run.run()
    return run.stage().select(F.col("key").alias("vanid"), "path", "outcome", F.col("vanid").alias("document_vanid"), "error")


#: Custom fields that the standard history lacks.
ADDED_FIELDS = (FieldSpec("shirt_size", 21, "decode"), FieldSpec("referral_channel", 33, "raw"),
                FieldSpec("pronouns", 40, "decode"))


def backfill_custom_fields(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                           fields: tuple[FieldSpec, ...] = ADDED_FIELDS) -> DataFrame:
    """Look every synced contact up again, so that newly added ``fields`` are filled at once.

    The history gains a column per field, which earlier rows leave NULL.  Contacts in the error
    ledger are skipped.  One row per contact: ``requested_vanid, outcome, document_vanid`` and the
    new fields.
    """
    targets = sync_targets(spark, tables_dir, "backfill_custom_fields")
    synced = sinks.read_history(spark, targets.history).select("vanid").where(F.col("vanid").isNotNull()).distinct()
    run = plan.SyncRun(spark, synced, read_table(spark, tables_dir, "api_responses"), targets, run_date, cap=None,
                       selection=exclude_failed(synced, sinks.read_ledger(spark, targets.ledger)),
                       fields=(*PROFILE_FIELDS, *fields))
    run.run()
    return run.stage().select(F.col("key").alias("requested_vanid"), "outcome", F.col("vanid").alias("document_vanid"),
                              *(f.column for f in fields))


def purge_deleted_contacts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the stored tables without contacts that are gone from the feed; counts per contact.

    The new tables go to ``target`` (a fresh workspace folder by default).  Starting a stopped
    purge again with the same target finishes it.
    """
    stored = {name: read_table(spark, tables_dir, name) for name in (*purge.KEYED_TABLES, *purge.RESPONSE_TABLES)}
    return purge.purge_deleted(spark, read_table(spark, tables_dir, "contact_feed"), stored,
                               target or new_workspace(spark, "purge_deleted_contacts"))


def failed_lookups(feed: DataFrame, responses: DataFrame) -> DataFrame:
    """Feed contacts whose latest landed native lookup failed: ``vanid, error`` (cut to 999)."""
    keys = (feed.where(F.col("vanid").isNotNull()).select("vanid").distinct()
                .withColumn("path", native_path("vanid")))
    relevant = responses.join(keys.select("path"), "path", "left_semi")
    latest = latest_responses(relevant).where(F.col("status") != 200)
    return keys.join(latest, "path").select("vanid", cut_error("error").alias("error"))


def append_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append failed lookups to a copy of the ledger; return the whole ledger after it."""
    target = os.path.join(new_workspace(spark, "append_errors"), "ledger")
    sinks.append_once(spark, read_table(spark, tables_dir, "sync_errors"), target, "initial", SYNC_ERRORS)
    batch = failed_lookups(read_table(spark, tables_dir, "contact_feed"),
                           read_table(spark, tables_dir, "api_responses"))
    sinks.append_once(spark, batch, target, "failed-lookups", SYNC_ERRORS)
    return sinks.read_ledger(spark, target)


def append_evolving(spark: SparkSession, target: str, batch: DataFrame) -> DataFrame:
    """Append eleven-column rows to a narrower history table, adding the missing columns.

    A column whose type conflicts with the table's is rejected before any
    write.  Returns the table after the append in the eleven history columns.
    """
    sinks.evolve_and_append(spark, batch, target, f"evolve-{uuid.uuid4().hex[:8]}", PROFILE_HISTORY)
    return sinks.read_evolved(spark, target, PROFILE_HISTORY)


BUCKETS = 16


def append_by_key(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                  buckets: int = BUCKETS) -> DataFrame:
    """Append profiles to a history copy stored bucketed by ``vanid``; read the table back.

    Rows of one contact share a bucket, so per-contact aggregation or joins
    on this table read it without a shuffle.
    """
    ws = new_workspace(spark, "append_by_key")
    name = f"resync_history_{uuid.uuid4().hex[:12]}"
    location = os.path.join(ws, name)
    sinks.append_bucketed(spark, read_table(spark, tables_dir, "profile_history").to(PROFILE_HISTORY),
                          name, "vanid", buckets, location)
    batch = profiles.flatten_profiles(read_table(spark, tables_dir, "api_responses"), run_date).drop("path")
    sinks.append_bucketed(spark, batch.to(PROFILE_HISTORY), name, "vanid", buckets, location)
    return spark.table(name).select(*HISTORY_COLUMNS)


def plan_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup request for every contact: by its own id and by each external id."""
    return plan_requests_op(read_table(spark, tables_dir, "contact_feed"),
                            read_table(spark, tables_dir, "contact_external_ids"), SYNC_EXPANSIONS)


def restrict_expansions(spark: SparkSession, tables_dir: str, db_code: int = 1) -> DataFrame:
    """Requests asking for the full default section list, minus what database code 0 lacks."""
    reqs = plan_requests_op(read_table(spark, tables_dir, "contact_feed"),
                            read_table(spark, tables_dir, "contact_external_ids"),
                            restricted_expansions(DEFAULT_EXPANSIONS, db_code, VOTER_FILE_UNAVAILABLE))
    return reqs.select("vanid", "path", "expand")


# The selection as SQL over the table views: the statement a warehouse user runs.
# Each side is reduced to one row per contact before the join, so a contact
# with many changes and many syncs does not multiply out.
STALE_SELECTION_SQL = """
WITH changes AS (
  SELECT vanid, max(datemodified) AS max_datemod
  FROM contact_feed WHERE vanid IS NOT NULL GROUP BY vanid
), syncs AS (
  SELECT vanid, max(CASE WHEN date_updated RLIKE '^[0-9]{2}/[0-9]{2}/[0-9]{4}$'
                         THEN try_to_date(date_updated, 'MM/dd/yyyy') END) AS max_dateup
  FROM profile_history GROUP BY vanid
)
SELECT c.vanid
FROM changes c LEFT JOIN syncs s ON c.vanid = s.vanid
WHERE (c.max_datemod > CAST(s.max_dateup AS TIMESTAMP_NTZ) OR s.max_dateup IS NULL)
  AND NOT EXISTS (SELECT 1 FROM sync_errors e WHERE e.vanid = c.vanid)
ORDER BY c.vanid
LIMIT 10000
"""


def source_query(spark: SparkSession, tables_dir: str, sql: str = STALE_SELECTION_SQL) -> DataFrame:
    """Caller-supplied SQL over the sync tables registered as views (the selection by default)."""
    return run_sql(spark, tables_dir, sql)


def person_requests(spark: SparkSession, tables_dir: str, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """The CRM requests for the selected keys' documents: ``path, expand``."""
    keys = stale_keys_op(read_table(spark, tables_dir, "contact_feed"),
                         read_table(spark, tables_dir, "profile_history"),
                         read_table(spark, tables_dir, "sync_errors"), cap)
    return keys.select(native_path("vanid").alias("path"), F.lit(expand_text(SYNC_EXPANSIONS)).alias("expand"))


def fetch_person_documents(spark: SparkSession, tables_dir: str, cap: int | None = DEFAULT_CAP,
                           partitions: int = 8, target: str | None = None,
                           make_fetcher: Callable[[], Fetcher] | None = None) -> DataFrame:
    """Fetch the selected keys' documents from the CRM API and land them as response rows.

    The endpoint and credentials come from the session settings
    ``resync.crm.url``, ``resync.crm.user`` and ``resync.crm.key``, unless a
    client factory is given; without either the job fails.  The
    landed rows are written to ``target`` (a fresh workspace folder by
    default); a stopped fetch goes on there.
    """
    requests = person_requests(spark, tables_dir, cap)
    if make_fetcher is None:
        make_fetcher = fetcher_from_conf({k: spark.conf.get(k, "") for k in (
            "resync.crm.url", "resync.crm.user", "resync.crm.key")})
    target = target or os.path.join(new_workspace(spark, "fetch_person_documents"), "landed")
    return land_documents(spark, requests, make_fetcher, target, partitions=partitions)
