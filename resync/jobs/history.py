"""Jobs over the profile history and per-contact state."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from resync.jobs import DEFAULT_RUN_DATE
from resync.jobs.monitoring import resolve_merged_vanids
from resync.operators import contacts, history as hist, profiles
from resync.operators.responses import usable_documents
from resync.operators.selection import stale_contacts
from resync.plans import snapshot
from resync.plans.workspace import new_workspace
from resync.sources.tables import read_table


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_history")


def latest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact's current profile, the row of its latest sync."""
    return hist.latest_profiles(_history(spark, tables_dir))


def profiles_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Every contact's profile as it stood on ``as_of``."""
    return hist.profiles_as_of(_history(spark, tables_dir), as_of)


def profile_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile fields that changed between consecutive syncs, with old and new values."""
    return hist.profile_change_log(_history(spark, tables_dir))


def hub_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts moving between hubs from one sync to the next, per pair of hubs."""
    return hist.hub_transfers(_history(spark, tables_dir))


def membership_by_month(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2021, 1, 1),
                        last: dt.date = dt.date(2026, 12, 1)) -> DataFrame:
    """Members, active members, and those who joined or left, per month and hub."""
    return hist.membership_by_month(_history(spark, tables_dir), first, last)


def merged_person_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current profile per person, merged contact records counted once."""
    return hist.merged_person_profiles(_history(spark, tables_dir), resolve_merged_vanids(spark, tables_dir))


def dedup_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """History without rows appended twice, written to a new target and read back."""
    target = target or os.path.join(new_workspace(spark, "dedup_history"), "history")
    hist.dedup_history(_history(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def history_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts with synced rows that no longer appear in the change feed."""
    return hist.history_orphans(_history(spark, tables_dir), read_table(spark, tables_dir, "contact_feed"))


def history_runs_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past sync runs per run date: rows, contacts and repeated rows."""
    return hist.history_runs_by_date(_history(spark, tables_dir))


def never_synced_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed contacts never synced successfully, noting those blocked by the ledger."""
    return contacts.never_synced_contacts(read_table(spark, tables_dir, "contact_feed"), _history(spark, tables_dir),
                                          read_table(spark, tables_dir, "sync_errors"))


def enriched_contact_view(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One row per contact with its current profile, refresh state and error status.

    The view is written as a table replaced on every refresh and read back.
    """
    target = target or os.path.join(new_workspace(spark, "enriched_contact_view"), "view")
    view = contacts.enriched_contact_view(read_table(spark, tables_dir, "contact_feed"),
                                          _history(spark, tables_dir), read_table(spark, tables_dir, "sync_errors"))
    view.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def upsert_profile_snapshot(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Merge freshly flattened documents into a one-row-per-contact profile snapshot."""
    target = os.path.join(new_workspace(spark, "upsert_profile_snapshot"), "snapshot")
    snapshot.initialise(spark, target, hist.latest_profiles(_history(spark, tables_dir)))
    batch = profiles.flatten_profiles(read_table(spark, tables_dir, "api_responses"), run_date)
    snapshot.merge(spark, target, snapshot.batch_per_contact(batch), run_date)
    return snapshot.read(spark, target)


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.latest_profiles(_history(spark, tables_dir))


def field_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete each synced profile field is across current profiles."""
    return contacts.field_fill_rates(_current(spark, tables_dir))


def race_breakdown_by_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profiles per hub and race category."""
    return contacts.breakdown_by_hub(_current(spark, tables_dir), "race", "race_category")


def gender_breakdown_by_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profiles per hub and reported gender."""
    return contacts.breakdown_by_hub(_current(spark, tables_dir), "gender", "gender")


def active_members_by_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and total current members per hub."""
    return contacts.active_members_by_hub(_current(spark, tables_dir))


def hub_role_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members holding each role in each hub, as primary role and in any role slot."""
    return contacts.hub_role_roster(_current(spark, tables_dir))


def stale_backlog_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uncapped refresh backlog grouped by month of latest change."""
    return contacts.stale_backlog_by_month(read_table(spark, tables_dir, "contact_feed"),
                                           _history(spark, tables_dir), read_table(spark, tables_dir, "sync_errors"))


def sync_coverage_by_committee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committee: contacts, synced, up to date, blocked by errors, coverage."""
    return contacts.sync_coverage_by_committee(read_table(spark, tables_dir, "contact_feed"),
                                               _history(spark, tables_dir),
                                               read_table(spark, tables_dir, "sync_errors"))


def sync_lag_by_committee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committee: synced contacts, those behind, and lag days (mean, median, 90th percentile, max)."""
    return contacts.sync_lag_by_committee(read_table(spark, tables_dir, "contact_feed"), _history(spark, tables_dir))


def backlog_drain_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backlog, daily change rate and the number of daily capped runs needed to drain the backlog."""
    return contacts.backlog_drain_forecast(read_table(spark, tables_dir, "contact_feed"),
                                           _history(spark, tables_dir),
                                           read_table(spark, tables_dir, "sync_errors"))


def publishable_demographics(spark: SparkSession, tables_dir: str, smallest: int = 10) -> DataFrame:
    """People by every set of hub, race, gender and birth decade, without groups too small to publish."""
    return contacts.publishable_demographics(merged_person_profiles(spark, tables_dir), smallest)


def hub_engagement_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes per month, source and the hub that the contact belonged to at the time."""
    return hist.hub_engagement_by_month(read_table(spark, tables_dir, "contact_feed"), _history(spark, tables_dir))


def migrate_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Move the text history into a typed table, and rows without a readable sync date into quarantine.

    Both tables are written under ``target`` (a fresh workspace folder by default), as ``history``
    and ``quarantine``; the typed one is returned.
    """
    target = target or new_workspace(spark, "migrate_history")
    hist.undated_history(_history(spark, tables_dir)).write.parquet(os.path.join(target, "quarantine"))
    hist.typed_history(_history(spark, tables_dir)).write.parquet(os.path.join(target, "history"))
    return spark.read.parquet(os.path.join(target, "history"))


def reconcile_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profile fields that differ from newer documents, and whether a sync will mend them."""
    documents = profiles.flatten(usable_documents(read_table(spark, tables_dir, "api_responses")),
                                 DEFAULT_RUN_DATE, ("path", "fetched_at"))
    stale = stale_contacts(read_table(spark, tables_dir, "contact_feed"), _history(spark, tables_dir),
                           read_table(spark, tables_dir, "sync_errors"))
    return hist.reconcile_profiles(_history(spark, tables_dir), documents, stale)
