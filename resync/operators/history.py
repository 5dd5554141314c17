"""Reading the append-only profile history.

A contact gains one history row per successful sync.  These operators reduce
that log to current or past profiles, changes between syncs, and summaries
of the runs that wrote it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resync.functions.dates import calendar_date, sync_date
from resync.functions.paths import native_path
from resync.functions.text import normalise_label, strip
from resync.operators.identity import merge_contacts
from resync.operators.latest import first_by
from resync.sources.tables import HISTORY_COLUMNS, PROFILE_VALUE_COLUMNS


def dated_history(history: DataFrame) -> DataFrame:
    """History rows with a readable sync stamp, plus ``last_sync`` (the stamp as a date)."""
    return (history.withColumn("last_sync", sync_date("date_updated"))
                   .where(F.col("last_sync").isNotNull()))


def _profile_order() -> list[Column]:
    # Latest sync first; among rows of one date, the greatest profile in
    # binary order with NULL lowest.
    return [F.col("last_sync").desc()] + [F.col(c).desc_nulls_last() for c in PROFILE_VALUE_COLUMNS]


def latest_profiles(history: DataFrame) -> DataFrame:
    """Each contact's current profile: its row of the latest sync date.

    Columns: the eleven history columns plus ``last_sync``.  Contacts whose
    rows all lack a readable stamp give no row.
    """
    return first_by(dated_history(history), ["vanid"], _profile_order()) \
        .select(*HISTORY_COLUMNS, "last_sync")


def profiles_as_of(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Each contact's profile as it stood on ``as_of``: its latest row synced on or before it."""
    dated = dated_history(history).where(F.col("last_sync") <= F.lit(as_of))
    return first_by(dated, ["vanid"], _profile_order()).select(*HISTORY_COLUMNS, "last_sync")


def profile_change_log(history: DataFrame, columns=PROFILE_VALUE_COLUMNS) -> DataFrame:
    """Per contact, the profile fields that changed between consecutive syncs.

    One row per contact, later sync date and changed column: ``vanid,
    changed_on, column_name, old_value, new_value``.  NULL against a value is
    a change; NULL against NULL is not.  Each contact is first reduced to one
    row per sync date, so the window sees at most one row per calendar day.
    ``columns`` narrows the comparison to some profile columns.
    """
    per_day = first_by(dated_history(history), ["vanid", "last_sync"], _profile_order())
    w = Window.partitionBy("vanid").orderBy("last_sync")
    with_prev = per_day.select(
        "vanid", "last_sync", F.lag("last_sync").over(w).alias("_prev_sync"),
        *[F.col(c) for c in columns],
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in columns],
    ).where(F.col("_prev_sync").isNotNull())
    changes = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")),
               F.struct(F.lit(c).alias("column_name"),
                        F.col(f"_prev_{c}").alias("old_value"),
                        F.col(c).alias("new_value")))
        for c in columns
    ])
    return (with_prev.select("vanid", F.col("last_sync").alias("changed_on"),
                             F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("ch"))
                     .select("vanid", "changed_on", "ch.column_name", "ch.old_value", "ch.new_value"))


def hub_transfers(history: DataFrame) -> DataFrame:
    """Moves between hubs from one sync of a contact to its next.

    Per (``from_hub``, ``to_hub``): ``moves``, distinct ``contacts`` moving,
    and the dates of the first and last move.  A NULL ``from_hub`` is a
    contact gaining a hub, a NULL ``to_hub`` one losing it.  Counts combine
    map-side per pair, and distinct contacts run as a two-level aggregation,
    so a pair taken by most contacts is not gathered in one task.
    """
    moves = profile_change_log(history, ["hub"])
    return (moves.groupBy(F.col("old_value").alias("from_hub"), F.col("new_value").alias("to_hub"))
                 .agg(F.count(F.lit(1)).alias("moves"),
                      F.countDistinct("vanid").alias("contacts"),
                      F.min("changed_on").alias("first_move"),
                      F.max("changed_on").alias("last_move")))


def dedup_history(history: DataFrame) -> DataFrame:
    """History with exact repeats removed (all eleven columns equal, NULL equal to NULL)."""
    return history.select(*HISTORY_COLUMNS).distinct()


def history_runs_by_date(history: DataFrame) -> DataFrame:
    """Per sync date (NULL for unreadable stamps): rows, distinct contacts, repeated rows.

    Rows are first collapsed to distinct rows with their multiplicity, so the
    per-date step sees each distinct row once.
    """
    distinct_rows = history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.withColumn("run_date", sync_date("date_updated"))
                         .groupBy("run_date")
                         .agg(F.sum("_n").alias("history_rows"),
                              F.countDistinct("vanid").alias("distinct_keys"),
                              (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows")))


def history_orphans(history: DataFrame, feed: DataFrame) -> DataFrame:
    """History contacts no longer in the change feed: ``vanid, history_rows, last_sync``."""
    per_key = history.groupBy("vanid").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.max(sync_date("date_updated")).alias("last_sync"))
    # Feed keys are de-duplicated map-side first, so the hot placeholder
    # contact's many rows do not all reach one join task.
    in_feed = feed.select("vanid").where(F.col("vanid").isNotNull()).distinct()
    return per_key.join(in_feed, "vanid", "left_anti")


def merged_person_profiles(history: DataFrame, survivors: DataFrame) -> DataFrame:
    """One current profile per person, with merged records folded into the surviving contact.

    ``survivors`` maps ``requested_vanid`` to ``survivor_vanid``; contacts without one stay as
    they are.  Columns: the eleven history columns, ``last_sync``, and ``records``, the number
    of contact records with a dated sync that the person had.  Every record is reduced to its
    current profile before the join, so its older rows aren't moved twice.
    """
    folded = merge_contacts(latest_profiles(history), survivors)
    rest = [c for c in HISTORY_COLUMNS if c != "vanid"]
    best = F.max(F.struct("last_sync", *PROFILE_VALUE_COLUMNS, "date_updated")).alias("best")
    return (folded.groupBy("vanid").agg(best, F.count(F.lit(1)).alias("records"))
                  .select("vanid", *[f"best.{c}" for c in rest], "best.last_sync", "records"))


def membership_by_month(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Members of each hub at the end of every month from ``first`` to ``last`` (days of them).

    Columns: ``month, hub, members, active_members, joined, departed``; the last two count
    contacts that became or ceased to be active in the hub since the month before.  A hub has
    a row for each month in which, or in the month before which, it has members.

    A contact's history is reduced to the months in which its profile was synced.  Each gives
    changes to the counts of the hubs that it entered or left, and running sums over a hub's
    months turn these into totals; contacts aren't repeated for months without a sync.
    """
    start = F.trunc(F.lit(first), "month")
    end = F.trunc(F.lit(last), "month")
    before = F.add_months(start, -1)
    dated = (dated_history(history).where(F.col("last_sync") <= F.last_day(F.lit(last)))
             .withColumn("month", F.greatest(F.trunc("last_sync", "month"), before)))
    contact = Window.partitionBy("vanid").orderBy("month")
    now = F.struct("hub", F.coalesce(F.lower(strip("active")) == "true", F.lit(False)).cast("int").alias("active"))
    states = (first_by(dated, ["vanid", "month"], _profile_order()).select("vanid", "month", now.alias("now"))
              .withColumn("was", F.lag("now").over(contact)))
    same_hub = F.col("was").isNotNull() & F.col("now.hub").eqNullSafe(F.col("was.hub"))
    stayed = F.when(same_hub, F.col("now.active") * F.col("was.active")).otherwise(0)
    entered = F.struct(F.col("now.hub").alias("hub"), F.lit(1).alias("members"), F.col("now.active").alias("active"),
                       (F.col("now.active") - stayed).alias("joined"), F.lit(0).alias("departed"))
    left = F.when(F.col("was").isNotNull(), F.struct(
        F.col("was.hub").alias("hub"), F.lit(-1).alias("members"), (-F.col("was.active")).alias("active"),
        F.lit(0).alias("joined"), (F.col("was.active") - stayed).alias("departed")))
    counts = ("members", "active", "joined", "departed")
    changes = (states.select("month", F.explode(F.array_compact(F.array(entered, left))).alias("change"))
               .groupBy("month", "change.hub").agg(*[F.sum(f"change.{c}").alias(c) for c in counts]))
    hub = Window.partitionBy("hub").orderBy("month")
    totals = changes.select(
        F.col("month").alias("changed"), "hub", "joined", "departed", F.sum("members").over(hub).alias("members"),
        (F.sum("members").over(hub) - F.col("members")).alias("had"),
        F.sum("active").over(hub).alias("active_members"),
        F.coalesce(F.add_months(F.lead("month").over(hub), -1), end).alias("until"))
    at_change = F.col("month") == F.col("changed")
    return (totals.withColumn("month", F.explode(F.sequence("changed", "until", F.expr("interval 1 month"))))
            .where((F.col("month") >= start) & ((F.col("members") > 0) | (at_change & (F.col("had") > 0))))
            .select("month", "hub", "members", "active_members",
                    *[F.when(at_change, F.col(c)).otherwise(0).alias(c) for c in ("joined", "departed")]))


def hub_engagement_by_month(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Changes and changed contacts per month, hub and source of the change.

    A change counts for the hub that its contact's profile showed on that day; one before the
    contact's first sync for the hub of that first profile.  NULL is the group of contacts
    without a hub or a sync.  Changes delivered twice count once.

    Changes are first counted per contact, day and source, so that a contact holding much of the
    feed brings few rows to the step that puts its changes and profiles in order of time.
    """
    changes = (feed.where(F.col("vanid").isNotNull() & F.col("datemodified").isNotNull()).distinct()
               .groupBy("vanid", F.to_date("datemodified").alias("day"), normalise_label("change_source").alias("source"))
               .agg(F.count(F.lit(1)).alias("changes")))
    profiles = first_by(dated_history(history), ["vanid", "last_sync"], _profile_order())
    events = changes.withColumn("profile", F.lit(None).cast("struct<hub:string>")).unionByName(
        profiles.select("vanid", F.col("last_sync").alias("day"), F.struct("hub").alias("profile")),
        allowMissingColumns=True)
    by_day = Window.partitionBy("vanid").orderBy("day")
    until_then = by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ever = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    then = F.coalesce(F.last("profile", ignorenulls=True).over(until_then),
                      F.first("profile", ignorenulls=True).over(ever))
    return (events.withColumn("then", then).where(F.col("changes").isNotNull())
            .groupBy(F.trunc("day", "month").alias("month"), F.col("then.hub").alias("hub"), "source")
            .agg(F.sum("changes").alias("changes"), F.countDistinct("vanid").alias("contacts")))


def typed_history(history: DataFrame) -> DataFrame:
    """Distinct history rows with dates, lists and flags instead of text.

    ``birth_year`` is also filled where only a year is stored.  Rows whose sync stamp is no
    date are left out; :func:`undated_history` returns them.
    """
    birth = calendar_date("dob")
    year = F.when(F.col("dob").rlike(r"^[0-9]{4}\z"), F.col("dob").try_cast("int"))
    active = F.lower(strip("active"))

    def pieces(column: str) -> Column:
        return F.when(F.col(column) == "", F.array().cast("array<string>")).otherwise(F.split(column, ",", -1))

    return (history.where(calendar_date("date_updated").isNotNull()).select(*HISTORY_COLUMNS).distinct()
            .select("vanid", birth.alias("birth_date"), F.coalesce(F.year(birth), year).alias("birth_year"),
                    pieces("race").alias("races"), pieces("gender").alias("genders"),
                    "class", "hub", "hub_role", "secondary_hub_role", "other_hub_role",
                    F.when(active.isin("true", "false"), active == "true").alias("active"),
                    calendar_date("date_updated").alias("synced_on")))


def undated_history(history: DataFrame) -> DataFrame:
    """Distinct history rows whose sync stamp is no date, unchanged."""
    return history.where(calendar_date("date_updated").isNull()).select(*HISTORY_COLUMNS).distinct()


def reconcile_profiles(history: DataFrame, documents: DataFrame, stale: DataFrame) -> DataFrame:
    """Stored profile fields that differ from a document fetched after the contact's last sync.

    ``documents`` are flattened profiles with ``path`` and ``fetched_at``.  If several name a
    contact, its own path counts, else the greatest.  ``stale`` holds the contacts that the next
    syncs will refresh; their differences are ``pending``, all others need attention.  NULL
    differs from every text.
    """
    own_path = F.col("path") == native_path("vanid")
    current = first_by(documents, ["vanid"], [own_path.desc(), F.col("path").desc()]).select(
        "vanid", "fetched_at", F.struct(*PROFILE_VALUE_COLUMNS).alias("crm"))
    stored = latest_profiles(history).select("vanid", "last_sync", F.struct(*PROFILE_VALUE_COLUMNS).alias("stored"))
    compared = (stored.join(current, "vanid")
                .where(F.col("fetched_at") > F.col("last_sync").cast("timestamp_ntz")))
    fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("stored")[c].alias("stored_value"),
                                F.col("crm")[c].alias("crm_value")) for c in PROFILE_VALUE_COLUMNS])
    pending = stale.select("vanid", F.lit(True).alias("pending"))
    return (compared.select("vanid", "last_sync", "fetched_at", F.inline(fields))
            .where(~F.col("stored_value").eqNullSafe(F.col("crm_value")))
            .join(pending, "vanid", "left")
            .select("vanid", "column_name", "stored_value", "crm_value", "last_sync", "fetched_at",
                    F.coalesce("pending", F.lit(False)).alias("pending")))
