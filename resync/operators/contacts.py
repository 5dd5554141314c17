"""Per-contact state across feed, history and ledger, and reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resync.functions.text import strip
from resync.operators.history import latest_profiles
from resync.operators.selection import (DEFAULT_CAP, contact_modifications, last_syncs, needs_refresh,
                                        stale_contacts)
from resync.sources.tables import PROFILE_VALUE_COLUMNS


def ledger_keys(ledger: DataFrame) -> DataFrame:
    """Distinct non-null ledger keys with ``in_ledger = true``."""
    return (ledger.select("vanid").where(F.col("vanid").isNotNull()).distinct()
                  .withColumn("in_ledger", F.lit(True)))


def flag_ledger(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``in_ledger``: whether the row's contact has a ledger entry."""
    return (df.join(ledger_keys(ledger), "vanid", "left")
              .withColumn("in_ledger", F.coalesce("in_ledger", F.lit(False))))


def never_synced_contacts(feed: DataFrame, history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Feed contacts without any readable sync: first change, feed rows, ledger flag."""
    per_key = (feed.where(F.col("vanid").isNotNull()).groupBy("vanid")
                   .agg(F.min("datemodified").alias("first_modified"),
                        F.count(F.lit(1)).alias("feed_rows")))
    never = per_key.join(last_syncs(history), "vanid", "left_anti")
    return flag_ledger(never, ledger).select("vanid", "first_modified", "feed_rows", "in_ledger")


def enriched_contact_view(feed: DataFrame, history: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per feed contact: current profile, refresh state and ledger status."""
    current = latest_profiles(history).select("vanid", "last_sync", *PROFILE_VALUE_COLUMNS)
    view = contact_modifications(feed).join(current, "vanid", "left")
    return (flag_ledger(view, ledger)
            .withColumn("needs_refresh", needs_refresh())
            .select("vanid", "max_datemodified", "last_sync", *PROFILE_VALUE_COLUMNS,
                    "in_ledger", "needs_refresh"))


def stale_backlog_by_month(feed: DataFrame, history: DataFrame, ledger: DataFrame) -> DataFrame:
    """The uncapped refresh backlog grouped by the month of each contact's latest change."""
    return (stale_contacts(feed, history, ledger)
            .groupBy(F.trunc("max_datemodified", "month").cast("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("stale_contacts"),
                 F.count_if(F.col("last_sync").isNull()).alias("never_synced")))


def sync_coverage_by_committee(feed: DataFrame, history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per committee: contacts, synced, up to date, blocked by errors, and coverage.

    A contact counts under every committee on any of its feed rows.  The
    feed is reduced to distinct (committee, contact) pairs and to one state
    row per contact before the two meet.
    """
    feed = feed.where(F.col("vanid").isNotNull())
    pairs = feed.select("committee_id", "vanid").distinct()
    state = flag_ledger(contact_modifications(feed).join(last_syncs(history), "vanid", "left"), ledger)
    synced = F.col("last_sync").isNotNull()
    return (pairs.join(state, "vanid")
                 .groupBy("committee_id")
                 .agg(F.count(F.lit(1)).alias("contacts"),
                      F.count_if(synced).alias("synced"),
                      F.count_if(synced & ~needs_refresh()).alias("up_to_date"),
                      F.count_if("in_ledger").alias("failed"))
                 .withColumn("coverage", F.col("synced").cast("double") / F.col("contacts")))


def _pieces(c: str):
    """Distinct non-empty ``,``-separated pieces of a text column; ``[NULL]`` when none."""
    parts = F.array_distinct(F.filter(F.split(F.col(c), ",", -1), lambda p: p != ""))
    return F.when(F.coalesce(F.size(parts), F.lit(0)) > 0, parts).otherwise(F.array(F.lit(None).cast("string")))


def breakdown_by_hub(profiles: DataFrame, column: str, alias: str) -> DataFrame:
    """Current profiles per hub and category of a comma-joined column."""
    return (profiles.select("hub", F.explode(_pieces(column)).alias(alias))
                    .groupBy("hub", alias).agg(F.count(F.lit(1)).alias("contacts")))


def active_members_by_hub(profiles: DataFrame) -> DataFrame:
    """Members, active members and unknown activity per hub."""
    return profiles.groupBy("hub").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.lower(strip("active")) == "true").alias("active_members"),
        F.count_if(F.col("active").isNull()).alias("unknown"))


ROLE_COLUMNS = ("hub_role", "secondary_hub_role", "other_hub_role")


def hub_role_roster(profiles: DataFrame) -> DataFrame:
    """Per hub and role: members holding it as primary role, and in any role slot."""
    roles = F.array_distinct(F.filter(F.array(*[F.col(c) for c in ROLE_COLUMNS]), lambda r: r.isNotNull()))
    return (profiles.select("hub", "hub_role", F.explode(roles).alias("role"))
                    .groupBy("hub", "role")
                    .agg(F.count_if(F.col("hub_role") == F.col("role")).alias("as_primary"),
                         F.count(F.lit(1)).alias("any_slot")))


def field_fill_rates(profiles: DataFrame, columns=PROFILE_VALUE_COLUMNS) -> DataFrame:
    """Per profile column: profiles, filled (non-null and not ''), fill rate."""
    stacked = profiles.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ])).alias("f")).select("f.column_name", "f.value")
    return (stacked.groupBy("column_name")
                   .agg(F.count(F.lit(1)).alias("profiles"),
                        F.count_if(F.col("value").isNotNull() & (F.col("value") != "")).alias("filled"))
                   .withColumn("fill_rate", F.col("filled").cast("double") / F.col("profiles")))


def sync_lags(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Per contact with a latest change and a sync: days from latest sync to latest change."""
    return (contact_modifications(feed).join(last_syncs(history), "vanid")
            .where(F.col("max_datemodified").isNotNull())
            .select("vanid", F.datediff(F.to_date("max_datemodified"), F.col("last_sync")).cast("bigint")
                    .alias("lag_days")))



def sync_lag_by_committee(feed: DataFrame, history: DataFrame, percents=(50, 90)) -> DataFrame:
    """Per committee: how far its synced contacts' latest change lies past their latest sync.

    A contact's lag is the days from its latest sync to its latest change
    (``sync_lags``); positive means the CRM changed after the sync.  Only
    contacts with both a change time and a readable sync count, under every
    committee on any of their feed rows.  Quantiles are exact nearest-rank
    values: the smallest lag whose cumulative count reaches ``p`` percent of
    the committee's contacts.

    Lags are whole days, so the (committee, lag) histogram holds at most one
    row per distinct lag for a committee however many contacts it has; the
    counts combine map-side and only the histogram is windowed, so a
    committee holding a third of the feed still ranks a few thousand rows.

    Columns: ``committee_id, synced_contacts, behind, mean_lag_days,
    p<p>_lag_days..., max_lag_days``.
    """
    if not all(isinstance(p, int) and 0 < p <= 100 for p in percents):
        raise ValueError("percents must be whole numbers from 1 to 100")
    feed = feed.where(F.col("vanid").isNotNull())
    pairs = feed.select("committee_id", "vanid").distinct()
    hist = (pairs.join(sync_lags(feed, history), "vanid")
                 .groupBy("committee_id", "lag_days").agg(F.count(F.lit(1)).alias("n")))
    upto = Window.partitionBy("committee_id").orderBy("lag_days").rowsBetween(Window.unboundedPreceding,
                                                                            Window.currentRow)
    ranked = (hist.withColumn("cum", F.sum("n").over(upto))
                  .withColumn("total", F.sum("n").over(Window.partitionBy("committee_id"))))
    lag, n = F.col("lag_days"), F.col("n")
    quantiles = [F.min(F.when(F.col("cum") * 100 >= F.col("total") * p, lag)).alias(f"p{p}_lag_days")
                 for p in percents]
    return ranked.groupBy("committee_id").agg(
        F.sum(n).alias("synced_contacts"),
        F.coalesce(F.sum(F.when(lag > 0, n)), F.lit(0)).alias("behind"),
        (F.sum(lag * n) / F.sum(n)).alias("mean_lag_days"),
        *quantiles,
        F.max(lag).alias("max_lag_days"))


def backlog_drain_forecast(feed: DataFrame, history: DataFrame, ledger: DataFrame,
                           cap: int = DEFAULT_CAP, window_days: int = 28) -> DataFrame:
    """How many daily capped runs the current refresh backlog needs at the present change rate.

    ``backlog`` is every contact needing a refresh now and not in the ledger
    (the selection without its cap).  ``daily_changes`` is the number of
    distinct (contact, day) changes in the ``window_days`` days up to the
    feed's latest change day, per day: each such change makes a synced
    contact stale again.  One run a day refreshes up to ``cap`` contacts, so
    the backlog shrinks by ``cap - daily_changes`` a day and ``runs_needed``
    is ``ceil(backlog / (cap - daily_changes))``: 0 for an empty backlog,
    NULL when changes arrive at least as fast as the cap drains them.

    The window's end is a plain maximum, so only changes inside the window
    are shuffled to count distinct (contact, day) pairs.  Columns: ``backlog, daily_changes, cap, runs_needed``.
    """
    if cap <= 0 or window_days <= 0:
        raise ValueError("cap and window_days must be positive")
    days = (feed.where(F.col("vanid").isNotNull() & F.col("datemodified").isNotNull())
                .select("vanid", F.to_date("datemodified").alias("day")))
    last_day = days.agg(F.max("day")).scalar()
    rate = (days.where(F.col("day") > F.date_sub(last_day, window_days)).distinct()
                .agg(F.count(F.lit(1)).alias("changes"))
                   .select((F.col("changes") / F.lit(float(window_days))).alias("daily_changes")))
    backlog = stale_contacts(feed, history, ledger).agg(F.count(F.lit(1)).alias("backlog"))
    b, r, c = F.col("backlog"), F.col("daily_changes"), F.lit(cap).cast("bigint")
    return (backlog.select(b, rate.scalar().alias("daily_changes"))
                   .select(b, "daily_changes", c.alias("cap"),
                           F.when(b == 0, F.lit(0).cast("bigint"))
                            .when(r >= c, F.lit(None).cast("bigint"))
                            .otherwise(F.ceil(b / (c - r))).alias("runs_needed")))


# What people can be counted by, in the order in which ``grouped_by`` names it.
DIMENSIONS = ("hub", "race", "gender", "birth_decade")


def publishable_demographics(people: DataFrame, smallest: int = 10) -> DataFrame:
    """People per combination of hub, race, gender and birth decade, for each set of these.

    Combinations of fewer than ``smallest`` people are left out.  (Differences between published
    rows can still reveal a small group.)  ``grouped_by`` names the dimensions of a row's set; the
    others are NULL, as are missing values.  Someone with several races or genders counts once
    under each, and once in rows that aren't by race or gender.

    Every person gives one row per race and gender, and one for all races and for all genders, so
    plain counts do and nobody needs to be told apart.  These counts are small, and only they are
    added up over hubs and decades.
    """
    year = F.substring("dob", 1, 4)
    decade = F.when(year.rlike(r"^[0-9]{4}\z"), F.floor(year.try_cast("int") / 10).cast("int") * 10)

    def with_all(column: str):
        every = F.array(F.struct(F.lit(False).alias("used"), F.lit(None).cast("string").alias("value")))
        each = F.transform(_pieces(column), lambda v: F.struct(F.lit(True).alias("used"), v.alias("value")))
        return F.explode(F.concat(every, each)).alias(column)

    counts = (people.select("hub", decade.alias("birth_decade"), "gender", with_all("race"))
              .select("hub", "birth_decade", "race", with_all("gender"))
              .groupBy("hub", "birth_decade", "race", "gender").agg(F.count(F.lit(1)).alias("people")))
    either = F.array(F.lit(False), F.lit(True))
    sets = counts.withColumn("by_hub", F.explode(either)).withColumn("by_decade", F.explode(either))
    used = (F.col("by_hub"), F.col("race.used"), F.col("gender.used"), F.col("by_decade"))
    grouped_by = F.concat_ws(",", *[F.when(u, F.lit(d)) for u, d in zip(used, DIMENSIONS)])
    return (sets.groupBy(grouped_by.alias("grouped_by"), F.when(F.col("by_hub"), F.col("hub")).alias("hub"),
                         F.col("race.value").alias("race"), F.col("gender.value").alias("gender"),
                         F.when(F.col("by_decade"), F.col("birth_decade")).alias("birth_decade"))
            .agg(F.sum("people").alias("people")).where(F.col("people") >= smallest))
