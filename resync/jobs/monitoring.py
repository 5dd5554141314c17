"""Jobs that monitor the feed, the ledger, contact identity and document quality."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resync.operators import approx, audits, details, feed as feed_ops, identity, ledger as ledger_ops
from resync.plans.components import components
from resync.plans.workspace import new_workspace
from resync.sources.tables import read_table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contact_feed")


def feed_dedup(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The change feed without re-delivered rows, written to a new target and read back."""
    target = target or os.path.join(new_workspace(spark, "feed_dedup"), "feed")
    feed_ops.feed_dedup(_feed(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def late_feed_rows(spark: SparkSession, tables_dir: str, late_after_days: int = 7) -> DataFrame:
    """Per load day: rows loaded, late rows and the largest lag in seconds."""
    return feed_ops.late_feed_rows(_feed(spark, tables_dir), late_after_days)


def modification_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contact: feed rows, distinct changes, first and last change."""
    return feed_ops.modification_counts(_feed(spark, tables_dir))


def top_modified_contacts(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` contacts that change most often."""
    return feed_ops.top_modified_contacts(_feed(spark, tables_dir), k)


def quarantine_feed_rows(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Feed rows failing ingest checks, written with reasons to a quarantine target.

    The source feed is left unchanged.
    """
    target = target or os.path.join(new_workspace(spark, "quarantine_feed_rows"), "quarantine")
    feed_ops.quarantine_feed_rows(_feed(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def ledger_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error ledger summarised by HTTP status."""
    return ledger_ops.ledger_error_summary(read_table(spark, tables_dir, "sync_errors"))


def retry_transient_errors(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Release keys whose only failures were temporary.

    The ledger is rewritten to ``target`` without the released keys' rows;
    the released keys are returned with their entry counts.
    """
    ledger = read_table(spark, tables_dir, "sync_errors")
    ws = new_workspace(spark, "retry_transient_errors")
    target = target or os.path.join(ws, "ledger")
    released_path = os.path.join(ws, "released")
    ledger_ops.transient_keys(ledger).write.mode("overwrite").parquet(released_path)
    released = spark.read.parquet(released_path)
    ledger_ops.ledger_without(ledger, released).write.mode("overwrite").parquet(target)
    return released


def vanid_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups whose document names a different contact than the one requested."""
    return identity.vanid_mismatch_report(read_table(spark, tables_dir, "api_responses"))


def resolve_merged_vanids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surviving contact id at the end of every chain of merged records."""
    edges = identity.vanid_mismatch_report(read_table(spark, tables_dir, "api_responses"))
    ws = new_workspace(spark, "resolve_merged_vanids")
    edges_path = os.path.join(ws, "edges")
    edges.write.mode("overwrite").parquet(edges_path)
    return identity.resolve_chains(spark, spark.read.parquet(edges_path), ws)


def external_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External identifiers claimed by more than one contact."""
    return identity.external_id_conflicts(read_table(spark, tables_dir, "contact_external_ids"))


def resolve_external_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups by external id mapped to holders and checked against the returned document."""
    return identity.resolve_external_ids(read_table(spark, tables_dir, "api_responses"),
                                         read_table(spark, tables_dir, "contact_external_ids"))


def unknown_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded custom-field entries that cannot be decoded, with the reason."""
    return audits.unknown_code_audit(read_table(spark, tables_dir, "api_responses"))


def unmapped_race_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported race names outside the nine source categories."""
    return audits.unmapped_race_labels(read_table(spark, tables_dir, "api_responses"))


def catalog_option_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document option lists compared with the custom field catalog."""
    return audits.catalog_option_drift(read_table(spark, tables_dir, "api_responses"),
                                       read_table(spark, tables_dir, "custom_fields_catalog"))


def dob_validity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth-date formats found in the landed documents."""
    return audits.dob_validity_report(read_table(spark, tables_dir, "api_responses"))


def approx_distinct_modified_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct contacts changed per month."""
    return approx.approx_distinct_modified_by_month(_feed(spark, tables_dir))


def approx_sync_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quantiles of days between latest change and latest sync."""
    return approx.approx_sync_lag_quantiles(_feed(spark, tables_dir), read_table(spark, tables_dir, "profile_history"))


def approx_top_modified_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter contacts holding a large share of feed rows."""
    return approx.approx_top_modified_contacts(_feed(spark, tables_dir))


def approx_distinct_contacts_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct contacts per normalised change source."""
    return approx.approx_distinct_contacts_per_source(_feed(spark, tables_dir))


def duplicate_contacts(spark: SparkSession, tables_dir: str, most_holders: int = 10) -> DataFrame:
    """Contacts that seem to be one person, as they share an identifier, email or phone number.

    Values that more than ``most_holders`` contacts have, such as an office phone, link nobody.
    Records that the CRM has merged count as one contact.  Columns: ``vanid``, ``group_id`` (the
    group's smallest ``vanid``) and ``contacts``, the group's size.
    """
    values = details.identifying_values(read_table(spark, tables_dir, "contact_external_ids"),
                                        read_table(spark, tables_dir, "api_responses"))
    values = identity.merge_contacts(values, resolve_merged_vanids(spark, tables_dir))
    groups = components(details.shared_value_links(values, most_holders))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("contacts"))
    return groups.join(sizes, "component").select(F.col("id").alias("vanid"), F.col("component").alias("group_id"),
                                                  "contacts")
