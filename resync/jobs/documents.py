"""Jobs over the landed person lookups (``api_responses``)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resync.functions.custom_fields import PROFILE_FIELDS, FieldSpec
from resync.functions.paths import native_path
from resync.jobs import DEFAULT_RUN_DATE
from resync.operators import details, profiles, responses as resp
from resync.plans.workspace import new_workspace
from resync.sources.tables import read_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def flatten_profiles(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Every usable latest document flattened into the eleven history columns, keyed by path."""
    return profiles.flatten_profiles(_responses(spark, tables_dir), run_date)


def parse_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed payload as a typed nested record, flagging payloads that are not JSON objects."""
    return resp.parse_documents(_responses(spark, tables_dir))


def latest_response_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one landed response per path a sync uses, with the path's fetch count."""
    return resp.latest_response_per_path(_responses(spark, tables_dir))


def route_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each path's latest response as a usable document or an error row (text cut to 999)."""
    return resp.route_errors(_responses(spark, tables_dir))


def lookup_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest landed response for every feed contact, noting contacts never looked up."""
    feed = read_table(spark, tables_dir, "contact_feed")
    requests = (feed.where(F.col("vanid").isNotNull()).select("vanid").distinct()
                    .select("vanid", native_path("vanid").alias("path")))
    return resp.lookup_documents(requests, _responses(spark, tables_dir))


def quarantine_responses(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Successful lookups whose payload cannot yield a profile, with the reason.

    The quarantined rows are written to ``target`` (a fresh workspace folder
    by default) and read back; the valid rows stay in place for flattening.
    """
    target = target or os.path.join(new_workspace(spark, "quarantine_responses"), "quarantine")
    resp.quarantine_reasons(_responses(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("path", "fetched_at", "reason")


def relabel_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reported race name found in any payload, with its front-end label."""
    return profiles.relabel_terms(_responses(spark, tables_dir))


def join_relabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race (relabelled) and gender lists of each usable latest document as joined text."""
    return profiles.join_relabelled(_responses(spark, tables_dir))


def decode_coded_field(spark: SparkSession, tables_dir: str, field_id: int = 19) -> DataFrame:
    """One coded custom field of each usable latest document, resolved to its option label."""
    return profiles.decode_field(_responses(spark, tables_dir), field_id)


def raw_custom_field(spark: SparkSession, tables_dir: str, field_id: int = 6) -> DataFrame:
    """The undecoded value of one custom field (the active flag by default)."""
    return profiles.raw_field(_responses(spark, tables_dir), field_id)


def pivot_custom_fields(spark: SparkSession, tables_dir: str,
                        fields: tuple[FieldSpec, ...] = PROFILE_FIELDS) -> DataFrame:
    """The listed custom fields of each usable latest document, one named column each."""
    return profiles.pivot_custom_fields(_responses(spark, tables_dir), fields)


def store_contact_details(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Each contact's emails, phones and addresses, written to ``target`` (a fresh folder by default)."""
    target = target or os.path.join(new_workspace(spark, "store_contact_details"), "details")
    details.contact_details(_responses(spark, tables_dir)).write.parquet(target)
    return spark.read.parquet(target)
