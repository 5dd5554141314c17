"""Schemas and readers for the tables a sync reads and writes.

Every reader declares its schema instead of inferring it, so a file with an
unexpected layout fails at read time rather than producing silently different
types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONTACT_FEED = T.StructType([
    T.StructField("vanid", T.LongType()),
    T.StructField("datemodified", T.TimestampNTZType()),
    T.StructField("datecreated", T.TimestampNTZType()),
    T.StructField("committee_id", T.LongType()),
    T.StructField("change_source", T.StringType()),
    T.StructField("modified_by", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("change_id", T.LongType()),
])

# The eleven history columns, in the order a sync writes them.
HISTORY_COLUMNS = [
    "vanid", "dob", "race", "gender", "class", "hub", "hub_role",
    "secondary_hub_role", "active", "date_updated", "other_hub_role",
]
# The profile columns that carry document content (all but key and run date).
PROFILE_VALUE_COLUMNS = [
    "dob", "race", "gender", "class", "hub", "hub_role",
    "secondary_hub_role", "active", "other_hub_role",
]

PROFILE_HISTORY = T.StructType(
    [T.StructField("vanid", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in HISTORY_COLUMNS[1:]]
)

SYNC_ERRORS = T.StructType([
    T.StructField("vanid", T.LongType()),
    T.StructField("error", T.StringType()),
])

CONTACT_EXTERNAL_IDS = T.StructType([
    T.StructField("vanid", T.LongType()),
    T.StructField("id_type", T.StringType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

API_RESPONSES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

OPTION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

CUSTOM_FIELDS_CATALOG = T.StructType([
    T.StructField("custom_field_id", T.LongType()),
    T.StructField("field_name", T.StringType()),
    T.StructField("field_type", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("available_values", T.ArrayType(OPTION)),
    T.StructField("updated_at", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "contact_feed": CONTACT_FEED,
    "profile_history": PROFILE_HISTORY,
    "sync_errors": SYNC_ERRORS,
    "contact_external_ids": CONTACT_EXTERNAL_IDS,
    "api_responses": API_RESPONSES,
    "external_id_responses": API_RESPONSES,
    "custom_fields_catalog": CUSTOM_FIELDS_CATALOG,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the sync tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    """Read several sync tables at once, keyed by table name."""
    return {n: read_table(spark, tables_dir, n) for n in (names or SCHEMAS)}


def register_views(spark: SparkSession, tables_dir: str, names=None) -> list[str]:
    """Register the sync tables as temporary views named after the tables."""
    registered = []
    for name, df in read_tables(spark, tables_dir, names).items():
        df.createOrReplaceTempView(name)
        registered.append(name)
    return registered


def source_query(spark: SparkSession, tables_dir: str, sql: str, names=None) -> DataFrame:
    """Run caller-supplied SQL over the named sync tables.

    The tables are registered as temporary views under their own names, so
    the SQL refers to ``contact_feed``, ``profile_history`` and so on.  The
    statement is planned by Catalyst like any other query: filters and column
    selections reach the Parquet scans.
    """
    register_views(spark, tables_dir, names)
    return spark.sql(sql)
