"""A one-row-per-contact current-profile snapshot, maintained by merges.

The snapshot is a folder of versions (``v000001``, ...), each partitioned into
buckets by a hash of the contact.  A merge reads the buckets that its batch
touches, replaces or inserts the batch's contacts, and writes those buckets as
the next version; readers take the newest committed copy of each bucket.  Every
``FULL_EVERY``-th version holds all buckets, so readers never look further back.
A merge cut short leaves an uncommitted version that the next merge overwrites,
and merging the same batch twice gives the same content, so a retried merge
is safe.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resync.functions.paths import native_path
from resync.operators.latest import first_by
from resync.plans.workspace import is_committed, list_subfolders, new_workspace, read_text, write_text
from resync.sources.tables import HISTORY_COLUMNS

BUCKETS = 64
FULL_EVERY = 20


def _versions(spark: SparkSession, target: str) -> list[str]:
    return [v for v in list_subfolders(spark, target)
            if v.startswith("v") and is_committed(spark, os.path.join(target, v))]


def bucket() -> Column:
    return F.pmod(F.xxhash64("vanid"), F.lit(BUCKETS)).cast("int")


def _is_full(version: int) -> bool:
    return version % FULL_EVERY == 0


def _bucket_folders(spark: SparkSession, target: str, newest: int | None = None) -> dict[int, str]:
    """The newest committed folder of each bucket, up to version ``newest``."""
    found: dict[int, str] = {}
    for version in reversed(_versions(spark, target)):
        if newest is None or int(version[1:]) <= newest:
            for name in list_subfolders(spark, os.path.join(target, version)):
                found.setdefault(int(name.removeprefix("bucket=")), os.path.join(target, version, name))
            if _is_full(int(version[1:])):
                break
    return found


def _read(spark: SparkSession, target: str, folders: list[str]) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(read_text(spark, os.path.join(target, "schema.json"))))
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read(spark: SparkSession, target: str, newest: int | None = None) -> DataFrame:
    """The snapshot after its newest committed merge, or as of version ``newest``."""
    if not _versions(spark, target):
        raise FileNotFoundError(f"no committed snapshot under {target}")
    return _read(spark, target, list(_bucket_folders(spark, target, newest).values()))


def _write(rows: DataFrame, target: str, version: int) -> str:
    folder = os.path.join(target, f"v{version:06d}")
    (rows.withColumn("bucket", bucket()).repartition("bucket")
         .write.mode("overwrite").option("compression", "zstd").partitionBy("bucket").parquet(folder))
    return folder


def initialise(spark: SparkSession, target: str, rows: DataFrame) -> None:
    """Start a snapshot holding ``rows`` (any columns, one row per ``vanid``) if none exists."""
    if not _versions(spark, target):
        write_text(spark, os.path.join(target, "schema.json"), rows.schema.json())
        _write(rows, target, 0)


def batch_per_contact(flattened: DataFrame) -> DataFrame:
    """One flattened row per contact: the native path's, else the greatest path."""
    native_first = (F.col("path") == native_path("vanid")).desc()
    return first_by(flattened, ["vanid"], [native_first, F.col("path").desc()]).drop("path")


def merge(spark: SparkSession, target: str, batch: DataFrame, run_date: dt.date) -> str:
    """Merge a one-row-per-contact batch by ``vanid``, stamped ``last_sync = run_date``; no contact is stored twice."""
    fresh = batch.select(*HISTORY_COLUMNS).withColumn("last_sync", F.lit(run_date))
    return replace_keys(spark, target, fresh, int(_versions(spark, target)[-1][1:]))


def replace_keys(spark: SparkSession, target: str, rows: DataFrame, version: int) -> str:
    """Write version ``version + 1``: the one before with ``rows`` replacing their contacts.

    Versions may be numbered by the caller (a micro-batch id), so that a replayed
    batch rewrites the same version from the same predecessor.  The rows are worked out once
    and staged, as the merge reads them several times.
    """
    staged = new_workspace(spark, "merge")
    rows.write.option("compression", "zstd").parquet(staged)
    rows = spark.read.schema(rows.schema).parquet(staged)
    folders = _bucket_folders(spark, target, version)
    if not _is_full(version + 1):
        touched = {r.bucket for r in rows.select(bucket().alias("bucket")).distinct().collect()}
        folders = {b: folder for b, folder in folders.items() if b in touched}
    current = _read(spark, target, list(folders.values()))
    kept = current.join(rows.select("vanid"), "vanid", "left_anti").select(*current.columns)
    return _write(kept.unionByName(rows.select(*current.columns)), target, version + 1)
