"""Writing and reading the tables a sync appends to.

A target table is a folder of Parquet batches.  Each append writes its
batch into its own sub-folder named by a batch id, so re-running the same
append after a crash replaces that batch instead of adding a second copy:
appends are idempotent per batch id, and a batch counts as done once its
``_SUCCESS`` marker exists.  Readers take every batch under the folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resync.plans.workspace import is_committed
from resync.sources.tables import PROFILE_HISTORY, SYNC_ERRORS

# NULL is written as \N so that it stays distinct from the empty string.
CSV_NULL = r"\N"
_CSV_COMMON = {
    "header": "true",
    "nullValue": CSV_NULL,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    # Text is kept exactly: no white space is trimmed on either side.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Empty strings are written as a quoted "" and read back as ''.
_CSV_WRITE = {**_CSV_COMMON, "emptyValue": '""', "quoteAll": "false"}
_CSV_READ = {**_CSV_COMMON, "multiLine": "true"}


def batch_folder(table: str, batch_id: str) -> str:
    return os.path.join(table, f"batch-{batch_id}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Read a batch-folder table with its declared schema."""
    return (spark.read.schema(schema)
                 .option("recursiveFileLookup", "true")
                 .parquet(table))


def read_history(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, PROFILE_HISTORY)


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, SYNC_ERRORS)


def append_batch(df: DataFrame, table: str, batch_id: str, schema: T.StructType | None = None) -> str:
    """Append ``df`` to ``table`` as batch ``batch_id``; no dedup, no update.

    The batch is cast to ``schema`` first (column order and types), so an
    empty batch still carries the table's columns.  Writing the same batch id
    again replaces that batch, which makes a retried append safe.
    """
    if schema is not None:
        df = df.to(schema)
    folder = batch_folder(table, batch_id)
    df.write.mode("overwrite").parquet(folder)
    return folder


def append_once(spark: SparkSession, df: DataFrame, table: str, batch_id: str,
                schema: T.StructType | None = None) -> bool:
    """Append batch ``batch_id`` unless it is already committed; True if it wrote."""
    if is_committed(spark, batch_folder(table, batch_id)):
        return False
    append_batch(df, table, batch_id, schema)
    return True


def init_target(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create an empty typed target that a first run can read (batch ``initial``)."""
    append_once(spark, spark.createDataFrame([], schema), table, "initial", schema)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a CSV copy with a header; NULL and '' stay distinct, text is quoted as needed.

    Text that begins with a backslash gets a second one, so that no text looks like NULL.
    """
    df = df.withColumns({f.name: F.when(F.col(f.name).startswith("\\"), F.concat(F.lit("\\"), f.name))
                         .otherwise(F.col(f.name)) for f in df.schema if isinstance(f.dataType, T.StringType)})
    df.write.mode("overwrite").options(**_CSV_WRITE).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a CSV copy written by :func:`write_csv` back with its schema."""
    df = spark.read.schema(schema).options(**_CSV_READ).csv(folder)
    return df.withColumns({f.name: F.regexp_replace(f.name, r"^\\", "")
                           for f in schema if isinstance(f.dataType, T.StringType)})


def append_bucketed(spark: SparkSession, df: DataFrame, table_name: str, key: str = "vanid",
                    buckets: int = 64, location: str | None = None) -> None:
    """Append to a catalog table stored bucketed by ``key`` with a fixed bucket count.

    All rows of one key land in the same bucket file group, so a later
    aggregation or join on ``key`` over this table needs no shuffle.  Each append
    adds one file per bucket.  No sort order is promised.
    """
    writer = df.repartition(buckets, key).write.mode("append").format("parquet").bucketBy(buckets, key)
    if location is not None:
        writer = writer.option("path", location)
    writer.saveAsTable(table_name)


class SchemaConflict(ValueError):
    """A batch column has a different type from the target's column of that name."""


def evolve_and_append(spark: SparkSession, df: DataFrame, table: str, batch_id: str,
                      schema: T.StructType | None = None) -> T.StructType:
    """Append ``df`` to a batch-folder table whose schema may be narrower.

    New columns are added as nullable, old rows read them as NULL, and a
    column whose type differs from the target's is rejected before anything
    is written; only then is the batch put into ``schema``, followed by its other
    columns.  Returns the evolved schema.  Readers use
    :func:`read_evolved`, which merges the batch schemas.
    """
    current = (spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true")
                    .parquet(table).schema)
    existing = {f.name: f.dataType for f in current}
    expected = {f.name: f.dataType for f in schema or []} | existing
    for f in df.schema:
        if expected.get(f.name, f.dataType) != f.dataType:
            raise SchemaConflict(
                f"column {f.name}: batch type {f.dataType.simpleString()} "
                f"conflicts with table type {expected[f.name].simpleString()}")
    merged = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in current]
        + [T.StructField(f.name, f.dataType, True) for f in df.schema if f.name not in existing]
    )
    if schema is not None:
        schema = T.StructType([*schema, *(f for f in df.schema if f.name not in schema.names)])
    append_once(spark, df, table, batch_id, schema)
    return merged


def read_evolved(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Read a batch-folder table whose batches have different column sets.

    Parquet schema merging unions the batch schemas; columns of ``schema``
    that no batch has yet read as NULL.
    """
    df = (spark.read.option("recursiveFileLookup", "true")
               .option("mergeSchema", "true")
               .parquet(table))
    present = set(df.columns)
    return df.select(*[
        F.col(f.name).cast(f.dataType) if f.name in present
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema
    ])
