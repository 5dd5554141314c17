"""Erasing contacts that were deleted in the CRM from every stored table.

A stored row belongs to the contacts it names: history, ledger and identifier rows to their
``vanid``, and a landed response to whoever its path or its document names.  A contact is deleted
once it is no longer in the change feed.

The purge works on what rows belong to, not on the rows: responses are reduced to one row per
path and document contact, with a count, before contacts are looked up.  It then writes each
table anew without the erased rows.  Steps that are done are skipped when a purge is started
again with the same target, so a stopped purge goes on where it was.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resync.functions.paths import native_path, path_tail
from resync.operators.requests import external_requests
from resync.plans.workspace import is_committed
from resync.sources.documents import parse_payload
from resync.sources.tables import table_path

#: The stored tables whose rows name their contact, and the count that each has in the report.
KEYED_TABLES = {"profile_history": "history_rows", "sync_errors": "ledger_rows",
                "contact_external_ids": "external_id_rows"}
RESPONSE_TABLES = ("api_responses", "external_id_responses")
REPORT_COLUMNS = [*KEYED_TABLES.values(), "response_rows"]

_VANID_ONLY = T.StructType([T.StructField("vanId", T.LongType())])


def _committed(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """``df`` as written to ``folder``, by an earlier start of the same purge if there was one."""
    if not is_committed(spark, folder):
        df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def document_contact() -> Column:
    """The contact that a response's document names; NULL without a JSON object or whole number."""
    return parse_payload("payload", _VANID_ONLY)["vanId"]


def response_owners(named: DataFrame, external_ids: DataFrame) -> DataFrame:
    """The contacts that responses belong to: ``path, document, n, vanid``.

    ``named`` has one row per path and document contact.  A native path names its contact only in
    the spelling in which requests are made.
    """
    own = path_tail("path").try_cast("bigint")
    holders = external_requests(external_ids).select("path", "vanid").distinct()
    return (named.withColumn("vanid", F.explode(F.array(F.when(native_path(own) == F.col("path"), own), F.col("document"))))
                 .unionByName(named.join(holders, "path"))
                 .where(F.col("vanid").isNotNull()).distinct())


def purge_deleted(spark: SparkSession, feed: DataFrame, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the stored ``tables`` to ``target`` without deleted contacts, and report those.

    Every row that belongs to a deleted contact is left out, even if it belongs to another one,
    too; all others are written as they are.  Purging the result again finds nothing.  The old
    tables stay in place: remove them once readers use the new ones.

    Returns ``vanid, history_rows, ledger_rows, external_id_rows, response_rows`` per deleted
    contact, with repeated rows counted each time.
    """
    work = os.path.join(target, "_purge")
    responses = reduce(DataFrame.unionByName, (tables[name].select("path", document_contact().alias("document"))
                                               for name in RESPONSE_TABLES))
    named = _committed(spark, responses.groupBy("path", "document").agg(F.count(F.lit(1)).alias("n")),
                       os.path.join(work, "named"))
    owners = _committed(spark, response_owners(named, tables["contact_external_ids"]), os.path.join(work, "owners"))

    def counted(rows: DataFrame, column: str, n: Column) -> DataFrame:
        return rows.groupBy("vanid").agg(n.alias("n")).select("vanid", F.lit(column).alias("column"), "n")

    found = [counted(tables[name], column, F.count(F.lit(1))) for name, column in KEYED_TABLES.items()]
    found.append(counted(owners, "response_rows", F.sum("n")))
    gone = (reduce(DataFrame.unionByName, found).where(F.col("vanid").isNotNull())
            .join(feed.select("vanid").where(F.col("vanid").isNotNull()), "vanid", "left_anti")
            .groupBy("vanid").agg(*(F.coalesce(F.sum(F.when(F.col("column") == c, F.col("n"))), F.lit(0)).cast("long").alias(c)
                                    for c in REPORT_COLUMNS)))
    report = _committed(spark, gone, os.path.join(work, "deleted"))
    for name in KEYED_TABLES:
        _committed(spark, tables[name].join(report.select("vanid"), "vanid", "left_anti").select(tables[name].columns),
                   table_path(target, name))
    erased = (owners.join(report.select("vanid"), "vanid", "left_semi")
              .select(F.col("path").alias("erased_path"), F.col("document").alias("erased_document")).distinct())
    # Written first, so that Spark knows its size: a short list leaves the long payloads where they are.
    erased = _committed(spark, erased, os.path.join(work, "erased"))
    for name in RESPONSE_TABLES:
        same = (F.col("path") == F.col("erased_path")) & document_contact().eqNullSafe(F.col("erased_document"))
        _committed(spark, tables[name].join(erased, same, "left_anti"), table_path(target, name))
    return report
