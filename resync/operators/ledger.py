"""Reading and maintaining the error ledger of failed lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HTTP statuses whose failures are temporary and worth another attempt.
TRANSIENT_PREFIXES = ("429", "500", "502", "503", "504")


def status_code(error="error"):
    """First three characters of the error text when they are digits, else ``'other'``."""
    head = F.substring(F.col(error), 1, 3)
    return F.when(head.rlike(r"^[0-9]{3}$"), head).otherwise(F.lit("other"))


def ledger_error_summary(ledger: DataFrame) -> DataFrame:
    """Per status code: ledger rows, distinct keys, rows with a NULL key."""
    return ledger.groupBy(status_code().alias("status_code")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("vanid").alias("distinct_keys"),
        F.count_if(F.col("vanid").isNull()).alias("null_keys"))


def is_transient(error="error"):
    c = F.col(error)
    out = F.lit(False)
    for p in TRANSIENT_PREFIXES:
        out = out | c.startswith(p)
    return F.coalesce(out, F.lit(False))


def transient_keys(ledger: DataFrame) -> DataFrame:
    """Non-null keys all of whose ledger rows are transient: ``vanid, entries``."""
    return (ledger.where(F.col("vanid").isNotNull())
                  .groupBy("vanid")
                  .agg(F.count(F.lit(1)).alias("entries"),
                       F.bool_and(is_transient()).alias("_all_transient"))
                  .where("_all_transient")
                  .drop("_all_transient"))


def ledger_without(ledger: DataFrame, released: DataFrame) -> DataFrame:
    """The ledger minus every row of the released keys; NULL-key rows stay."""
    return ledger.join(released.select("vanid"), "vanid", "left_anti")
