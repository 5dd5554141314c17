"""Building lookup requests: which path to fetch and which sections to expand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resync.functions.paths import PATH_PREFIX, native_path
from resync.functions.text import camel_case, normalise_id_type


def expand_text(sections) -> str:
    """The ``$expand`` value: section names in camelCase joined with ``,``."""
    return ",".join(camel_case(s) for s in sections)


def restricted_expansions(sections, db_code: int, unavailable) -> list[str]:
    """Drop the sections a voter-file database (code 0) cannot return, keeping order."""
    if db_code == 0:
        return [s for s in sections if s not in set(unavailable)]
    return list(sections)


def external_requests(external_ids: DataFrame) -> DataFrame:
    """The lookup that each external id makes: ``vanid, id_type, path``.

    External id types compare trimmed and lower-cased; a type that reads
    ``vanid`` is a native lookup of the stored id.
    """
    t = normalise_id_type("id_type")
    return external_ids.select(
        "vanid",
        F.when(t == "vanid", F.lit(None).cast("string")).otherwise(t).alias("id_type"),
        F.when(t == "vanid", F.concat(F.lit(PATH_PREFIX), F.col("external_id")))
         .otherwise(F.concat(F.lit(PATH_PREFIX), t, F.lit(":"), F.col("external_id"))).alias("path"),
    )


def requests_by_external_id(contacts: DataFrame, external_ids: DataFrame) -> DataFrame:
    """One request for each of the ``contacts`` that holds an external id: ``vanid, path``.

    A lookup by an identifier that several contacts hold could return any of
    them, so each contact is requested at the smallest path that no other
    contact has; ``path`` is NULL if there is none.  Holders are counted over
    all contacts, not only those requested.
    """
    held = external_requests(external_ids).select("vanid", "path").where(F.col("vanid").isNotNull()).distinct()
    own = (held.groupBy("path").agg(F.count(F.lit(1)).alias("holders"), F.min("vanid").alias("vanid"))
               .where(F.col("holders") == 1).groupBy("vanid").agg(F.min("path").alias("path")))
    return (contacts.select("vanid").join(held.select("vanid"), "vanid", "left_semi")
                    .join(own, "vanid", "left").select("vanid", "path"))


def plan_requests(feed: DataFrame, external_ids: DataFrame, sections) -> DataFrame:
    """One request per contact by its own id, plus one per external id it holds.

    Identical requests appear once.  Columns: ``vanid, id_type, path, expand``.
    """
    expand = F.lit(expand_text(sections))
    native = (feed.where(F.col("vanid").isNotNull()).select("vanid").distinct()
                  .select("vanid", F.lit(None).cast("string").alias("id_type"),
                          native_path("vanid").alias("path")))
    return native.unionByName(external_requests(external_ids)).distinct().withColumn("expand", expand)
