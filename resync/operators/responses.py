"""Landed lookups: choosing, parsing, validating and routing responses.

``api_responses`` holds one row per fetch of a lookup path.  A path can be
fetched more than once (a later refetch, or the same row landed twice); a
sync uses the **latest landed** response of a path: greatest ``fetched_at``,
ties to the lowest status, then the smallest payload, then the smallest
error, NULLs last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resync.functions.paths import path_native_vanid
from resync.functions.text import cut_error
from resync.operators.latest import first_by
from resync.sources.documents import (
    document_vanid,
    is_json_object,
    is_usable,
    parse_payload,
)


def latest_order() -> list[Column]:
    """Ordering that puts a path's latest landed response first."""
    return [
        F.col("fetched_at").desc_nulls_last(),
        F.col("status").asc_nulls_last(),
        F.col("payload").asc_nulls_last(),
        F.col("error").asc_nulls_last(),
    ]


def latest_responses(responses: DataFrame) -> DataFrame:
    """One row per path: its latest landed response, all columns kept.

    Few paths are fetched often, so sorting the long payloads before the shuffle, too, would
    spill them to disk and drop hardly any.  Hence the rows are shuffled first.
    """
    return first_by(responses.repartition("path"), ["path"], latest_order())


def latest_response_per_path(responses: DataFrame) -> DataFrame:
    """Latest landed response per path plus ``fetch_count``, the fetches of that path.

    Both sides are hash-partitioned on ``path`` by their own shuffle, so the
    join adds no third exchange.
    """
    counts = responses.groupBy("path").agg(F.count(F.lit(1)).alias("fetch_count"))
    latest = latest_responses(responses)
    return (latest.join(counts, "path")
                  .select("path", "status", "payload", "error", "fetched_at", "fetch_count"))


def with_document(responses: DataFrame, schema=None) -> DataFrame:
    """Add ``doc``, the payload parsed with the document schema.

    The parse is exploded out of a one-element array: filters on ``doc`` then
    stay above it, where the optimizer would otherwise repeat the parse.
    """
    doc = parse_payload("payload") if schema is None else parse_payload("payload", schema)
    return responses.select("*", F.explode(F.array(doc)).alias("doc"))


def usable_documents(responses: DataFrame, latest: bool = True, schema=None) -> DataFrame:
    """Responses that yield a profile: status 200 and a JSON object with an integer ``vanId``.

    With ``latest=True`` (the default) only each path's latest landed
    response is considered, so a path whose newest fetch failed yields no
    document even if an older fetch succeeded.  Adds ``doc``.
    """
    base = latest_responses(responses) if latest else responses
    return with_document(base, schema).where(is_usable("status", "doc"))


def failure_text(status="status", payload="payload", error="error", doc="doc") -> Column:
    """Ledger text for a response that yields no profile.

    The landed error text, cut to 999 characters, when there is one;
    otherwise a short description of why the response was unusable.
    """
    st, pl, er, d = F.col(status), F.col(payload), F.col(error), F.col(doc)
    described = (
        F.when(st.isNull(), F.lit("no landed response"))
         .when(st != 200, F.concat(F.lit("HTTP "), st.cast("string"), F.lit(" error without text")))
         .when(pl.isNull() | pl.rlike(r"^\s*$"), F.lit("empty payload"))
         .when(~is_json_object(pl), F.lit("payload is not a JSON object"))
         .otherwise(F.lit("payload has no integer vanId"))
    )
    return F.coalesce(cut_error(er), described)


def route_errors(responses: DataFrame) -> DataFrame:
    """Split each path's latest response into a document or an error row.

    Columns: ``path, ok, vanid, error``.  ``vanid`` is the document's id when
    ``ok``, else the id in a native path (``people/<digits>``).  Callers
    derive the two outputs by filtering ``ok`` on one staged result.
    """
    docs = with_document(latest_responses(responses))
    ok = F.coalesce(is_usable("status", "doc"), F.lit(False))
    return docs.select(
        "path",
        ok.alias("ok"),
        F.when(ok, document_vanid("doc")).otherwise(path_native_vanid("path")).alias("vanid"),
        F.when(ok, F.lit(None).cast("string")).otherwise(failure_text()).alias("error"),
    )


def lookup_documents(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach to each request (``vanid, path``) its latest landed response.

    Responses are first narrowed to the requested paths by a semi join, so
    the latest-per-path reduction only touches responses a request names.
    Columns: ``vanid, path, found, status, payload, error``; one row per
    request, with ``found`` false and NULL response columns when no fetch of
    the path landed.
    """
    wanted = requests.select("path").distinct()
    relevant = responses.join(wanted, "path", "left_semi")
    latest = latest_responses(relevant).select("path", "status", "payload", "error")
    return (requests.join(latest.withColumn("found", F.lit(True)), "path", "left")
                    .select("vanid", "path",
                            F.coalesce("found", F.lit(False)).alias("found"),
                            "status", "payload", "error"))


def parse_documents(responses: DataFrame) -> DataFrame:
    """Every response row as a typed nested person record.

    ``parsed`` is true when the payload is a JSON object; otherwise every
    document column is NULL.  Names keep list order and NULL names; custom
    fields keep entry order, with values as text.
    """
    docs = with_document(responses)
    d = F.col("doc")
    parsed = F.col("payload").isNotNull() & (document_vanid(d).isNotNull() | is_json_object("payload"))

    def keep(c: Column) -> Column:
        return F.when(F.col("parsed"), c)

    custom = F.transform(d["customFields"], lambda e: F.struct(
        e["customFieldId"].alias("custom_field_id"),
        e["assignedValue"].alias("assigned_value"),
        e["customField"]["availableValues"].alias("options"),
    ))
    return (docs.withColumn("parsed", parsed)
                .select(
                    "path", "status", "fetched_at", "parsed",
                    keep(d["vanId"]).alias("van_id"),
                    keep(d["dateOfBirth"]).alias("date_of_birth"),
                    keep(F.transform(d["selfReportedRaces"], lambda x: x["reportedRaceName"])).alias("races"),
                    keep(F.transform(d["selfReportedGenders"], lambda x: x["reportedGenderName"])).alias("genders"),
                    keep(custom).alias("custom_fields"),
                ))


def quarantine_reasons(responses: DataFrame) -> DataFrame:
    """Successful (status 200) responses whose payload cannot yield a profile.

    First reason that applies: ``empty_payload`` (NULL or white space),
    ``malformed_json`` (not a JSON object), ``missing_vanid`` (absent, null
    or not an integer).  Adds ``reason`` and keeps every input column; rows
    that pass are dropped.  A ``vanId`` naming another contact is valid.
    """
    docs = with_document(responses.where(F.col("status") == 200))
    pl = F.col("payload")
    reason = (
        F.when(pl.isNull() | pl.rlike(r"^\s*$"), F.lit("empty_payload"))
         .when(document_vanid("doc").isNotNull(), F.lit(None).cast("string"))
         .when(~is_json_object(pl), F.lit("malformed_json"))
         .otherwise(F.lit("missing_vanid"))
    )
    return docs.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("doc")
