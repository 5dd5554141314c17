"""Flattening person documents into profile columns.

The flat profile is one ``select`` over the parsed document: birth date
prefix, relabelled race names, gender names, decoded custom fields, the raw
active flag and the run date.  No explode, pivot or shuffle is involved, and
no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resync.functions.custom_fields import PROFILE_FIELDS, FieldSpec, decode_coded_field, raw_custom_field
from resync.functions.dates import date_prefix, run_date_text
from resync.functions.text import RACE_RELABEL_RULES, join_names, relabel
from resync.operators.responses import usable_documents
from resync.sources.documents import DOCUMENT_SCHEMA, parse_payload
from resync.sources.tables import HISTORY_COLUMNS


def profile_columns(doc="doc", run_date: dt.date | None = None,
                    fields: tuple[FieldSpec, ...] = PROFILE_FIELDS,
                    rules=RACE_RELABEL_RULES) -> list[Column]:
    """The history columns of one document, in history order.

    Custom-field columns come from ``fields``; columns named there but not
    in the standard history layout are appended after it.
    """
    d = F.col(doc) if isinstance(doc, str) else doc
    cols: dict[str, Column] = {
        "vanid": d["vanId"],
        "dob": date_prefix(d["dateOfBirth"]),
        "race": join_names(d["selfReportedRaces"], "reportedRaceName", rules),
        "gender": join_names(d["selfReportedGenders"], "reportedGenderName"),
        "date_updated": (run_date_text(run_date) if run_date is not None
                         else F.lit(None).cast("string")),
    }
    for spec in fields:
        cols[spec.column] = spec.expr(d["customFields"])
    order = [c for c in HISTORY_COLUMNS if c in cols] + [c for c in cols if c not in HISTORY_COLUMNS]
    return [cols[c].alias(c) for c in order]


def flatten(documents: DataFrame, run_date: dt.date, keep=("path",),
            fields: tuple[FieldSpec, ...] = PROFILE_FIELDS) -> DataFrame:
    """Flatten a frame holding a parsed ``doc`` column; ``keep`` columns lead."""
    return documents.select(*keep, *profile_columns("doc", run_date, fields))


def flatten_profiles(responses: DataFrame, run_date: dt.date,
                     fields: tuple[FieldSpec, ...] = PROFILE_FIELDS) -> DataFrame:
    """One flattened profile per path whose latest landed response is usable.

    Columns: ``path`` then the eleven history columns with
    ``date_updated`` set to ``run_date``.
    """
    return flatten(usable_documents(responses), run_date, ("path",), fields)


def join_relabelled(responses: DataFrame) -> DataFrame:
    """Race and gender lists of each usable latest document as comma-joined text."""
    d = F.col("doc")
    return usable_documents(responses).select(
        "path",
        join_names(d["selfReportedRaces"], "reportedRaceName", RACE_RELABEL_RULES).alias("race"),
        join_names(d["selfReportedGenders"], "reportedGenderName").alias("gender"),
    )


def pivot_custom_fields(responses: DataFrame, fields: tuple[FieldSpec, ...] = PROFILE_FIELDS) -> DataFrame:
    """Spread the listed custom fields of each usable latest document into columns.

    One column per spec, in spec order; adding a spec adds one column and
    leaves the others unchanged.
    """
    cf = F.col("doc")["customFields"]
    return usable_documents(responses).select("path", *[s.expr(cf).alias(s.column) for s in fields])


def decode_field(responses: DataFrame, field_id: int) -> DataFrame:
    """``path, label``: one coded custom field of each usable latest document, decoded."""
    return usable_documents(responses).select(
        "path", decode_coded_field(F.col("doc")["customFields"], field_id).alias("label"))


def raw_field(responses: DataFrame, field_id: int) -> DataFrame:
    """``path, value``: the undecoded value of one custom field of each usable latest document."""
    return usable_documents(responses).select(
        "path", raw_custom_field(F.col("doc")["customFields"], field_id).alias("value"))


RACES_ONLY = T.StructType([DOCUMENT_SCHEMA["selfReportedRaces"]])


def relabel_terms(responses: DataFrame, rules=RACE_RELABEL_RULES) -> DataFrame:
    """Every distinct reported race name in any payload that is a JSON object, with its front-end label.

    Every fetch counts, not only the latest.  The payloads are parsed with a
    schema holding only the race list, and names are de-duplicated with a
    map-side partial aggregation before the shuffle.
    """
    races = parse_payload("payload", RACES_ONLY)["selfReportedRaces"]
    names = (responses.where(F.col("payload").isNotNull())
                      .select(F.explode(F.transform(races, lambda x: x["reportedRaceName"])).alias("source_name"))
                      .where(F.col("source_name").isNotNull())
                      .distinct())
    return names.select("source_name", relabel("source_name", rules).alias("label"))

