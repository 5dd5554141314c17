"""Parsing landed person documents.

Payloads are JSON text.  They are parsed once, JVM-side, with ``from_json``
against a narrow fixed schema: only the paths the profile needs are
materialised, unknown keys are skipped, and a mistyped value nulls just that
value (partial results) instead of the whole document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPTION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

CUSTOM_FIELD_ENTRY = T.StructType([
    T.StructField("customFieldId", T.LongType()),
    # A string field keeps JSON numbers and booleans as their JSON text.
    T.StructField("assignedValue", T.StringType()),
    T.StructField("customField", T.StructType([
        T.StructField("availableValues", T.ArrayType(OPTION)),
    ])),
])

# The document paths a profile is built from.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("vanId", T.LongType()),
    T.StructField("dateOfBirth", T.StringType()),
    T.StructField("selfReportedRaces", T.ArrayType(T.StructType([
        T.StructField("reportedRaceName", T.StringType()),
    ]))),
    T.StructField("selfReportedGenders", T.ArrayType(T.StructType([
        T.StructField("reportedGenderName", T.StringType()),
    ]))),
    T.StructField("customFields", T.ArrayType(CUSTOM_FIELD_ENTRY)),
])

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = T.StructField("_end", T.LongType())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(payload, schema: T.StructType = DOCUMENT_SCHEMA) -> Column:
    """Parse payload text into a document struct.

    Text that is not exactly one JSON object gives no integer ``vanId``, so a
    ``vanId`` is proof of a parsed object.  The parser stops where the first
    value ends and ignores what follows.  So the text is read as the first
    element of an array that ends with a marker, and counts only if the marker
    comes right after it.
    """
    p = _col(payload)
    text = F.concat(F.lit("["), p, F.lit(',{"_end":'), F.length(p).cast("string"), F.lit("}]"))
    listed = F.from_json(text, T.ArrayType(T.StructType([*schema.fields, _END])), _JSON_OPTIONS)
    return F.transform(F.array(listed), lambda docs: F.when(
        (F.size(docs) == 2) & (docs[1]["_end"] == F.length(p)), docs[0]))[0]


def is_json_object(payload) -> Column:
    """True when the text is a well-formed JSON object.

    ``json_object_keys`` tells objects from other JSON values; the strict parse
    rejects text after the object and single quotes.
    """
    p = _col(payload)
    return (p.isNotNull() & F.json_object_keys(p).isNotNull()
            & parse_payload(p, T.StructType([T.StructField("vanId", T.StringType())])).isNotNull())


def document_vanid(doc) -> Column:
    """The document's ``vanId`` when it is a JSON integer, else NULL."""
    return _col(doc)["vanId"]


def is_usable(status, doc) -> Column:
    """A landed response yields a profile: status 200 and an integer ``vanId``."""
    return (_col(status) == 200) & document_vanid(doc).isNotNull()
