"""Custom fields of a person document.

A document carries ``customFields``: an ordered attribute-value list in which
each entry brings its own option table (``customField.availableValues``).
Entries stay an array, never a map: order decides which entry wins and
repeated ids are legal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# An assigned option code: an integer with optional surrounding white space,
# sign and leading zeros.  Decimals, booleans and other text do not qualify.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coded_value(entry: Column) -> Column:
    """The integer code assigned by one custom-field entry, NULL if not an integer."""
    v = entry["assignedValue"]
    return F.when(v.rlike(INTEGER_TEXT), v.try_cast("bigint"))


def _entries(custom_fields: Column, field_id: int) -> Column:
    return F.filter(custom_fields, lambda e: e["customFieldId"] == F.lit(field_id))


def decode_coded_field(custom_fields, field_id: int) -> Column:
    """Label of the option assigned to custom field ``field_id``.

    Rules, over the entries with that id in list order:

    * NULL when the list is null, no entry has the id, or any matching entry
      has a non-integer or null value or a null option list -- one bad entry
      spoils the field even if another resolved;
    * otherwise the options whose id equals each entry's code are collected
      in order, across entries, and the **last** one's name is the label;
      NULL when no option matches.
    """
    cf = _col(custom_fields)
    # Each matching entry's code is worked out once, not once per option.
    coded = F.transform(_entries(cf, field_id), lambda e: F.struct(
        coded_value(e).alias("code"), e["customField"]["availableValues"].alias("options")))
    spoiled = F.exists(coded, lambda c: c["code"].isNull() | c["options"].isNull())
    hits = F.flatten(F.transform(
        coded, lambda c: F.filter(c["options"], lambda o: o["id"] == c["code"])))
    label = F.try_element_at(hits, F.lit(-1))["name"]
    return F.when(cf.isNull() | (F.size(coded) == 0) | spoiled, F.lit(None).cast("string")) \
        .otherwise(label)


def raw_custom_field(custom_fields, field_id: int) -> Column:
    """Undecoded value of the **first** entry with id ``field_id``; NULL if none.

    A JSON boolean or number arrives as its JSON text (``true`` -> ``'true'``).
    """
    return F.get(_entries(_col(custom_fields), field_id), 0)["assignedValue"]


@dataclass(frozen=True)
class FieldSpec:
    """One custom field to spread into its own column.

    ``kind`` is ``"decode"`` (option label, see :func:`decode_coded_field`)
    or ``"raw"`` (assigned value as is, see :func:`raw_custom_field`).
    """

    column: str
    field_id: int
    kind: str = "decode"

    def expr(self, custom_fields) -> Column:
        if self.kind == "decode":
            return decode_coded_field(custom_fields, self.field_id)
        if self.kind == "raw":
            return raw_custom_field(custom_fields, self.field_id)
        raise ValueError(f"unknown field kind {self.kind!r}; use 'decode' or 'raw'")


# The custom fields a sync writes to history: column, field id, kind.
PROFILE_FIELDS: tuple[FieldSpec, ...] = (
    FieldSpec("class", 19, "decode"),
    FieldSpec("hub", 12, "decode"),
    FieldSpec("hub_role", 7, "decode"),
    FieldSpec("secondary_hub_role", 8, "decode"),
    FieldSpec("active", 6, "raw"),
    FieldSpec("other_hub_role", 9, "decode"),
)
