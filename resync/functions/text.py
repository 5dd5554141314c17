"""Text rules: race relabelling, list joins, error cutting, request names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Front-end race labels: (find, replace) applied in this order as literal,
# case-sensitive substring replacements, each to the result of the previous.
RACE_RELABEL_RULES: tuple[tuple[str, str], ...] = (
    ("Asian", "Asian/Asian American"),
    ("Black or African American", "Black/African American"),
    ("Caucasian or White", "Caucasian/White"),
    ("Hispanic", "Latino/Latina/Latinx"),
    ("Native American", "Native American/First Nations/Alaska Native"),
)

# The nine race categories the CRM offers, as it names them.
SOURCE_RACE_CATEGORIES: tuple[str, ...] = (
    "Asian",
    "Black or African American",
    "Caucasian or White",
    "Hispanic",
    "Middle Eastern",
    "Native American",
    "Native Hawaiian",
    "Pacific Islander",
    "Other",
)

# Sections a person lookup can expand, in the CRM's default order.
DEFAULT_EXPANSIONS: tuple[str, ...] = (
    "contribution_history", "addresses", "phones", "emails", "codes",
    "custom_fields", "external_ids", "preferences", "recorded_addresses",
    "reported_demographics", "suppressions", "cases", "custom_properties",
    "districts", "election_records", "membership_statuses", "notes",
    "organization_roles", "disclosure_field_values",
)

# Sections a voter-file database (database code 0) cannot return.
VOTER_FILE_UNAVAILABLE: tuple[str, ...] = (
    "codes", "contribution_history", "organization_roles",
)

# The two sections a sync asks for.
SYNC_EXPANSIONS: tuple[str, ...] = ("reported_demographics", "custom_fields")

# Longest error text the ledger keeps.
MAX_ERROR_CHARS = 999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relabel(c, rules=RACE_RELABEL_RULES) -> Column:
    """Apply ordered literal substring replacements to a text column.

    The rules are not idempotent (``Asian`` is inside its own label), so
    apply them to source names only, never to stored labels.  Binary
    collation is required: a case-insensitive collation would match
    ``asian`` inside ``Caucasian``.
    """
    out = _col(c)
    for find, replacement in rules:
        out = F.replace(out, F.lit(find), F.lit(replacement))
    return out


def join_names(items, field: str, rules=None) -> Column:
    """Join one text field of an array of structs with ``,`` in list order.

    Repeats are kept, null elements and null names are skipped, and a null,
    empty or all-null list gives ``''`` rather than NULL.  With ``rules``
    each name is relabelled first.
    """
    names = F.transform(_col(items), lambda x: x[field])
    if rules:
        names = F.transform(names, lambda n: relabel(n, rules))
    # concat_ws skips NULL elements and turns a NULL array into ''.
    return F.concat_ws(",", names)


def cut_error(c) -> Column:
    """Error text cut to the ledger's 999-character limit."""
    return F.substring(_col(c), 1, MAX_ERROR_CHARS)


def camel_case(name: str) -> str:
    """``recorded_addresses`` -> ``recordedAddresses``: the API's section names."""
    head, *rest = name.split("_")
    return head + "".join(w[:1].upper() + w[1:] for w in rest)


def strip(c) -> Column:
    """Text without white space of any kind around it."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalise_id_type(c) -> Column:
    """External id types compare stripped and lower-cased (``' EXT'`` is ``ext``)."""
    return F.lower(strip(c))


def normalise_label(c) -> Column:
    """Free-text labels: trimmed, lower-cased, inner white space runs collapsed."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), r"\s+", " "))
