"""Lookup paths: ``people/<vanid>`` or ``people/<id_type>:<external_id>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_PREFIX = "people/"
NATIVE_TAIL = r"^[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def native_path(vanid) -> Column:
    """Lookup path of a contact by its own id."""
    return F.concat(F.lit(PATH_PREFIX), _col(vanid).cast("string"))


def path_tail(path) -> Column:
    """The part of a lookup path after ``people/``; NULL for other paths."""
    p = _col(path)
    return F.when(p.startswith(PATH_PREFIX), F.substring(p, len(PATH_PREFIX) + 1, 1 << 30))


def path_native_vanid(path) -> Column:
    """The contact id of a native path ``people/<digits>``, else NULL."""
    tail = path_tail(path)
    return F.when(tail.rlike(NATIVE_TAIL), tail.try_cast("bigint"))


def path_id_type(path) -> Column:
    """For ``people/<t>:<x>``, the text ``t`` before the first ``:``; else NULL."""
    tail = path_tail(path)
    return F.when(F.instr(tail, ":") > 0, F.substring_index(tail, ":", 1))


def path_external_id(path) -> Column:
    """For ``people/<t>:<x>``, the text ``x`` after the first ``:``; else NULL."""
    tail = path_tail(path)
    pos = F.instr(tail, ":")
    return F.when(pos > 0, tail.substr(pos + 1, F.lit(1 << 30)))
