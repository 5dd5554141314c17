"""Date handling for sync stamps and birth dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sync stamp is written as MM/dd/yyyy: two-digit month and day, four-digit year.
SYNC_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
SYNC_DATE_FORMAT = "MM/dd/yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sync_date(c) -> Column:
    """Read a ``date_updated`` stamp as a calendar date.

    Only strict ``MM/dd/yyyy`` text with a valid calendar date gives a date;
    anything else (``yyyy-MM-dd``, ``N/A``, ``1/5/2001``, ``02/30/2001``,
    NULL) gives NULL, which callers treat as "no sync".  Parsing before
    comparing matters: compared as text, ``12/15/2000`` ranks above
    ``01/05/2001``.
    """
    c = _col(c)
    return F.when(c.rlike(SYNC_DATE_PATTERN), F.try_to_date(c, SYNC_DATE_FORMAT))


def calendar_date(c) -> Column:
    """Read ``MM/dd/yyyy`` or ``yyyy-MM-dd`` text as a date; anything else gives NULL."""
    c = _col(c)
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))
    return F.coalesce(sync_date(c), iso)


def run_date_text(run_date: dt.date) -> Column:
    """The run date as the ``MM/dd/yyyy`` text stored in ``date_updated``."""
    return F.lit(run_date.strftime("%m/%d/%Y"))


def date_prefix(c) -> Column:
    """First ten characters of a date or timestamp text; NULL stays NULL.

    No validation is done: ``1990`` stays ``1990`` and ``04/05/1990`` is kept
    as is.
    """
    return F.substring(_col(c), 1, 10)
