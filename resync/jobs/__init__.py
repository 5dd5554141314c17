"""Ready-made jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the sync tables as ``<name>.parquet``
(``contact_feed``, ``profile_history``, ``sync_errors``,
``contact_external_ids``, ``api_responses``, ``custom_fields_catalog``).
Jobs that write (sync runs, merges, sinks) work on copies in a fresh
workspace under the session's checkpoint folder and never modify the
input tables.  Some jobs have a SQL statement beside their code
(``<job>.sql``) stating the same result over views named after the tables.
"""

import datetime as dt
import os

# Run date the jobs stamp on new history rows unless told otherwise.
DEFAULT_RUN_DATE = dt.date(2027, 1, 1)

_SQL_DIR = os.path.dirname(__file__)


def job_sql(name: str) -> str:
    """The SQL statement stored beside the jobs as ``<name>.sql``."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def jobs_with_sql() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))
