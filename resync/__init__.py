"""Incremental contact-profile enrichment on Spark.

The library finds contacts whose CRM record changed since they were last
synced, looks up the landed person document for each, flattens the nested
document into typed profile columns, and appends the results to an
append-only history table, with failed lookups going to an error ledger that
later runs skip.  Around that core sync it offers reports, audits and
streaming variants over the same tables.

Sub-packages:

* ``sources``   -- table schemas, readers, document parsing and sinks
* ``functions`` -- ``Column`` builders (dates, relabelling, custom fields)
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks
* ``plans``     -- multi-step jobs with side effects (sync runs, merges)
* ``streaming`` -- Structured Streaming versions of the jobs
* ``jobs``      -- one ``(spark, tables_dir) -> DataFrame`` function per job
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
