"""sparkfolio: table and stream analytics for public-health panels, property sales, salary
surveys, tag trends, a brokerage ledger and a blog, written as plain Spark DataFrame jobs.

Subpackages:

- ``sources``: reading tables, CSV files and saved JSON responses; writing snapshots and outboxes.
- ``functions``: Column expressions (number parsing, address splitting, formatting, validation).
- ``operators``: reusable DataFrame operators (windows, dedupe, keyed changes, as-of lookups,
  dense ids, connected components, HTML cleaning).
- ``plans``: the batch jobs, one function per job, each taking DataFrames or ``(spark, folder)``.
- ``streaming``: Structured Streaming forms of the jobs that react to arriving rows.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
