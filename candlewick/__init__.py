"""candlewick: daily market-bar and web-session analytics on Apache Spark.

The library cleans vendor downloads of open/high/low/close/volume bars, upserts
them into a keyed raw table, keeps a type-2 history of that table, derives moving
averages, momentum and a trend flag, rolls de-duplicated web events up into
session summaries and runs data-quality checks.  Every step is a plain
``DataFrame -> DataFrame`` function, so Catalyst sees one declarative plan.

Packages:

* ``functions``  -- column expressions (parsing, keys, indicators).
* ``sources``    -- reading tables, the versioned table store, batch CSV files.
* ``operators``  -- the DataFrame transformations.
* ``plans``      -- end-to-end jobs and the per-query entry points over a folder
  of input tables.
* ``streaming``  -- restartable Structured Streaming versions of the loads and of
  the session summary.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
