"""daybook: daily business reporting for a film-rental chain, on Spark.

The library turns a rental feed, its payments and its dimension tables into
day-keyed KPIs and a validated one-row-per-day report table, plus the
analytics, streaming and model jobs that sit around that report.

Layers:

* ``daybook.sources``   -- declared schemas and checked loading of the ten tables.
* ``daybook.functions`` -- column expressions (day bucket, elapsed days, exact shares).
* ``daybook.operators`` -- reusable DataFrame operators (latest version, top per group,
  chained left joins, bounded broadcast).
* ``daybook.plans``     -- the report stages, the report, its refresh, and analytics jobs.
* ``daybook.streaming`` -- Structured Streaming jobs over the rental and payment feeds.
* ``daybook.models``    -- learned jobs (late-return risk, demand forecast, segments).
"""

__version__ = "0.1.0"
