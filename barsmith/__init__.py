"""barsmith: incremental ingestion and analytics of daily market price bars on Spark.

The package is organised by role:

* ``sources``    -- typed readers for landed feeds, quote panels, configuration tables
                    and the partitioned bar store (read, create, append, merge).
* ``functions``  -- column expressions shared by every job (missing-value tests,
                    six-decimal rounding, whole-volume guards, key helpers).
* ``operators``  -- DataFrame-in / DataFrame-out building blocks: reshaping,
                    start-date planning, quality rules, feed audits, returns,
                    benchmark, corporate-action, economic and portfolio analytics.
* ``plans``      -- end-to-end batch runs (incremental ingest, first load,
                    quote-panel loads, merge of restated bars, crash resume).
* ``streaming``  -- Structured Streaming jobs over the landed feed.
* ``jobs``       -- one function per named job taking ``(spark, tables_dir)``.
"""

__all__ = ["schema"]
