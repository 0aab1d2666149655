"""ledgerlens: business analytics reports and loading jobs as Spark DataFrame plans.

The library is organised as:

* ``sources``   -- typed readers for the Parquet and CSV inputs, and table writers.
* ``functions`` -- Column expressions: fiscal calendar, Sunday weeks, case-insensitive
  text, money units and safe ratios.
* ``operators`` -- schema-independent DataFrame patterns (shares, top-N per group,
  first threshold crossing, period growth, data-quality audits, consecutive ids).
* ``plans``     -- the reports and batch jobs of each business area (sales, card spend,
  survey, operations, social, film catalogue) plus the named-report entry point.
* ``streaming`` -- Structured Streaming jobs over the product event log.

Every report is a function from DataFrames to a DataFrame and never collects data
to the Spark driver; a ``run_*`` companion loads the named tables from a folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
