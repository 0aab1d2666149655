"""Reports and batch jobs, one module per business area.

* ``sales``      -- fiscal-calendar sales and the gross-to-net waterfall (top-N, shares, grids,
  reconciliation, lookups).
* ``card``       -- card-spend reports (shares, peaks, threshold crossing, growth, extremes, paging).
* ``survey``     -- survey cleaning and tabulation, exact and approximate column cardinality.
* ``ops``        -- review throughput of the job review log; engagement, growth and retention of
  the product event log; email rates.
* ``quality``    -- key, reference and column-rule audits; consecutive review ids.
* ``social``     -- social-network activity reports over users, photos, likes and tags.
* ``film``       -- film-catalogue reports over films, financial records and casts.
* ``loads``      -- load, merge and append jobs that write partitioned tables with quarantine.
* ``procedures`` -- named reports callable from SQL (table functions, stacked views) or by name.

Each report is a function of DataFrames; its ``run_*`` companion reads the tables it needs
from a folder of ``<name>.parquet`` files.
"""
