"""partsflow: Spark jobs that turn the raw exports of a car-parts retailer into
analysis-ready tables and reports.

Layers:

* ``functions``  -- Column expressions (text cleaning, lenient parsing, field splits).
* ``operators``  -- generic DataFrame transforms (projection, join chains, skew-safe
  running sums, connected components).
* ``sources``    -- reading exports (Parquet or pipe-delimited text) and writing tables.
* ``plans``      -- the business tables and reports, each a pure DataFrame transform plus
  a ``run_*`` entry point that reads the exports from a folder.
* ``streaming``  -- Structured Streaming versions of the order and facts jobs.
"""

# Part of every folder that holds resumable state; change it with any change to a job.
__version__ = "0.7.0"
