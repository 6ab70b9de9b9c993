"""Plant operations analytics on Spark.

The package is organised by layer:

* ``sources``   - table readers and writers (Parquet, CSV, catalog tables).
* ``functions`` - column expressions shared by many operators (rounding,
  unit conversions, failure coding, seeded hashing).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks grouped by
  domain: profiling, cleaning, warehouse, reports, model, downtime, BOM
  index, time study, decisions, fleet and documents.
* ``plans``     - runnable jobs.  Each takes a ``SparkSession`` and the folder
  holding the input tables and returns a ``DataFrame``.
* ``streaming`` - Structured Streaming versions of the ingest and windowed
  jobs.
"""

__version__ = "0.1.0"
