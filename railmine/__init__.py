"""Spark-native mining of highway-rail grade crossing accident reports.

The package is organised by role:

* ``sources``   reading the report, county and railroad tables, CSV files and the batch ingest job;
* ``streaming`` the incremental (Structured Streaming) ingest job;
* ``functions`` Column-level expressions (number parsing, name keys, code repairs);
* ``operators`` DataFrame-to-DataFrame building blocks (profiling, imputation, binning, encoding,
  pattern mining, classification, clustering, geocoding);
* ``plans``     the end-to-end analyses and the jobs that run them over a folder of tables.

Every operator takes and returns DataFrames or Columns. Fitted state (fill values, decile cuts,
scaling statistics, cluster centres) is small and bounded; the row-level work always stays in Spark.
"""

__all__ = ["functions", "operators", "plans", "presets", "sources", "streaming"]
