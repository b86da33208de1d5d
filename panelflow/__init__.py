"""panelflow: complete entity-by-year indicator panels and roll them up into regional accounts.

The library is a set of DataFrame -> DataFrame operators that run on Spark:

* ``sources``   typed scans of the raw download tables and the partitioned result table,
* ``functions`` column expressions shared by the operators,
* ``operators`` current-cell reduction, interpolation, overrides, ratio imputation,
  balancing, clipping, regional roll-ups, data checks and profiles,
* ``plans``     whole jobs (one year and mapping version, batches, backfills) that take
  a folder of tables and return DataFrames,
* ``streaming`` Structured Streaming variants that keep results current as downloads arrive.
"""

__all__ = ["config"]
