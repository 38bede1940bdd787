"""tidemark: a Spark-native engine for tagged time series.

Points are rows of ``(metric, ts, value, tags, series_key)``.  Everything in
this package is a function from DataFrames (or Columns) to DataFrames (or
Columns), so each step composes with ``DataFrame.transform`` and stays inside
Catalyst: filters reach the Parquet scan, aggregations run map-side first, and
no operator pulls data to the Spark driver.
"""

__version__ = "0.1.0"
