"""tessera: spatial, sensor and tabular analytics as Spark DataFrame jobs.

Every public job is a plain function from a SparkSession (and a folder of
Parquet tables, or DataFrames) to a lazy DataFrame.  The heavy lifting is
left to Catalyst: filters and projections reach the Parquet scan, joins are
equi-joins on tile or bucket keys, and aggregations use map-side partial
aggregation before any shuffle.
"""

__version__ = "0.1.0"
