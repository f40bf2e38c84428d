"""sparkmine: survey cleaning, rating prediction and frequent-itemset mining on Spark.

Every operator takes DataFrames (plus column names and parameters) and returns
DataFrames, so the work stays on the cluster and Catalyst plans it.

Sub-packages:

* ``sources``   -- table readers, CSV/text readers and writers.
* ``functions`` -- column expressions (strict number parsing, saturating casts,
  clamps, error buckets, report rendering).
* ``operators`` -- the data work: survey statistics, partition layouts, rating
  ingest, business snapshots, evaluation, user-based CF, ALS, itemset mining and
  sketches.
* ``plans``     -- named jobs that read the tables of a data folder and run the
  operators end to end.
* ``streaming`` -- Structured Streaming versions of the ingest and statistics jobs.
"""

__version__ = "0.1.0"
