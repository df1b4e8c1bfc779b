"""commentlab: cleaning, profiling and stance classification of forum
comment dumps on Spark.

functions  column expressions (text cleaning, label parsing)
operators  DataFrame operators (filters, joins, term statistics, features,
           splits, evaluation, classifiers, latest-copy tables)
sources    table readers, raw JSON/CSV ingest, Parquet sinks and staging
plans      whole jobs over a folder of tables
streaming  Structured Streaming jobs over landing folders
"""

__version__ = "0.1.0"
