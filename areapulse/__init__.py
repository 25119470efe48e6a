"""areapulse: Spark-native analytics for city incident records.

The package cleans a raw incident export, keeps each incident's newest version,
aggregates incidents into monthly and yearly area panels, enriches them with census
and health measures, forecasts next year's counts and levels, classifies incidents,
clusters similar areas and evaluates the models. Every step is a DataFrame
operator or a ``pyspark.ml`` stage, so Catalyst plans the whole job.

Layout:
    sources    readers and writers with explicit schemas
    functions  column expressions (parsing, cleaning, hashing, bucketing)
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs, one function per named query
    streaming  Structured Streaming versions of the ingest and merge jobs
"""

__version__ = "0.1.0"
