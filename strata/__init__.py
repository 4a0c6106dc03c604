"""strata: a Spark-native medallion pipeline for retail landing data.

Landing Parquet files are ingested into an append-only bronze layer with
Structured Streaming, cleaned into silver snapshots, and loaded into a star
schema (a type 1 customer dimension, a type 2 product dimension and an order
fact). Analytics, data-quality reports and streaming views are built on the
same operators. Every operator is a function from DataFrames to DataFrames, so
Catalyst sees one declarative plan per job.

Subpackages:

* ``functions``  column expressions (mail domain, order time, SQL/Python UDFs)
* ``operators``  DataFrame operators (dedup, merges, keys, rankings, SCDs)
* ``sources``    landing readers, schemas and the table store
* ``plans``      end-to-end jobs, each taking a SparkSession and paths
* ``streaming``  file-stream ingestion and continuously maintained tables
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
