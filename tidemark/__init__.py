"""tidemark: incremental ingest and maintenance of classified listings on Apache Spark.

The package turns captured web pages into typed listing records, ingests only
what is new since the previous run (per-scope watermarks, seen-URL lists and
newsletter weeks), geocodes place names, compares run snapshots, sweeps dead
listings out of a sharded catalog, and archives or rolls back runs.  Every
operator is a function from DataFrames to DataFrames, so jobs compose with
``DataFrame.transform`` and run unchanged in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
