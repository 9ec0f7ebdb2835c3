"""Pitch-tracking analytics on Apache Spark.

Landed CSV exports become an append-only bronze table, typed and upserted
silver, and gold predictions of a boosted-tree called-strike model. Every
stage is a Spark DataFrame, Structured Streaming or MLlib job.
"""

__version__ = "0.1.0"
