"""Intermediate tables of one operator run, kept in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateline.session import new_workspace, ship_package


class Scratch:
    """Writes tables as Parquet in a fresh folder and reads them back, so later steps survive lost executors.

    Only folders written by this object are ever deleted.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_workspace(spark, name)
        self._written: set[str] = set()
        ship_package(spark)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables of this run that no later step reads."""
        for name in self._written & set(names):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(name)
