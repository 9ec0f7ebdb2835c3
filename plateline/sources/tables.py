"""Reading the tables a job works on."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table folder holds data files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def _columns_path(path: str) -> str:
    return f"{path.rstrip('/')}/_columns"


def table_columns(spark: SparkSession, path: str) -> T.StructType:
    """The columns of a growing table: those recorded beside it, else those of all its files."""
    jvm = spark.sparkContext._jvm
    recorded = jvm.org.apache.hadoop.fs.Path(f"{_columns_path(path)}/_SUCCESS")
    if recorded.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(recorded):
        return T.StructType.fromJson(json.loads(spark.read.text(_columns_path(path)).first()[0]))
    return spark.read.option("mergeSchema", "true").parquet(path).schema if table_exists(spark, path) else T.StructType()


def widen_table(spark: SparkSession, path: str, columns: T.StructType) -> T.StructType:
    """Record further columns of an append-only table; its files stay as they are and read them as null.

    A column keeps its type for good: another one raises ValueError before anything is written.
    """
    known = table_columns(spark, path)
    types = {f.name: f.dataType for f in known}
    clashes = [f.name for f in columns if f.name in types and types[f.name] != f.dataType]
    if clashes:
        raise ValueError(f"columns of another type than in {path}: {', '.join(clashes)}")
    wider = T.StructType(known.fields + [T.StructField(f.name, f.dataType) for f in columns if f.name not in types])
    if len(wider) > len(known):
        spark.createDataFrame([(wider.json(),)], "value string").coalesce(1).write.mode("overwrite").text(_columns_path(path))
    return wider


def read_growing_table(spark: SparkSession, path: str) -> DataFrame:
    """A table with all columns it has ever had, null where older files lack them."""
    return spark.read.schema(table_columns(spark, path)).parquet(path)
