"""Run Spark SQL over a DataFrame (a micro-batch or a stream) through a temporary view."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def sql_over(df: DataFrame, sql: str, view: str = "batch") -> DataFrame:
    """Run `sql` with `{view}` naming `df`; the view is dropped once the plan is analysed.

    The view name is made unique per call so concurrent batches cannot see each other.
    """
    name = f"{view}_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(name)
    try:
        out = df.sparkSession.sql(sql.replace("{" + view + "}", name))
        out.schema  # analyse now, while the view exists
        return out
    finally:
        df.sparkSession.catalog.dropTempView(name)
