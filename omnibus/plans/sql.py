"""Running SQL text over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql(spark: SparkSession, text: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword and run ``text``.

    ``args`` fills the text's named parameters (``:name``) with plain values.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args)
