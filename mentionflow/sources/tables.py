"""Loads the feed's tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionflow.session import use_utc


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table `name` from folder `base`; Parquet keeps pushdown and pruning."""
    use_utc(spark)
    return spark.read.parquet(table_path(base, name))
