"""Reading the lake's Parquet tables by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read one table; selecting columns here lets the scan read only those."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def register_views(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Register tables as temporary views under their own names."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
