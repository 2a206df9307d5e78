"""Reading staging tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hortiflow.sources import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan one staging table under its declared schema, optionally pruned to ``columns``.

    The projection is applied right after the scan, so Parquet reads only the
    listed columns and later filters are pushed into the scan.
    """
    schema = schemas.STAGING.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(base, name))
    if columns is not None:
        df = df.select(*columns)
    return df


class Staging:
    """Lazy access to the staging tables of one folder: ``Staging(spark, base).daily_inbound``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.STAGING:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.base, name, columns)


def register_views(spark: SparkSession, base: str, names) -> None:
    """Register staging tables as temporary views named after them, for SQL jobs."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)


def scan_sql(spark: SparkSession, base: str, query: str, names) -> DataFrame:
    """Run a SQL query (CTEs, derived tables) over the named staging tables."""
    register_views(spark, base, names)
    return spark.sql(query)
