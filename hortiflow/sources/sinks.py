"""Load modes for checked tables stored as Parquet folders.

Every write is synchronous and raises on failure. A table that is being read
is never overwritten in place: merges write a new copy. Tables that loads keep
current are versioned, see ``sources.versions``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException



def append(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    """Add rows; a rerun adds them again."""
    df.write.mode("append").partitionBy(*partition_cols).parquet(path)


def overwrite(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    """Replace the rows and the schema."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_cols).parquet(path)


def _schema_of(spark: SparkSession, path: str):
    """The schema of an existing table folder, or None when there is none yet."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException:
        return None


def truncate_load(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Empty the table, then load ``df``, keeping the table's existing schema (types and column order)."""
    target_schema = _schema_of(spark, path)
    if target_schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target_schema.fields])
    df.write.mode("overwrite").parquet(path)


def skip_empty(df: DataFrame, path: str, mode: str = "overwrite") -> bool:
    """Write unless ``df`` is empty; an empty result leaves the target untouched. Returns whether it wrote."""
    if df.isEmpty():
        return False
    df.write.mode(mode).parquet(path)
    return True


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], files_per_partition: int = 1) -> None:
    """Replace only the partitions present in ``df``; other partitions keep their files.

    Each partition is written by ``files_per_partition`` tasks, chosen by a hash
    of the row, so a large partition is not written by one task and a replayed
    write produces the same files.
    """
    spread = [F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))] \
        if files_per_partition > 1 else []
    (df.repartition(*partition_cols, *spread).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


def append_to_table(df: DataFrame, table: str) -> None:
    """Append rows by column position to a catalog table; existing rows are never replaced."""
    df.write.insertInto(table, overwrite=False)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a relational table over JDBC."""
    df.write.jdbc(url=url, table=table, mode="append", properties=properties or {})
