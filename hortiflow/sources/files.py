"""File sources and sinks: CSV with quarantine of malformed lines, JSON Lines, and headerless
CSV loaded by position into a table.

Every reader takes a declared schema; nothing is inferred. Files are read where
they lie (any Hadoop-compatible path), split across tasks unless a format
forces otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from hortiflow.functions.numbers import nan_to_null
from hortiflow.sources import sinks

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
RAW_LINE = "raw_line"
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str, header: bool = True, timestamp_format: str = TIMESTAMP_FORMAT,
              rows_per_file: int = ROWS_PER_FILE) -> None:
    """Comma-separated text, fields quoted where needed, null as an empty field.

    Readers that allow line breaks in fields take each file in one task, so no file has more than ``rows_per_file`` rows.
    """
    (df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).option("header", header).option("timestampFormat", timestamp_format)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", timestamp_format).option("nullValue", "").option("emptyValue", "")
       .option("escape", '"').csv(path))


def read_csv_checked(spark: SparkSession, path: str, schema: StructType, header: bool = True,
                     timestamp_format: str = TIMESTAMP_FORMAT, multi_line: bool = False) -> DataFrame:
    """Read CSV under a declared schema; lines that do not fit it are kept whole, not guessed at.

    Returns the typed columns, ``outcome`` ('loaded' or 'quarantined') and
    ``raw_line`` (the text of a quarantined line, else null). A line is
    quarantined when its field count differs from the schema or a non-empty
    field fails its type.
    """
    with_raw = StructType(list(schema.fields) + [StructField(RAW_LINE, StringType(), True)])
    df = (spark.read.schema(with_raw).option("header", header).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", RAW_LINE).option("enforceSchema", True)
          .option("timestampFormat", timestamp_format).option("timestampNTZFormat", timestamp_format)
          .option("nullValue", "").option("multiLine", multi_line).option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    bad = F.col(RAW_LINE).isNotNull()
    typed = [F.when(~bad, F.col(f"`{f.name}`")).alias(f.name) for f in schema.fields]
    return df.select(F.when(bad, F.lit("quarantined")).otherwise(F.lit("loaded")).alias("outcome"), *typed,
                     F.col(RAW_LINE))


def ingest_csv(spark: SparkSession, path: str, schema: StructType, quarantine_path: str, header: bool = True,
               multi_line: bool = True) -> DataFrame:
    """Read a CSV delivery as :func:`read_csv_checked` does, and store its malformed lines in ``quarantine_path``.

    Quoted fields may hold line breaks, which makes each file one task: deliver large exports as several files, or
    turn ``multi_line`` off where no field has breaks. The parsed delivery is kept, so files are read once.
    """
    parsed = read_csv_checked(spark, path, schema, header, multi_line=multi_line)
    if multi_line:
        # The reader keeps the line break that ends a malformed line.
        parsed = parsed.withColumn(RAW_LINE, F.regexp_replace(RAW_LINE, r"\r?\n\z", ""))
    parsed = parsed.checkpoint(eager=True)
    parsed.where("outcome = 'quarantined'").select(RAW_LINE).write.mode("errorifexists").parquet(quarantine_path)
    return parsed


def write_json_lines(df: DataFrame, path: str) -> None:
    """UTF-8 JSON Lines, one object per row keyed by column name; NaN is written as null."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    out = df.select(*[nan_to_null(F.col(f"`{c}`")).alias(c) if c in floats else F.col(f"`{c}`")
                      for c in df.columns])
    out.write.mode("errorifexists").option("encoding", "UTF-8").option("timestampNTZFormat", JSON_TIMESTAMP).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines back under a declared schema."""
    return spark.read.schema(schema).option("encoding", "UTF-8").option("timestampNTZFormat", JSON_TIMESTAMP).json(path)


def read_csv_by_position(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True,
                         timestamp_format: str | None = None) -> DataFrame:
    """Headerless CSV read by column position into the schema's names and types.

    ``multi_line`` accepts quoted fields that span lines (free text); it makes
    each file one task, which suits small daily extracts.
    """
    reader = (spark.read.schema(schema).option("header", False).option("nullValue", "").option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("multiLine", multi_line).option("mode", "FAILFAST"))
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format).option("timestampNTZFormat", timestamp_format)
    df = reader.csv(path)
    # Empty text and null are the same thing in a CSV field.
    return df.select(*[F.nullif(F.col(f"`{f.name}`"), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in schema.fields])


def csv_into_table(spark: SparkSession, path: str, table: str, schema: StructType, location: str,
                   multi_line: bool = True, timestamp_format: str | None = None) -> DataFrame:
    """Append a headerless CSV file to a catalog table by column position, creating the table if absent.

    Existing rows are never replaced; loading the same file twice doubles its rows.
    """
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{location}'")
    rows = read_csv_by_position(spark, path, schema, multi_line, timestamp_format)
    sinks.append_to_table(rows, table)
    return spark.table(table)
