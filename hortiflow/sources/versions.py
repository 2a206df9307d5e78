"""Tables that keep every version: a write adds files, and becomes visible by one small record written last.

A table folder holds ``data/``, one folder of Parquet files per write, and ``versions/``, one JSON
record per version that lists the data folders it consists of. Readers use the record with the
highest number. A run that stops before its record is written therefore leaves the table as it was,
and nothing is ever overwritten while it is being read. Folders that a new version leaves alone
are shared with the one before. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hortiflow.operators.merge import merge_upsert

_RECORD = "version bigint, label string, written timestamp_ntz, schema string, folders array<struct<part date, folder string>>"
_PART = "_part"


class VersionedTable:
    """The table in the folder ``path``.

    With ``grain`` 'month' or 'day', rows lie in one folder per month or day of the column ``day``, so that a merge
    rewrites only the months or days that new rows touch.
    """

    def __init__(self, spark: SparkSession, path: str, grain: str | None = None, day: str = "date"):
        if grain not in (None, "day", "month"):
            raise ValueError(f"unknown grain {grain!r}")
        self.spark, self.path, self.grain, self.day = spark, path.rstrip("/"), grain, day

    def versions(self) -> DataFrame:
        """One record per version: its number, label, load time, schema and data folders."""
        try:
            return self.spark.read.schema(_RECORD).json(f"{self.path}/versions")
        except AnalysisException:
            return self.spark.createDataFrame([], _RECORD)

    def current(self, at: _dt.datetime | None = None) -> Row | None:
        """The record of the newest version, or of the newest one written up to ``at``; None before the first."""
        found = self.versions()
        if at is not None:
            found = found.where(F.col("written") <= F.lit(at).cast("timestamp_ntz"))
        return found.orderBy(F.col("version").desc()).first()

    def read(self, at: _dt.datetime | None = None, parts: Sequence[_dt.date] | None = None) -> DataFrame:
        """The rows of a version, see :meth:`current`, or only those of the given months or days."""
        record = self.current(at)
        if record is None:
            raise FileNotFoundError(f"no version of the table {self.path}")
        return self._rows(record, parts)

    def _rows(self, record: Row, parts: Sequence[_dt.date] | None = None) -> DataFrame:
        folders = [f"{self.path}/{f['folder']}" for f in record["folders"] if parts is None or f["part"] in parts]
        schema = StructType.fromJson(json.loads(record["schema"]))
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _part(self) -> Column:
        return F.trunc(self.day, "month") if self.grain == "month" else F.col(self.day)

    def parts_of(self, rows: DataFrame) -> list[_dt.date | None]:
        """The months or days that rows belong to: as many as the calendar has, not as there are rows."""
        return [r[0] for r in rows.select(self._part()).distinct().collect()] if self.grain else [None]

    def _store(self, rows: DataFrame) -> list[dict]:
        folder = f"data/{uuid.uuid4().hex}"
        if self.grain is None:
            rows.write.parquet(f"{self.path}/{folder}")
            return [{"part": None, "folder": folder}]
        # Rows of a part meet in few files, and a large part is split over several tasks.
        split = rows.withColumn(_PART, self._part()).hint("rebalance", _PART)
        split.write.partitionBy(_PART).parquet(f"{self.path}/{folder}")
        try:
            written = self.spark.read.parquet(f"{self.path}/{folder}").select(F.col(_PART).cast("date")).distinct().collect()
        except AnalysisException:  # no rows, so no files
            return []
        return [{"part": r[0], "folder": f"{folder}/{_PART}={r[0] or '__HIVE_DEFAULT_PARTITION__'}"} for r in written]

    def _switch(self, before: Row | None, folders: list, schema: StructType, label: str | None, written: _dt.datetime | None) -> None:
        record = (before["version"] + 1 if before else 1, label, written or _dt.datetime.now(), schema.json(),
                  [(f["part"], f["folder"]) for f in folders])
        self.spark.createDataFrame([record], _RECORD).coalesce(1).write.mode("append").json(f"{self.path}/versions")

    def replace(self, rows: DataFrame, keep_schema: bool = False, label: str | None = None, written: _dt.datetime | None = None) -> None:
        """Make ``rows`` the whole table; with ``keep_schema`` they take the columns and types that it has."""
        before = self.current()
        if keep_schema and before:
            rows = _as(rows, StructType.fromJson(json.loads(before["schema"])))
        self._switch(before, self._store(rows), rows.schema, label, written)

    def append(self, rows: DataFrame, label: str | None = None, written: _dt.datetime | None = None) -> None:
        """Add ``rows``; a rerun adds them again."""
        before = self.current()
        if before:
            rows = _as(rows, StructType.fromJson(json.loads(before["schema"])))
        self._switch(before, [*(before["folders"] if before else []), *self._store(rows)], rows.schema, label, written)

    def replace_parts(self, rows: DataFrame, parts: Sequence[_dt.date | None], label: str | None = None,
                      written: _dt.datetime | None = None) -> None:
        """Make ``rows`` all there is of the given months or days; the others stay."""
        before = self.current()
        kept = [f for f in before["folders"] if f["part"] not in parts] if before else []
        self._switch(before, [*kept, *self._store(rows)], rows.schema, label, written)

    def merge(self, rows: DataFrame, keys: Sequence[str], update: Sequence[str] | None = None, label: str | None = None,
              written: _dt.datetime | None = None) -> None:
        """Update the rows that ``rows`` match on ``keys`` (which hold the day, if there is a grain) and insert the others.

        Raises when several new rows match one stored row.
        """
        before = self.current()
        if before is None:
            return self.replace(rows, label=label, written=written)
        parts = self.parts_of(rows)
        if parts:
            stored = self._rows(before, parts)
            self.replace_parts(merge_upsert(stored, _as(rows, stored.schema), keys, update), parts, label, written)


def _as(rows: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema``, by name and in its types; those that ``rows`` lacks are null."""
    return rows.select([(F.col(f"`{f.name}`") if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
