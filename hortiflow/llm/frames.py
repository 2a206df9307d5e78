"""Run a function over the text of each row, in Arrow batches, next to the row's other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from hortiflow.session import fresh_path

PIECE_BYTES = 4 << 20
_PASSES: WeakKeyDictionary = WeakKeyDictionary()  # for frames that with_text_columns gave: the rows it took and what it does to them


def without(frame: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns whose names equal any of ``names``, whatever their case."""
    taken = {name.lower() for name in names}
    return frame.select([frame[f"`{c.replace('`', '``')}`"] for c in frame.columns if c.lower() not in taken])


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to the session's shared work folder and read back, so that it is computed once."""
    path = fresh_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def pieces(batch: pa.RecordBatch, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``limit`` bytes, one row at least."""
    rows = max(1, int(len(batch) * limit / max(batch.nbytes, 1)))
    for at in range(0, len(batch), rows):
        yield batch.slice(at, rows)


def with_text_columns(docs: DataFrame, schema: str, start: Callable[[], Callable[[pa.Array], list]],
                      text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``schema`` (a DDL string) added by a function of the text column.

    ``start()`` runs once in each task and returns that function, which gets an Arrow
    array of texts and gives one list or array per new column. Columns of ``docs``
    that bear a new column's name are replaced. If ``docs`` comes straight from this
    function and isn't cached, both functions run in one pass, so a task has one Python
    worker and one copy of the rows on their way to it, not two.
    """
    added: StructType = _parse_datatype_string(schema)
    cached = docs.storageLevel.useMemory or docs.storageLevel.useDisk
    source, steps = _PASSES.get(docs, (None, [])) if not cached else (None, [])
    if source is None:
        source = docs = without(docs, added.names)
    taken = {name.lower() for name in added.names}
    kept = [k for k, name in enumerate(docs.columns) if name.lower() not in taken]
    column = kept[[docs.columns[k] for k in kept].index(text)]
    steps = [*steps, (start, column, kept, to_arrow_schema(added))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        works = [(start(), *rest) for start, *rest in steps]
        for whole in batches:
            for batch in pieces(whole):
                columns, names = batch.columns, batch.schema.names
                for work, column, kept, arrow in works:
                    made = [pa.array(x, type=f.type) for x, f in zip(work(columns[column]), arrow)]
                    columns, names = [*(columns[k] for k in kept), *made], [*(names[k] for k in kept), *arrow.names]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    # Columns go by number on the way, as names with dots in them can't be looked up.
    fields = [*(docs.schema.fields[k] for k in kept), *added.fields]
    found = source.toDF(*map(str, range(len(source.columns)))).mapInArrow(run, StructType(fields))
    _PASSES[found] = source, steps
    return found
