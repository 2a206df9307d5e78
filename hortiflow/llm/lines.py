"""Delete runs of lines that occurred earlier in the corpus, found by winnowing.

A run is ``run`` consecutive lines that are not blank, or fewer that hold ``long_line`` words
together. Each such window selects the line with the least hash as its fingerprint, so
two equal runs always share one. Only windows around fingerprints that occur more than
once are compared: such matches, extended to both sides of the shared line, are the runs
that repeat. A run's first occurrence stays, by document id, then by position; the lines
of all later ones go. Letter case of A to Z doesn't count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hortiflow.llm.frames import pieces, with_text_columns, without
from hortiflow.llm.tokens import WHITE_SPACE, byte_values, hash_spans, ngrams, separators, slices, text_buffers, word_spans

BREAK = separators((0x0A, 0x0A))
MARKS = "array<struct<mark:bigint,runs:array<struct<at:int,n:int,run:bigint>>>>"


def fingerprints(texts: pa.Array, run: int, long_line: int) -> list[list[dict]]:
    """Per text, the selected line hashes, each with the runs around it: first line (blank ones not counted), length, hash."""
    out: list[list[dict]] = [[] for _ in texts]
    data, offsets = text_buffers(texts)
    for row, last in slices(offsets):
        bounds = offsets[row:last + 1]
        own = data[bounds[0]:bounds[-1]]
        starts, stops, first = filled_lines(data, bounds)
        lines = hash_spans(byte_values(own), starts, stops)
        words, _, _ = word_spans(data, bounds, WHITE_SPACE)
        doc = np.repeat(np.arange(row, last), np.diff(first))
        before, upto = np.searchsorted(words, starts), np.searchsorted(words, stops)
        found = [(doc[:0], lines[:0], doc[:0], doc[:0], lines[:0])]
        for size in range(1, min(run, len(lines)) + 1):
            at = np.arange(len(lines) - size + 1)
            at = at[(doc[at] == doc[at + size - 1]) & ((size == run) | (upto[at + size - 1] - before[at] >= long_line))]
            least = np.min([lines[at + k] for k in range(size)], axis=0)
            found.append((doc[at], least, at, np.full_like(at, size), ngrams(lines, size)[at]))
        docs, marks, at, n, runs = (np.concatenate(x) for x in zip(*found))
        selected: dict[tuple[int, int], list[dict]] = {}
        for d, mark, a, length, hashed in zip(docs.tolist(), marks.view(np.int64).tolist(), (at - first[docs - row]).tolist(), n.tolist(), runs.view(np.int64).tolist()):
            selected.setdefault((d, mark), []).append({"at": a, "n": length, "run": hashed})
        for (d, mark), around in selected.items():
            out[d].append({"mark": mark, "runs": around})
    return out


def filled_lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each line that holds more than white space, and the index of each text's first one."""
    starts, stops, first = word_spans(data, bounds, BREAK)
    words, _, _ = word_spans(data, bounds, WHITE_SPACE)
    filled = np.searchsorted(words, stops) > np.searchsorted(words, starts)
    return starts[filled], stops[filled], np.concatenate([[0], np.cumsum(filled)])[first]


def without_lines(text: str, gone: set[int]) -> str:
    """``text`` less the lines with these numbers, blank lines not counted."""
    kept, number = [], -1
    for line in text.split("\n"):
        filled = bool(line.strip(" \t\n\v\f\r"))
        number += filled
        if not (filled and number in gone):
            kept.append(line)
    return "\n".join(kept)


def drop_repeated_runs(docs: DataFrame, run: int = 3, long_line: int = 50, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """``docs`` with later occurrences of repeated runs cut from the text, and ``lines_cut``, the number of lines cut.

    Rows with equal id and text count as one row and fare alike. Null and blank texts stay
    as they are; a text that repeats wholly becomes empty or blank. A column named
    ``lines_cut`` is replaced.
    """
    docs = without(docs, ["lines_cut", "_own", "_gone"]).withColumn("_own", F.xxhash64(row_id, text))
    marked = with_text_columns(docs.select(F.col(row_id).alias("id"), "_own", F.col(text).alias("text")), f"marks {MARKS}",
                               lambda: lambda texts: [fingerprints(texts, run, long_line)])
    found = marked.select("id", "_own", F.inline("marks"))
    repeated = found.groupBy("mark").agg(F.count(F.lit(1)).alias("times"), F.max(F.size("runs")).alias("most")).where("times > 1 or most > 1")
    near = found.join(repeated.select("mark"), "mark", "left_semi").select("id", "_own", F.inline("runs"))
    place = F.struct("id", "_own", "at")
    first = near.groupBy("run", "n").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1").drop("times")
    later = near.join(first, ["run", "n"]).where(place > F.col("first"))
    gone = later.groupBy("_own").agg(F.collect_set(F.struct("at", "n")).alias("_gone"))
    joined = docs.join(gone, "_own", "left").drop("_own")
    schema = StructType([f for f in joined.schema if f.name != "_gone"]).add("lines_cut", "integer", False)

    def cut(batches):
        for whole in batches:
            for batch in pieces(whole):
                texts, counts = batch.column(text).to_pylist(), np.zeros(len(batch), np.int32)
                for row, runs in enumerate(batch.column("_gone").to_pylist()):
                    if runs:
                        lines = {r["at"] + k for r in runs for k in range(r["n"])}
                        texts[row], counts[row] = without_lines(texts[row], lines), len(lines)
                yield pa.RecordBatch.from_arrays([pa.array(texts, f.type) if f.name == text else batch.column(f.name) for f in batch.schema if f.name != "_gone"]
                                                 + [pa.array(counts)], schema=pa.schema([*[f for f in batch.schema if f.name != "_gone"], pa.field("lines_cut", pa.int32())]))

    return joined.mapInArrow(cut, schema)
