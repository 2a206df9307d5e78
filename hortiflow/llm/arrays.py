"""Sorted arrays that Spark tasks write to the cluster's shared folder and workers map into memory.

Counts of 64-bit keys are combined inside each task, sent as compressed blocks
(one row per task and key range) and summed per range, so a frequent key costs
one entry per task. File names carry a random part and only the names that
succeeded tasks return are read, so repeated or lost tasks do no harm.
"""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflow.session import fresh_path

HELD = 4_000_000


def write_array(folder: str, array: np.ndarray) -> str:
    """Write a one-dimensional array under ``folder`` and return its address."""
    store, path = fs.FileSystem.from_uri(folder)
    name = f"{uuid.uuid4().hex}.{array.dtype.str[1:]}"
    store.create_dir(path)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(memoryview(np.ascontiguousarray(array)).cast("B") if len(array) else b"")
    return f"{folder.rstrip('/')}/{name}"


@lru_cache(maxsize=None)
def map_array(address: str) -> np.ndarray:
    """The array at an address, mapped; a remote file is copied to this machine first, until the process ends."""
    store, path = fs.FileSystem.from_uri(address)
    kind = np.dtype("<" + address.rpartition(".")[2])
    if store.get_file_info(path).size == 0:
        return np.zeros(0, kind)
    if not isinstance(store, fs.LocalFileSystem):
        handle, copy = tempfile.mkstemp(suffix=".array")
        atexit.register(os.unlink, copy)
        with os.fdopen(handle, "wb") as out, store.open_input_stream(path) as source:
            while chunk := source.read(1 << 24):
                out.write(chunk)
        path = copy
    return np.memmap(path, kind, "r")


def pack(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Compress ascending keys (as differences) and the values that go with them."""
    steps = np.diff(keys, prepend=keys.dtype.type(0))
    return zstandard.compress(b"".join([np.uint64(len(keys)).tobytes(), steps.astype(np.uint64).tobytes(),
                                        *(v.astype(np.uint32).tobytes() for v in values)]), 1)


def unpack(block: bytes) -> tuple[np.ndarray, ...]:
    """Keys and values of a packed block."""
    data = zstandard.decompress(block)
    n = int(np.frombuffer(data, np.uint64, 1)[0])
    rest = np.frombuffer(data, np.uint32, offset=8 + 8 * n)
    return (np.cumsum(np.frombuffer(data, np.uint64, n, 8), dtype=np.uint64),
            *(rest[at:at + n] for at in range(0, len(rest), max(n, 1))))


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins in an ordered array."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)


def count_sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and how often each occurs."""
    keys = np.sort(keys)
    at = run_starts(keys)
    return keys[at], np.diff(at, append=len(keys))


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in ascending order and the sums of the values that go with them."""
    order = np.argsort(keys)
    keys = keys[order]
    at = run_starts(keys)
    return keys[at], *(np.add.reduceat(v[order].astype(np.int64), at) if len(at) else v.astype(np.int64) for v in values)


class KeyCounts:
    """Counts keys within a task; gives what it holds as (keys, counts) whenever that gets large."""

    def __init__(self) -> None:
        self.fresh: list[np.ndarray] = []
        self.n = 0

    def add(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        self.fresh.append(keys)
        self.n += len(keys)
        if self.n >= HELD:
            yield from self.rest()

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.n:
            yield count_sorted(np.concatenate(self.fresh))
        self.fresh, self.n = [], 0


def by_range(keys: np.ndarray, parts: int, *values: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Packed blocks of ascending 64-bit keys for each of ``parts`` equal ranges of the key space."""
    cuts = np.searchsorted(keys, range_bounds(parts))
    for part, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(keys)])):
        if a < b:
            yield part, pack(keys[a:b], *(v[a:b] for v in values))


def range_bounds(parts: int) -> np.ndarray:
    """The first key of every range but the first."""
    return np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)


class SortedTable:
    """Ascending keys in one file per key range; ``values`` are files in the same order.

    Without ``values``, a key's value is its rank in the whole table.
    """

    def __init__(self, keys: list[str | None], values: list[str | None] | None = None, firsts: list[int] | None = None) -> None:
        self.keys, self.values, self.firsts = keys, values, firsts
        self.bounds = range_bounds(len(keys))

    def find(self, wanted: np.ndarray, missing: int = 0) -> np.ndarray:
        """The value of each wanted key, ``missing`` for keys that the table lacks."""
        order = np.argsort(wanted)
        ordered = wanted[order]
        found = np.full(len(wanted), missing, np.int64)
        cuts = np.searchsorted(ordered, self.bounds)
        for part, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(wanted)])):
            if a < b and self.keys[part]:
                keys = map_array(self.keys[part])
                at = np.minimum(np.searchsorted(keys, ordered[a:b]), len(keys) - 1)
                same = np.flatnonzero(keys[at] == ordered[a:b])
                found[a + same] = map_array(self.values[part])[at[same]] if self.values else at[same] + self.firsts[part]
        out = np.empty_like(found)
        out[order] = found
        return out


class RowTable:
    """Rows of unsigned 32-bit numbers by row number, ``width`` rows in each file."""

    def __init__(self, files: list[str | None], width: int, columns: int) -> None:
        self.files, self.width, self.columns = files, width, columns

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The rows asked for; zeros for negative numbers."""
        out = np.zeros((len(rows), self.columns), np.int64)
        part = rows // self.width
        for k, file in enumerate(self.files):
            at = np.flatnonzero(part == k) if len(self.files) > 1 else np.flatnonzero(rows >= 0)
            if len(at) and file:
                out[at] = map_array(file).reshape(-1, self.columns)[rows[at] - k * self.width]
        return out


def store_keys(frame: DataFrame, column: str, parts: int) -> SortedTable:
    """Write the distinct values of a 64-bit integer column as a table that tasks can look keys up in."""
    folder = fresh_path(frame.sparkSession, "keys")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = KeyCounts()
        for batch in batches:
            for counted in held.add(batch.column(0).to_numpy().view(np.uint64)):
                yield _block_rows(by_range(counted[0], parts))
        for counted in held.rest():
            yield _block_rows(by_range(counted[0], parts))

    def store(group: pa.Table) -> pa.Table:
        keys, _ = count_sorted(np.concatenate([unpack(b)[0] for b in group["block"].to_pylist()]))
        return pa.table({"part": pa.array([group["part"][0].as_py()], pa.int32()), "n": [len(keys)], "file": [write_array(folder, keys)]})

    files = {r["part"]: r for r in frame.select(F.col(column).cast("bigint")).dropna().mapInArrow(blocks, "part int, block binary")
             .groupBy("part").applyInArrow(store, "part int, n bigint, file string").collect()}
    firsts = np.cumsum([0, *(files[k]["n"] if k in files else 0 for k in range(parts))]).tolist()
    return SortedTable([files[k]["file"] if k in files else None for k in range(parts)], firsts=firsts)


def _block_rows(blocks: Iterator[tuple[int, bytes]]) -> pa.RecordBatch:
    part, block = zip(*blocks)
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(block, pa.binary())], ["part", "block"])
