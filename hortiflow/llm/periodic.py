"""Stretches of text that repeat one period over and over, and texts with each cut down to its first period.

A run is a longest stretch of words in which words ``period`` apart are equal; the period is
the smallest such distance. Runs are found with a suffix automaton of the words. Its states
form a tree, in which the way from a prefix of the text to the root holds all suffixes of that
prefix. As words are appended one by one, each way is walked and coloured with the number of
the new word (the access of a link-cut tree); the colours it had say where each suffix ended
last. A suffix at least as long as the distance to that end is a square, and its length plus
the distance is the whole repetition so far. The tree is complete before the walks begin, so
its preferred paths are kept as stacks on fixed heavy paths: a walk meets few of them however
long the text is.

Most words can't lie in a run that repeats often enough: within such a run, each word recurs
within a small part of the run's length. Those that don't are ruled out first, which loses no
run, and the automaton is built for the stretches that remain.

Null texts, and texts without words, have no runs and collapse to the empty text. Words are
equal if all their bytes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hortiflow.llm.frames import with_text_columns
from hortiflow.llm.tokens import WHITE_SPACE, hash_spans, mix, slices, text_buffers, word_spans

SHORTEST = 6
EXPONENT = 4
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and length of each state, and the state of each prefix of ``words``."""
    steps, link, length, ends = [{}], [-1], [0], []
    last = 0
    for n, word in enumerate(words, 1):
        state = len(link)
        steps.append({})
        length.append(n)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at < 0:
            link.append(0)
        elif length[to := steps[at][word]] == length[at] + 1:
            link.append(to)
        else:
            copy = state + 1
            steps.append(dict(steps[to]))
            length.append(length[at] + 1)
            link += [copy, link[to]]
            link[to] = copy
            while at >= 0 and steps[at].get(word) == to:
                steps[at][word] = copy
                at = link[at]
        ends.append(state)
        last = state
    return link, length, ends


def _path_heads(link: list[int], length: list[int]) -> list[int]:
    """For each state, the top of its heavy path, which goes from each state to its largest subtree."""
    order = np.argsort(length, kind="stable").tolist()
    size, largest, heavy = [1] * len(link), [0] * len(link), [-1] * len(link)
    for state in reversed(order[1:]):
        above = link[state]
        size[above] += size[state]
        if size[state] > largest[above]:
            largest[above], heavy[above] = size[state], state
    head = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            head[state] = head[link[state]]
    return head


def repetitions(words: list[int]) -> dict[tuple[int, int], int]:
    """The end of every stretch that repeats its smallest period at least twice, by (start, period)."""
    link, length, ends = _automaton(words)
    head = _path_heads(link, length)
    colours: dict[int, list[tuple[int, int]]] = {}
    found: dict[tuple[int, int], int] = {}
    for now, state in enumerate(ends):
        seen = now
        while state > 0:
            top, reach = head[state], length[state]
            path = colours.setdefault(top, [])
            met = []
            while path and path[-1][0] <= reach:
                met.append(path.pop())
            if path and (not met or met[-1][0] < reach):
                met.append((reach, path[-1][1]))
            path.append((reach, now))
            for same, end in reversed(met):
                # Only the longest suffix with a colour tells how far the repetition goes back.
                if end != seen and now - end <= same:
                    found[now + 1 - same - (now - end), now - end] = now + 1
                seen = end
            state = link[top]
    return found


def _candidates(words: np.ndarray, shortest: int, exponent: int) -> Iterator[tuple[int, int, int]]:
    """(first word, begin, end) of stretches that hold all runs, less their first periods, between begin and end."""
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    back = np.full(len(words), len(words) + 1)
    same = np.flatnonzero(ordered[1:] == ordered[:-1])
    back[order[same + 1]] = order[same + 1] - order[same]
    alive = back * (exponent - 1) <= len(words)
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], alive, [False]])))
        begins, ends = edges[::2], edges[1::2]
        sizes = ends - begins
        left = np.zeros(len(words), np.int64)
        left[alive] = np.repeat(np.where(sizes * exponent >= shortest * (exponent - 1), sizes, 0), sizes)
        still = alive & (back * (exponent - 1) <= left)
        if still.sum() == alive.sum():
            break
        alive = still
    yield from zip(np.maximum(begins - sizes // (exponent - 1), 0).tolist(), begins.tolist(), ends.tolist())


def find_runs(words: np.ndarray, shortest: int = SHORTEST, exponent: int = EXPONENT) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run of ``words`` with at least ``shortest`` words and ``exponent`` periods, in order."""
    runs = []
    for first, begin, end in _candidates(words, shortest, exponent):
        _, part = np.unique(words[first:end], return_inverse=True)
        for (start, period), stop in repetitions(part.tolist()).items():
            if stop - start >= max(shortest, exponent * period) and first + start + period >= begin:
                runs.append((first + start, stop - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(texts: pa.Array, shortest: int, exponent: int) -> list[list]:
    data, offsets = text_buffers(texts)
    runs: list[list] = [[] for _ in range(len(texts))]
    kept: list[str] = []
    for row, last in slices(offsets):
        own = data[offsets[row]:offsets[last]]
        starts, stops, first = word_spans(data, offsets[row:last + 1], WHITE_SPACE)
        text = np.repeat(np.arange(last - row), np.diff(first))
        # Words of different texts are made to differ, so one pass serves all texts of the slice.
        words = hash_spans(_BYTES[own], starts, stops) ^ mix(text.astype(np.uint64))
        keep = np.ones(len(words), bool)
        for start, length, period in find_runs(words, shortest, exponent):
            begin = int(first[text[start]])
            runs[row + int(text[start])].append({"start": start - begin, "length": length, "period": period})
            keep[start + period:start + length] = False
        starts, stops, text = starts[keep], stops[keep], text[keep]
        ends_text = np.append(text[1:] != text[:-1], True)[:len(text)]
        size = stops - starts + ~ends_text
        at = np.cumsum(size)
        # Each kept word, with the byte after it turned into a space unless the text ends there.
        source = np.arange(at[-1] if len(at) else 0) + np.repeat(starts - at + size, size)
        out = own[source]
        out[at[~ends_text] - 1] = 0x20
        bounds = np.concatenate([[0], at])[np.searchsorted(text, np.arange(last - row + 1))].tolist()
        whole = out.tobytes()
        kept += [whole[a:b].decode() for a, b in zip(bounds, bounds[1:])]
    return [runs, kept]


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST, exponent: int = EXPONENT, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to ``docs``; they replace columns of those names.

    ``runs`` lists the runs of at least ``shortest`` words and ``exponent`` (two or more) whole periods by start,
    then period. ``collapsed`` is the text without words that some run holds after its first period, with one space
    between words.
    """
    if exponent < 2:
        raise ValueError("a run repeats its period at least twice")
    return with_text_columns(docs, "runs array<struct<start bigint, length bigint, period bigint>>, collapsed string",
                             lambda: lambda column: _collapse(column, shortest, exponent), text)
