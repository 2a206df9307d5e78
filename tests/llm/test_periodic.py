import random
import re

import numpy as np
import pytest

from hortiflow.llm import periodic
from tests.llm.rows import odd_texts, sentence


def plain_runs(words: list, shortest: int, exponent: int) -> list[tuple[int, int, int]]:
    """Every longest stretch with each period, kept if no smaller period fits it."""
    found = []
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            own = words[start:start + length]
            if stop > start and length >= max(shortest, exponent * period) and not any(own[p:] == own[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = max(stop, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_search():
    rng = random.Random(2)
    for _ in range(600):
        words = [rng.randrange(rng.choice((1, 2, 3, 9))) for _ in range(rng.randint(0, 50))]
        if len(words) > 8:
            at, period = rng.randrange(len(words)), rng.randint(1, 6)
            for k in range(at + period, len(words)):
                words[k] = words[k - period]
            words[rng.randrange(len(words))] = 7
        shortest, exponent = rng.choice((1, 6, 9)), rng.choice((2, 3, 4))
        assert periodic.find_runs(np.array(words, np.uint64), shortest, exponent) == plain_runs(words, shortest, exponent)


def test_texts_keep_the_first_period_of_each_run(spark):
    rng = random.Random(3)
    texts = [*odd_texts(), *odd_texts()[:3], "Ta ta TA ta", " so  it\tgoes on and on and on and on and on\n", "é " * 9 + "end"]
    texts += [sentence(rng, rng.randint(0, 40)) + " " + f"{sentence(rng, rng.randint(1, 5))} " * rng.randint(1, 7) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, "kept", 1) for k, t in enumerate(texts)], "doc_id int, text string, note string, Runs int")
    rows = {r["doc_id"]: r for r in periodic.collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 60_000, 2)] if len(words) == 60_000 else plain_runs(words, 6, 4)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in rows[k]["runs"]] == runs
        assert rows[k]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert rows[k]["text"] == text and rows[k]["note"] == "kept"


def test_no_rows_and_no_repetition(spark):
    assert periodic.collapse_runs(spark.createDataFrame([], "text string")).collect() == []
    with pytest.raises(ValueError):
        periodic.collapse_runs(spark.createDataFrame([], "text string"), exponent=1)
