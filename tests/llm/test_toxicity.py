import itertools
import random

import numpy as np

from hortiflow.llm import toxicity
from tests.llm.rows import odd_texts, sentence


def test_probabilities_equal_enumeration():
    rng = np.random.default_rng(0)
    for _ in range(20):
        sizes = rng.integers(1, 9, rng.integers(1, 25))
        odds, links = np.exp(rng.normal(0, 2, sizes.sum())), np.exp(rng.normal(0, 1, (2, 2)))
        begins = np.zeros(len(odds), bool)
        begins[np.cumsum([0, *sizes[:-1]])] = True
        before, after = toxicity.forward_backward(odds, begins, links)
        joint = odds * before * after
        at = 0
        for size in sizes:
            weights, toxic = 0.0, np.zeros(size)
            for tags in itertools.product((0, 1), repeat=int(size)):
                weight = np.prod([links[a, b] * odds[at + k] ** b for k, (a, b) in enumerate(zip((0, *tags), tags))])
                weights, toxic = weights + weight, toxic + weight * np.array(tags)
            assert np.allclose(toxic / weights, (joint / (1 + joint))[at:at + size])
            at += size


def test_held_out_texts_and_spans(spark):
    # Made-up words stand for insults; all but one share a beginning with others.
    rng = random.Random(4)
    rows = []
    for k in range(900):
        words, bad = sentence(rng, rng.randint(5, 120)).split(), k % 4 == 0
        for _ in range(rng.randint(1, 4) if bad else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["Grumpfel", "grumpfen,", "grumpfalé", "zorx"]))
        rows.append((k, " ".join(words), int(bad), 5))
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int, spans int")
    tagger = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id < 600"))
    wrong = 0
    for r in toxicity.tag(docs.where("doc_id >= 600"), tagger).collect():
        wrong += (r["score"] >= 0.5) != r["toxic"]
        found = [r["text"][s["start"]:s["stop"]].lower() for s in r["spans"]]
        assert all(w.startswith("grumpf") or "zorx" in w for w in found) and bool(found) == bool(r["toxic"])
    assert wrong <= 3


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(k % 9, t) for k, t in enumerate([*odd_texts(), *odd_texts()])], "doc_id int, text string")
    for labels in ([], [(None, 1), (3, None), (3, 2), (77, 1)], [(1, 1), (2, 1)], [(1, 0), (1, 0), (6, 1)]):
        tagger = toxicity.train(docs, spark.createDataFrame(labels, "doc_id int, toxic int"))
        rows = toxicity.tag(docs, tagger).collect()
        assert len(rows) == 14 and all(0 <= r["score"] <= 1 for r in rows)
        assert len({r["score"] for r in rows if not (r["text"] or "").strip()}) == 1
    assert toxicity.tag(docs.limit(0), tagger).collect() == []
