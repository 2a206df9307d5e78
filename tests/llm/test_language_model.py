import math
import random
import re
from collections import Counter, defaultdict

import pytest

from hortiflow.llm import language_model as lm
from tests.llm.rows import odd_texts, sentence


def tokens(text):
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


def plain_scores(training, texts):
    """The same model with dictionaries: (n_tokens, n_known, base, score) per text."""
    words, pairs = Counter(), Counter()
    for text in training:
        own = tokens(text)
        words.update(own)
        pairs.update(zip(["<begin>", *own], own))
    follow, before = defaultdict(list), Counter()
    for (v, w), c in pairs.items():
        follow[v].append(c)
        before[w] += 1

    def cuts(counts):
        n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
        if not all(n):
            return [0, 0.5, 1, 1.5]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k) for k in (1, 2, 3))]

    d2, d1 = cuts(list(pairs.values())), cuts(list(before.values()))
    total, types = sum(words.values()), len(pairs)
    rest = sum(d1[min(c, 3)] for c in before.values()) / types / (len(words) + 1)
    out = []
    for text in texts:
        own, base, score = tokens(text), 0, 0
        for v, w in zip(["<begin>", *own], own):
            p = max(before[w] - d1[min(before[w], 3)], 0) / types + rest
            if follow[v]:
                c, n = pairs[v, w], sum(follow[v])
                p = max(c - d2[min(c, 3)], 0) / n + sum(d2[min(x, 3)] for x in follow[v]) / n * p
            score += math.log10(p)
            base += math.log10((words[w] + 0.5) / (total + 0.5 * (len(words) + 1)))
        out.append((len(own), sum(w in words for w in own), base, score))
    return out


@pytest.mark.parametrize("size", [3, 60])
def test_scores_equal_plain_counting(spark, size):
    rng = random.Random(size)
    training = [sentence(rng, rng.randint(1, 40)) for _ in range(size)] + ["Ta ro", None, ""]
    texts = odd_texts() + [sentence(rng, 30) for _ in range(10)] + ["never seen words"]
    model = lm.train(spark.createDataFrame([(t,) for t in training], "text string"), parts=3)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, text string, SCORE string")
    rows = sorted(lm.score(docs, model).collect())
    assert [r["text"] for r in rows] == texts
    for row, (n, known, base, score) in zip(rows, plain_scores(training, texts)):
        assert (row["n_tokens"], row["n_known"]) == (n, known)
        assert row["base_score"] == pytest.approx(base) and row["score"] == pytest.approx(score)


def test_probabilities_add_up_to_one(spark):
    model = lm.train(spark.createDataFrame([("a b a c",), ("b a",), ("a b b",)], "text string"), parts=2)
    texts = ["", "a", *(f"a {w}" for w in ("a", "b", "c", "unseen"))]
    score = {r["text"]: r["score"] for r in lm.score(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()}
    assert all(s < 0 for s in score.values()) and score["a b"] > score["a unseen"]


def test_empty_table(spark):
    none = spark.createDataFrame([], "text string")
    model = lm.train(none, parts=2)
    assert lm.score(none, model).collect() == []
    assert lm.score(spark.createDataFrame([("ta",)], "text string"), model).first()["n_known"] == 0
