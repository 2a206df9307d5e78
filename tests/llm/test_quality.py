import random

import numpy as np
import pyarrow as pa

from hortiflow.llm import contexts, quality
from hortiflow.llm.tokens import WHITE_SPACE, hash_words, text_buffers
from tests.llm.rows import odd_texts, sentence


def test_held_out_accuracy_and_calibration(spark):
    rng = random.Random(5)
    rows = []
    for k in range(800):
        good = rng.random() < 0.8
        text = sentence(rng, rng.randint(20, 80))
        rows.append((k, text if good else " ".join(w + rng.choice(("$$$", "!!", " |")) for w in text.split()), int(good)))
    docs = spark.createDataFrame(rows, "doc_id int, text string, score int")
    labels = docs.selectExpr("doc_id", "score as quality").where("doc_id < 600")
    model = quality.train(docs, labels.union(labels.limit(5)))
    scored = {r["doc_id"]: r["score"] for r in quality.score(docs, model).collect()}
    truth, got = np.array([r[2] for r in rows[600:]]), np.array([scored[k] for k in range(600, 800)])
    assert np.mean((got >= 0.5) == truth) > 0.95 and abs(got.mean() - truth.mean()) < 0.08


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id int, text string")
    model = quality.train(docs, spark.createDataFrame([(1, None), (None, 1), (99, 0)], "doc_id int, quality int"))
    assert {r["score"] for r in quality.score(docs, model).collect()} == {0.5}
    assert quality.score(docs.limit(0), model).collect() == []


def test_context_sums_equal_a_plain_count(spark):
    rng = random.Random(8)
    texts = odd_texts()[:6] + [sentence(rng, rng.randint(1, 30)) for _ in range(40)]
    docs = spark.createDataFrame([(t,) for t in texts * 2], "text string").repartition(3)
    table = contexts._load(tuple(contexts.train(docs)))
    expected = np.zeros((contexts.ROWS, contexts.SIZE))
    for text in texts * 2:
        words, _ = hash_words(*text_buffers(pa.array([text], pa.string())), WHITE_SPACE)
        for at, word in enumerate(map(int, words)):
            for other in map(int, [*words[max(at - 2, 0):at], *words[at + 1:at + 3]]):
                for shift in (20, 28):
                    expected[word % contexts.ROWS, (other >> shift) % contexts.SIZE] += -1 if other >> shift + 7 & 1 else 1
    expected /= np.maximum(np.linalg.norm(expected, axis=1, keepdims=True), 1)
    assert np.allclose(table, expected, atol=1e-6) and expected.any()


def test_words_used_alike_have_vectors_alike(spark):
    """Made-up words: two kinds, which share no words and differ only in the words that stand beside them."""
    rng = random.Random(9)
    kinds = [["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(400)] for _ in range(2)]
    beside = [["oro", "una", "ite"], ["elo", "ipa", "usu"]]
    texts = [" ".join(w for x in rng.sample(kinds[k % 2], 30) for w in (rng.choice(beside[k % 2]), x)) for k in range(600)]
    files = contexts.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    vectors = [contexts.pooled(files, pa.array(words)) for words in kinds]
    middles = [v[:60].mean(0) for v in vectors]
    for kind in (0, 1):
        nearer = vectors[kind][60:] @ middles[kind] > vectors[kind][60:] @ middles[1 - kind]
        assert nearer.mean() > 0.95
