import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from hortiflow.llm import search
from tests.llm.rows import odd_texts, sentence


def plain_search(docs, queries, k, query_words):
    own = {d: Counter((t or "").lower().split()) for d, t in docs}
    found_in = Counter(w for c in own.values() for w in c)
    mean = sum(sum(c.values()) for c in own.values()) / len(own)
    rarity = {w: math.log1p((len(own) - n + 0.5) / (n + 0.5)) for w, n in found_in.items()}
    out = {}
    for q in queries:
        words = sorted(((c * rarity[w], w) for w, c in own[q].items() if found_in[w] > 1), reverse=True)[:query_words]
        score = {}
        for d, c in own.items():
            s = sum(weight * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for weight, w in words)
            if s:
                score[d] = s
        out[q] = sorted(score.values(), reverse=True)[:k]
    return out, own


@pytest.mark.parametrize("shard_words", [4_000_000, 300])
def test_best_scores_equal_scoring_everything(spark, shard_words):
    rng = random.Random(8)
    texts = odd_texts()[:6] + [sentence(rng, rng.randint(1, 60)) + f" rare{k % 31}" for k in range(300)] + [sentence(rng, 30)] * 40
    docs = list(zip(rng.sample(range(10_000), len(texts)), texts))
    queries = [d for d, _ in docs if d % 5 == 0]
    table = spark.createDataFrame(docs, "doc_id int, text string").coalesce(2)
    expected, _ = plain_search(docs, queries, 7, 100)
    got = {q: [] for q in queries}
    for r in sorted(search.similar_documents(table, table.where("doc_id % 5 = 0"), k=7, query_words=100, shard_words=shard_words).collect()):
        got[r["query_id"]].append(r["score"])
    assert all(got[q] == pytest.approx(expected[q]) for q in queries)


def test_long_texts_search_by_all_their_words(spark):
    rng = random.Random(4)
    docs = [(k, " ".join(f"w{int(rng.paretovariate(0.5)) % 900}" for _ in range(rng.randint(100, 400)))) for k in range(150)]
    docs += [(k + 500, t) for k, t in docs[:20]]
    table = spark.createDataFrame(docs, "doc_id int, text string").coalesce(2)
    expected, own = plain_search(docs, range(0, 150, 5), 10, None)
    assert min(len(own[q]) for q in expected) > 24
    got = {q: [] for q in expected}
    for r in search.similar_documents(table, table.where("doc_id < 150 and doc_id % 5 = 0"), shard_words=9000).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["score"], r["doc_id"]))
    assert all([s for s, _ in got[q]] == pytest.approx(expected[q]) for q in expected)
    assert all([d for _, d in got[q]][:2] == [q, q + 500] for q in range(0, 20, 5))


def test_pruning_keeps_the_best_in_long_lists():
    rng = random.Random(2)
    for _ in range(60):
        lists, total = [], Counter()
        for _ in range(rng.randint(1, 5)):
            docs = sorted(rng.sample(range(2000), rng.randint(1, 900)))
            scores = [rng.choice([0.1, 0.5, 1.0, 4.0]) * rng.choice([1, 1, 1, 2]) for _ in docs]
            lists.append(search.Postings(docs, scores))
            for d, s in zip(docs, scores):
                total[d] += s
        best = sorted(search.best_matches(lists, 5), reverse=True)
        plain = sorted(((s, -d) for d, s in total.items()), reverse=True)[:5]
        assert [s for s, _ in best] == pytest.approx([s for s, _ in plain])


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert search.similar_documents(none, none).collect() == []
    one = spark.createDataFrame([(5, "ta ro"), (None, "ta ro")], "doc_id int, text string")
    assert search.similar_documents(one, one).collect() == []


def test_a_task_returns_the_best_of_all_its_shards_once(spark):
    rng = random.Random(3)
    docs = [(k, sentence(rng, 20)) for k in range(400)]
    table = spark.createDataFrame(docs, "id bigint, text string")
    statistics = search.count_words(table.select("text"))
    files = search.store_queries(table.where("id % 50 = 0"), statistics)
    expected, _ = plain_search(docs, range(0, 400, 50), 5, None)
    batches = pa.table({"id": [d for d, _ in docs], "text": [t for _, t in docs]}).to_batches(max_chunksize=20)
    found = pa.Table.from_batches(search.search_shards(batches, statistics, files, 5, shard_words=500)).to_pylist()
    assert len(found) == 8 * 5
    assert all([r["score"] for r in found if r["query_id"] == q] == pytest.approx(expected[q]) for q in expected)
