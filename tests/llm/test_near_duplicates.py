import random
import re

import numpy as np
import pytest

from hortiflow.llm import near_duplicates as nd
from tests.llm.rows import odd_texts


def plain_groups(docs):
    """(set size, least id reachable) per document, by comparing all pairs."""
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    label = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and label[a] != label[b]:
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    ids = {x: min(docs[k][0] for k in range(len(docs)) if label[k] == x) for x in set(label)}
    return [(len(s), ids[x]) for s, x in zip(sets, label)]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_comparison_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    texts = odd_texts()[:6] + ["ta ro", "TA ro", "ta"]
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randint(5, 120))]
        for _ in range(rng.randint(1, 14)):
            own = list(base)
            for _ in range(rng.randint(0, max(1, len(own) // 30))):
                own[rng.randrange(len(own))] = f"edit{rng.randrange(10)}"
            texts.append(" ".join(own) if rng.random() < 0.7 else " ".join(base).upper())
    docs = list(zip(rng.sample(range(1000), len(texts)), texts))
    rows = nd.group_documents(spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, kept string")).collect()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
    assert [got[d] for d, _ in docs] == plain_groups(docs)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) and r["text"] == dict(docs)[r["doc_id"]] for r in rows)


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(0)
    for _ in range(200):
        one = rng.integers(0, 1 << 32, nd.CHUNKS * nd.WIDTH, dtype=np.uint32)
        other = one.copy()
        other[rng.choice(len(one), 2 * nd.CHUNKS - 1, replace=False)] += np.uint32(1)
        keys = nd.chunk_keys(np.stack([one, other]))
        assert np.intersect1d(*keys).size


def test_no_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (None, None)], "doc_id bigint, text string")
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1, r["kept"]) for r in nd.group_documents(docs).collect()) == [(-1, -1, True), (-1, 4, False), (4, 4, True), (4, 4, True)]
    assert nd.group_documents(docs.limit(0)).collect() == []
