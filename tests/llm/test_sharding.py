from collections import defaultdict

from hortiflow.llm import sharding
from tests.llm.rows import odd_texts


def test_shards_are_even_and_slots_have_no_gaps(spark):
    texts = odd_texts()[:6] + [f"text {k} " * (k % 40) for k in range(3000)] + ["the same text " * 20] * 1500
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id int, text string, Slot int")
    for piece_bytes in (1 << 24, 20_000):
        rows = sharding.shard(docs, shards=4, piece_bytes=piece_bytes).collect()
        assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
        size, slots = defaultdict(int), defaultdict(list)
        for r in rows:
            assert r["text"] == texts[r["doc_id"]] and r["size"] == len((r["text"] or "").encode()) + 1
            size[r["shard"]] += r["size"]
            slots[r["shard"]].append(r["slot"])
        assert sorted(size) == [0, 1, 2, 3] and max(size.values()) - min(size.values()) < 0.03 * sum(size.values()) / 4
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_few_or_no_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "b")], "doc_id int, text string")
    assert sorted(r["size"] for r in sharding.shard(docs).collect()) == [1, 1, 2]
    assert sharding.shard(docs.limit(0)).collect() == []
