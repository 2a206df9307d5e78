import random
import re

from hortiflow.llm import contamination
from tests.llm.rows import odd_texts, sentence


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain_search(texts, items, size):
    out = []
    for text in texts:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            other = words(passage)
            n = min(size, len(other))
            patterns = {tuple(other[k:k + n]) for k in range(len(other) - n + 1)} if n else ()
            for at in range(len(own) - n + 1) if n else ():
                if tuple(own[at:at + n]) in patterns:
                    hit.update(range(at, at + n))
                    found.add("" if item is None else str(item))
        out.append((len(own), hit, sorted(found)))
    return out


def test_hits_equal_plain_search(spark):
    rng = random.Random(1)
    items = [(k, sentence(rng, rng.randint(1, 14))) for k in range(12)] + [(3, "ta ro mi"), (None, "Kel-lo"), (20, None), (21, ", ."), (22, "ta ta ta ta ta ta")]
    texts = odd_texts()[:6]
    for _ in range(80):
        item = rng.choice([t for _, t in items if t])
        texts.append(f"{sentence(rng, rng.randint(0, 20))} {item.upper()}, {sentence(rng, rng.randint(0, 20))}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    table = spark.createDataFrame(items, "item_id int, text string")
    expected = plain_search(texts, items, 5)
    for block_bytes in (1 << 20, 60):
        rows = sorted(contamination.find_items(docs, table, size=5, block_bytes=block_bytes).collect())
        got = [(r["n_words"], {k for h in r["hits"] for k in range(h["first"], h["last"] + 1)}, r["items"]) for r in rows]
        assert got == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    docs = spark.createDataFrame([(1, "ta ro")], "doc_id int, text string")
    assert contamination.find_items(docs, none).first()["items"] == []
    assert contamination.find_items(docs.limit(0), none).collect() == []
