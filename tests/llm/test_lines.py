import random

from hortiflow.llm import lines
from tests.llm.rows import odd_texts


def plain_cuts(docs, run, long_line):
    """Numbers of the lines to cut per document, by looking at every run in order."""
    seen, out = set(), {}
    for doc, text in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        own = [x.lower() for x in (text or "").split("\n") if x.strip()]
        gone = set()
        for at in range(len(own)):
            for n in range(1, run + 1):
                part = tuple(own[at:at + n])
                if len(part) == n and (n == run or len(" ".join(part).split()) >= long_line):
                    if part in seen:
                        gone.update(range(at, at + n))
                    seen.add(part)
        out[doc] = gone
    return out


def test_cuts_equal_plain_comparison(spark):
    rng = random.Random(3)
    pool = [f"Line {k} of {'many ' * (k % 9)}words" for k in range(25)]
    texts = odd_texts()[:6] + ["\n".join(rng.choice([*pool, "", " \t"]) for _ in range(rng.randint(1, 30))) for _ in range(120)]
    docs = list(enumerate(texts))
    rows = lines.drop_repeated_runs(spark.createDataFrame([(*d, 7) for d in docs], "doc_id int, text string, lines_cut int"), run=3, long_line=10).collect()
    expected = plain_cuts(docs, 3, 10)
    assert len(rows) == len(docs) and any(expected.values())
    for r in rows:
        assert r["lines_cut"] == len(expected[r["doc_id"]])
        assert r["text"] == (lines.without_lines(texts[r["doc_id"]], expected[r["doc_id"]]) if expected[r["doc_id"]] else texts[r["doc_id"]])


def test_long_passage_on_two_lines(spark):
    one, two = " ".join(f"a{k}" for k in range(41)), " ".join(f"b{k}" for k in range(43))
    docs = spark.createDataFrame([(1, f"x\n{one}\n{two}\ny"), (2, f"z\n{one}\n\n{two}"), (3, f"{one}\nv\n{two}")], "doc_id int, text string")
    got = {r["doc_id"]: (r["text"], r["lines_cut"]) for r in lines.drop_repeated_runs(docs).collect()}
    assert got == {1: (f"x\n{one}\n{two}\ny", 0), 2: ("z\n", 2), 3: (f"{one}\nv\n{two}", 0)}


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "x"), (2, "A\nb\n\nc\nd")], "doc_id int, text string")
    got = sorted((r["text"], r["lines_cut"]) for r in lines.drop_repeated_runs(docs).collect())
    assert got == [("\nd", 3), ("a\nb\nc", 0), ("a\nb\nc", 0), ("x", 0)]
    assert lines.drop_repeated_runs(docs.limit(0)).collect() == []
