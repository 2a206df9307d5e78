import random

import corpus_pipeline
from tests.llm.rows import odd_texts, sentence

CLASHING = "group int, n_words string, hits int, items int, score double, kept boolean, `c0` int, `a.b` int, component_id int, lines_cut int, _rest int"


def table(spark, texts):
    """Documents with these texts, whose other columns bear names that the operators use too."""
    rows = [(k, t, "en", len(t or ""), k, f"w{k}", k, k, k / 2, k % 2 == 0, k, k, k, k, k) for k, t in texts]
    return spark.createDataFrame(rows, f"doc_id int, text string, lang string, n_chars bigint, {CLASHING}")


def folder_of(spark, tmp_path, docs):
    spark.createDataFrame([], "doc_id int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


PASSAGE = "zeta one two three four five six seven eight nine ten eleven"


def test_one_of_each_group_stays_whatever_the_ids(spark):
    texts = {name: " ".join(f"{name}{k}" for k in range(40)) for name in "abcde"}
    rows = [(None, texts["a"]), (None, texts["b"]), (None, texts["b"] + " more"), (7, texts["c"]), (7, texts["d"]), (7, texts["d"]),
            (9, texts["e"]), (8, texts["e"]), (None, texts["e"]), (None, None), (None, None), (3, ""), (3, " ")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sum(t in (texts["b"], texts["b"] + " more") for _, t in kept) == 1
    others = [(d, t) for d, t in kept if not (t or "").startswith("b0")]
    expected = [(None, texts["a"]), (7, texts["c"]), (7, texts["d"]), (8, texts["e"]), (None, None), (None, None), (3, ""), (3, " ")]
    assert sorted(others, key=str) == sorted(expected, key=str)


def test_each_stage_decides_and_keeps_all_columns(spark, tmp_path):
    rng = random.Random(6)
    plain = [sentence(rng, 70) for _ in range(6)]
    shared = "\n".join(sentence(rng, 20) for _ in range(4))
    texts = [*plain, plain[0], f"{plain[1]} end", f"{sentence(rng, 30)}\n{shared}", f"{sentence(rng, 30)}\n{shared}", shared,
             f"{sentence(rng, 9)} {PASSAGE.upper()}", *odd_texts()]
    docs = table(spark, enumerate(texts))
    folder = folder_of(spark, tmp_path, docs)
    before = {r["doc_id"]: r for r in docs.collect()}
    expected = {"quality classifier": set(before), "line dedup": set(before) - {6, 10}, "near duplicates": set(before) - {6, 7},
                "benchmark decontamination": set(before) - {11}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        rows = out.collect()
        assert {r["doc_id"] for r in rows} == expected[name], name
        for r in rows:
            if name != "line dedup" or shared not in (r["text"] or ""):
                changed = {"text", "n_chars"} if name == "line dedup" else set()
                assert all(r[c] == before[r["doc_id"]][c] for c in docs.columns if c not in changed)


def test_run_ends_with_piece_ids(spark, tmp_path):
    rng = random.Random(7)
    texts = [sentence(rng, 40) for _ in range(5)]
    docs = table(spark, [*enumerate(texts), (9, texts[0])])
    rows = corpus_pipeline.run(spark, folder_of(spark, tmp_path, docs)).collect()
    assert {r["doc_id"] for r in rows} == {0, 1, 2, 3, 4} and all(r["n_pieces"] == len(r["piece_ids"]) > 0 for r in rows)
