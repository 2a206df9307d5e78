import itertools
import os
import random

import pytest
import sentencepiece

from hortiflow.llm import pieces
from tests.llm.rows import odd_texts, sentence

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_those_of_the_tokenizer_library(spark):
    rng = random.Random(4)
    texts = odd_texts()[:6] + ["x" * 300, " lead", "two  spaces   three    four     five", "tab\tnew\n\nline ", "日本語のテキスト 漢字", "emoji 🙂🙂 ⁇", "CamelCaseWords snake_case 12345.678",
                               "----------------------", "The quick brown fox doesn't jump over 13 lazy dogs; représentation, Überraschung."]
    texts += [sentence(rng, 20) for _ in range(20)] + ["".join(rng.choice("theranod  .,") for _ in range(60)) for _ in range(60)]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    model = pieces.read_model(MODEL)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = sorted(pieces.decode(pieces.encode(docs, model), model).collect())
    for r, text in zip(rows, texts):
        assert r["piece_ids"] == library.encode(text or ""), text
        assert r["decoded"] == (text or "")


def test_unigram_models_take_the_best_sum(spark):
    rng = random.Random(6)
    inner = [pieces.SPACE, *"abc", "ab", "bc", "abc", "ca", pieces.SPACE + "a", "cab"]
    model = pieces.PieceModel(["<unk>", *inner], [0.0, *(-rng.uniform(1, 9) for _ in inner)], [pieces.UNKNOWN, *[pieces.NORMAL] * len(inner)], False)
    texts = ["".join(rng.choice("abc ") for _ in range(rng.randint(1, 9))) for _ in range(30)]
    score = dict(zip(model.pieces, model.scores))
    for r in pieces.encode(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect():
        own = pieces.SPACE + r["text"].replace(" ", pieces.SPACE)
        assert "".join(model.pieces[i] for i in r["piece_ids"]) == own
        splits = (["".join(own[a:b]) for a, b in zip((0, *cut), (*cut, len(own)))] for k in range(len(own)) for cut in itertools.combinations(range(1, len(own)), k))
        best = max(sum(score[p] for p in s) for s in splits if all(p in score for p in s))
        assert sum(model.scores[i] for i in r["piece_ids"]) == pytest.approx(best)


def test_no_rows(spark):
    model = pieces.read_model(MODEL)
    assert pieces.decode(pieces.encode(spark.createDataFrame([], "text string"), model), model).collect() == []


def test_encoding_and_decoding_share_a_pass(spark, capsys):
    model = pieces.read_model(MODEL)
    docs = spark.createDataFrame([(1, "old", "two words"), (2, "old", None)], "doc_id int, Decoded string, text string")
    encoded = pieces.encode(docs, model)
    found = pieces.decode(encoded, model)
    found.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert found.columns == ["doc_id", "text", "piece_ids", "decoded"]
    assert [(r["doc_id"], r["text"], r["decoded"]) for r in sorted(found.collect())] == [(1, "two words", "two words"), (2, None, "")]
    assert encoded.columns == ["doc_id", "Decoded", "text", "piece_ids"] and {r["Decoded"] for r in encoded.collect()} == {"old"}


def test_decoding_reads_cached_ids(spark, capsys):
    model = pieces.read_model(MODEL)
    encoded = pieces.encode(spark.createDataFrame([("two words",)], "text string"), model).cache()
    found = pieces.decode(encoded, model)
    found.explain()
    assert "InMemoryTableScan" in capsys.readouterr().out
    assert [r["decoded"] for r in found.collect()] == ["two words"]
    encoded.unpersist()
