"""Clean a corpus for training a language model, stage by stage.

Each stage takes the documents that the one before it kept, and works on all of them.
``run(spark, folder)`` reads ``documents``, writes each stage's result as Parquet in the
session's shared work folder, and returns the last one: the piece ids of the documents that
are left.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hortiflow.llm import contamination, lines, near_duplicates, pieces, quality
from hortiflow.session import fresh_path

LEAST_QUALITY = 0.3


def _beside(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``work``, which sees only ``doc_id`` and ``text``, and return the columns of ``docs`` for the rows it keeps.

    The other columns travel in one, so that none can clash with those that an operator adds.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct([F.col(_quoted(c)).alias(f"c{k}") for k, c in enumerate(rest)] or [F.lit(0)]).alias("_rest"))
    own = {c: F.col("_rest")[f"c{k}"].alias(c) for k, c in enumerate(rest)}
    return work(packed).select([own.get(c, c) for c in docs.columns])


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier, trained on ``labels``, scores below ``LEAST_QUALITY``."""
    classifier = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _beside(docs, lambda own: quality.score(own, classifier).where(F.col("score") >= LEAST_QUALITY))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that earlier documents have; documents of which nothing else is left go."""
    left = (F.col("lines_cut") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cut = _beside(docs, lambda own: lines.drop_repeated_runs(own).where(left))
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in cut.columns else cut


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the least id; documents without words all stay."""
    wordless = F.when(F.col("component_hash").isNull(), F.monotonically_increasing_id())
    return _beside(docs, lambda own: near_duplicates.group_documents(own).where("kept").withColumn("_wordless", wordless)
                   .dropDuplicates(["component_hash", "_wordless"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents with passages of ``benchmark`` items."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _beside(docs, lambda own: contamination.find_items(own, items).where(F.size("items") == 0))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text by its piece ids, under the merge model in the folder TOKENIZER_DIR."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(docs, model).drop("text", "n_chars").withColumn("n_pieces", F.size("piece_ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
