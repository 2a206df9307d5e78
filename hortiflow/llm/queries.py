"""Corpus jobs as functions of (spark, folder): read the tables, apply an operator with production settings, return a digest per row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hortiflow.llm import archive, contamination, language_model, licenses, lines, near_duplicates, pieces, quality, search, sharding, toxicity
from hortiflow.session import fresh_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int = 5) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each document under a model trained on four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", F.coalesce(_fold() == 1, F.lit(False)))
    return language_model.score(docs, language_model.train(docs.where("not held_out"))).drop("text")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shards of nearly equal bytes."""
    docs = sharding.shard(_table(spark, folder, "documents").select("doc_id", "text"), shards=8)
    return docs.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
                       F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def repeated_line_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without runs of lines that occurred earlier in the corpus."""
    return lines.drop_repeated_runs(_table(spark, folder, "documents").select("doc_id", "text"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to a content-addressed WARC archive and read back."""
    path = fresh_path(spark, "archive")
    archive.write_archive(_table(spark, folder, "pages"), path)
    return archive.parse_records(archive.read_archive(spark, path))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality; a fifth of the labels is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", F.coalesce(_fold() == 0, F.lit(False)))
    labels = _table(spark, folder, "labels").where(_fold() != 0)
    scored = quality.score(docs, quality.train(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic; a fifth of the labels is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", F.coalesce(_fold() == 0, F.lit(False)))
    tagged = toxicity.tag(docs, toxicity.train(docs, _table(spark, folder, "labels").where(_fold() != 0)))
    return tagged.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of ten words that benchmark items hold too."""
    found = contamination.find_items(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, x: n + x["last"] - x["first"] + 1)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their four-word shingles."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.group_documents(docs, keep_text=False).select("doc_id", "n_shingles", "component_id", "kept")


def sentence_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Piece ids of each document and whether they decode to its text; ``model`` defaults to the merge model in TOKENIZER_DIR."""
    table = pieces.read_model(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode(_table(spark, folder, "documents").select("doc_id", "text"), table)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return pieces.decode(encoded, table).select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), same.alias("round_trip"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each fiftieth one."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return search.similar_documents(docs, docs.where("doc_id % 50 = 0"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in each document."""
    return licenses.find_licenses(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
