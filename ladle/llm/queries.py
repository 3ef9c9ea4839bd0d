"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.llm.decontamination import find_benchmark_passages, is_contaminated
from ladle.llm.language import identify_language, train_language_trees
from ladle.llm.neardup import near_duplicate_groups
from ladle.llm.neighbours import nearest_neighbours
from ladle.llm.passages import remove_repeated_passages
from ladle.llm.pieces import encode_and_decode_pieces, read_model
from ladle.llm.quality import score_quality, train_quality_model
from ladle.llm.scoring import language_model_scores
from ladle.llm.secrets import find_secrets, labelled_names, train_secret_model
from ladle.llm.shards import shard_by_size
from ladle.llm.tokencounts import count_tokens, read_vocabulary


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside benchmark passages, and whether they make it contaminated."""
    found = find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"),
                                    name="found", keep=["doc_id"])
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("found")).alias("contaminated"))


def size_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    return shard_by_size(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and the digest of the text they decode to."""
    model = read_model(_tokenizer("piece_bpe_32k.model"))
    return encode_and_decode_pieces(_table(spark, folder, "documents"), model, keep=["doc_id"]).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("piece_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of each document, and whether it exceeds 512 tokens."""
    docs = _table(spark, folder, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_tokens(docs, read_vocabulary(_tokenizer("byte_bpe_50k.json")), keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document, and whether it is the one to keep."""
    return near_duplicate_groups(_table(spark, folder, "documents")).withColumn(
        "keep", F.col("doc_id") == F.col("group_id"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without passages that an earlier document or place already has."""
    return remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))


def _fold(folds: int):
    """Remainder that decides which documents are held out from learning."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from labels outside the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality_model(docs, _table(spark, folder, "labels").where(_fold(5) != 0))
    return score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the documents outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    trees = train_language_trees(docs.where(_fold(4) != 2))
    return identify_language(docs.select("doc_id", "text"), trees, keep=["doc_id"]).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of each document, learned from the documents outside the held-out seventh."""
    docs = _table(spark, folder, "documents")
    scores = language_model_scores(docs, docs.where(_fold(7) != 2), read_model(_tokenizer("piece_bpe_32k.model")))
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: how many of each known format, and where all of them lie."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_secret_model(labelled_names(docs)))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed(F.filter("secrets", lambda s: s.kind != "random")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
