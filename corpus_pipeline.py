"""Cleaning pipeline for a text corpus, from raw documents to encoded ones.

Each stage takes what the one before it kept. All but the last return the columns of ``documents``, so a stage
can be run, checked or repeated alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.llm.decontamination import find_benchmark_passages, is_contaminated
from ladle.llm.neardup import near_duplicate_groups
from ladle.llm.passages import remove_repeated_passages
from ladle.llm.pieces import encode_and_decode_pieces, read_model
from ladle.llm.quality import score_quality, train_quality_model
from ladle.llm.storage import stored

LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose lines are mostly junk, as the labelled documents teach."""
    model = train_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model, name="quality score").where(F.col("quality score") >= LEAST_QUALITY).drop("quality score")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row key``, which only equal rows share: the document's id, or a number above all ids made from id and text.

    Rows without an id get such a number, and so do all but one of the different texts under one id.
    """
    mark = F.xxhash64(F.coalesce("text", F.lit("")))
    several = stored(docs.groupBy("doc_id").agg(F.min(mark).alias("first text"), F.max(mark).alias("last text")).where(
        F.col("first text") != F.col("last text")).select("doc_id", "first text"), "repeated-ids")
    made = F.lit(2 ** 62) + F.pmod(F.xxhash64("doc_id", F.coalesce("text", F.lit(""))), F.lit(2 ** 62))
    other = F.col("doc_id").isNull() | F.coalesce(mark != F.col("first text"), F.lit(False))
    return docs.join(several, "doc_id", "left").select(*docs.columns, F.when(other, made).otherwise(F.col("doc_id")).alias("row key"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest row key."""
    keyed = with_row_key(docs)
    others = stored(near_duplicate_groups(keyed, "row key").where("`row key` <> group_id").select("row key"), "near-duplicates")
    return keyed.join(others, "row key", "left_anti").dropDuplicates(["row key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has from the texts, and count their characters anew."""
    return remove_repeated_passages(with_row_key(docs), "row key", count="removed words").withColumn(
        "n_chars", F.when(F.col("removed words") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(
            docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), name="benchmark passages")
    return found.where(~is_contaminated(F.col("benchmark passages"))).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's SentencePiece ids, and whether they decode to the same text."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = encode_and_decode_pieces(docs, model)
    return decoded.withColumn("decodes_exactly", F.col("decoded_text") == F.coalesce("text", F.lit(""))).drop("decoded_text")


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated_documents),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; what each keeps is written to the shared folder before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
