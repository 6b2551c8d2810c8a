"""Prepares a document corpus for training: filters, removes duplicates and benchmark leaks, and packs.

Each stage takes the Spark session, the documents that the stage before it kept, and the folder of all tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.llm import decontaminate, packing, passages, quality, simhash
from airpanel.llm.queries import GOOD, table
from airpanel.session import job_dir

#: Characters of a benchmark item from which a document that holds it is dropped.
TELLING = 30


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, as learnt from the labelled ones among them.

    Missing and empty texts score like a text without features, and repeated rows alike.
    """
    weights = quality.fit(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality.score(F.col("text"), weights, spark) >= GOOD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id, if any has one.

    Rows are told apart by doc_id and text together, so different texts may share a doc_id or have none.
    """
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    groups = simhash.near_duplicates(rows, shingle=3, radius=3, key="row").select("row", "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = rows.select("row", "doc_id").distinct().join(groups, "row").groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select("document.*")


def cut_earlier_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 100 bytes that occurred earlier. Of a character cut in two, nothing stays.

    Missing texts become empty. Of repeated rows the first keeps its text. An empty table stays empty.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    texts = passages.remove_earlier_passages(docs, length=100, carry=others, as_text=True).withColumnRenamed("kept", "text")
    return texts.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, not even with a few edits.

    An item of fewer than ``TELLING`` characters, such as "yes", says nothing about where a text comes from. Missing
    and empty texts stay; so does everything if there are no items.
    """
    found = decontaminate.items_in(F.col("text"), table(spark, sf_dir, "benchmark"))
    return docs.where(~F.exists(found, lambda x: x["chars"] >= TELLING))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 4096 tokens; a missing text has the end token alone."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("earlier passages", cut_earlier_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is written to the session's shared folder and read again."""
    docs, out = table(spark, sf_dir, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
