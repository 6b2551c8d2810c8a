"""The corpus operators applied to the tables of a folder with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.llm import decontaminate, language_model, merkle, packing, passages, quality, search, secrets, sharding, simhash, substrings, urls, vectors

#: A quality score from which a document is kept.
GOOD = 0.7
URL_RULES = [
    urls.Rule("allow", "com"), urls.Rule("block", "example.com", "/en/"), urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"), urls.Rule("block", "net", "/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. Its rows may hold long texts, so the session hands Python fewer of them at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from three quarters of the labels and held out from the rest."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    weights = quality.fit(documents, labels.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), weights, spark).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint over three-word shingles and its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    return urls.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 40 equal ones, its place there, and its shard once there are 41."""
    text = F.coalesce("text", F.lit(""))
    records = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.shard_records(records, "doc_id", [1.0] * 40, grown_by=1.0)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or with a few edits."""
    found = decontaminate.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.withColumnRenamed("item", "item_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of at most 4096 tokens."""
    return packing.pack(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def without_earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occurred earlier."""
    found = passages.remove_earlier_passages(table(spark, folder, "documents"), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without sequences of 35 words that occur anywhere else."""
    found = substrings.remove_repeated_passages(table(spark, folder, "documents"), length=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links at a cosine of 0.9 or more, and its group; the first of a group is kept."""
    found = vectors.near_vectors(table(spark, folder, "embeddings"), threshold=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a language model that learnt from six sevenths of them."""
    held_out = lambda key: F.crc32(F.col(key).cast("string")) % 7 == 2
    found = language_model.score_texts(table(spark, folder, "documents"), learn=~held_out("key"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The digest of all documents, and each document's proof folded again; every second document, by a checksum
    of its doc_id, has lost its line feeds by then, and no longer fits if it had any."""
    fields = lambda text: ("doc_id", "source", "lang", "n_chars", text)
    received = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    documents = table(spark, folder, "documents").withColumn("received", merkle.row_digest(*fields(received)))
    found = merkle.manifest(documents, merkle.row_digest(*fields("text")), "doc_id", "source", carry=["received"])
    return found.select("doc_id", "leaf", "subroot", "root", merkle.siblings_digest(F.col("path")).alias("proof_sha256"),
                        merkle.folded(F.col("received"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), most=50)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's secrets, counted by kind, with their places."""
    documents = table(spark, folder, "documents")
    found = documents.select("doc_id", secrets.find_secrets(F.col("text"), secrets.common_identifiers(documents), spark).alias("found"))
    by_form = lambda x: x["kind"] != "novel"
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(places(F.filter("found", by_form)), 256).alias("base_sha256"),
                        places(F.col("found")).alias("spans"))
