"""The text operators applied to the tables of a data folder.

Each job takes (spark, folder) and returns its full result as a DataFrame.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm import (archive, byte_bpe, decontaminate, fertility, language, lexical_search, link_trust, ppm, quality, secrets, simhash,
                          token_counts)
from skytrace.llm.text import held_out


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; its folder is ``folder`` or that named by TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 3 bits apart."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3)


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of those with a known one."""
    docs = _table(spark, folder, "documents").withColumn("_held", held_out("doc_id", 5))
    model = language.train(docs.filter("not _held"))
    return (docs.select("doc_id", F.col("_held").alias("held_out"),
                        language.identify(docs, model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                    F.col("found.score").alias("score")))


GOOD_FROM = 0.3      # least score that counts as good quality


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").filter(~held_out("doc_id", 5))
    model = quality.train(docs, labels)
    return (docs.select("doc_id", held_out("doc_id", 5).alias("held_out"),
                        quality.score(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def ppm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """PPM and word-frequency log10 probabilities of every document, learned from nine tenths of them."""
    docs = _table(spark, folder, "documents").withColumn("_learn", ~held_out("doc_id", 10))
    return (ppm.score(docs, "_learn")
            .select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                    "train_tokens", "base_score", "score"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return a digest of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken").decode()
    encoded = byte_bpe.encode(_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("raw", 256).alias("decoded_sha256"))


CONTEXT_TOKENS = 2048        # longest text that fits a training sequence


def token_counts_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").decode())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a test item, verbatim or edited, with the item, its score and its place."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition, symbols and tokeniser fertility of every document, and whether it is kept."""
    return fertility.apply_rules(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


# Host, start of the path, and what becomes of such pages.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return link_trust.judge_urls(_table(spark, folder, "pages"), rules)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and return what their merged index says about it."""
    captured_at = F.lit(datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None))
    return archive.capture_history(_table(spark, folder, "pages"), captured_at).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each test item best."""
    return lexical_search.rank_documents(_table(spark, folder, "benchmark"), _table(spark, folder, "documents"), k=20)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the general kinds, a digest of their places, and the places of all kinds."""
    general = [rule.kind for rule in secrets.GENERAL_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in general]
    return secrets.find_secrets(_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(listed(of_kind(*general)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
