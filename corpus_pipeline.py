"""From raw documents to token ids: the text operators in the order a training corpus needs them.

``STAGES`` names the steps.  Each takes (spark, docs, folder) and returns the
documents it keeps, with all their columns; the last returns token ids.
``run`` applies them to a folder's documents and stores every step's result,
so a lost executor or a stopped run repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm import byte_bpe, decontaminate, language, quality, simhash
from skytrace.llm.jobs import GOOD_FROM, tokenizer_file
from skytrace.session import stage_table

LEAST_LANGUAGE_SHARE = 0.15      # of a text's n-grams must belong to the language found


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(quality.score(docs, model) >= GOOD_FROM)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in none of the corpus's languages."""
    found = language.identify(docs, language.train(docs))
    return docs.filter(found["score"] >= LEAST_LANGUAGE_SHARE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a test item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, their number, and a digest of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken").decode()
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("raw", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to a folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
