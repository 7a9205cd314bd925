"""From raw documents to token ids for training.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame that is
written and read again for the next one:

1. language: rejects documents without a known language;
2. near_duplicates: keeps the document with the smallest id of each group of similar ones;
3. repeats: removes later copies of passages of 200 bytes or more from the texts;
4. benchmark: rejects documents that contain items of the benchmark;
5. tokens: encodes the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulagraph.llm import bpe, contamination, jaccard, language, repeats
from aulagraph.llm.work import Tables


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    judged = language.identify(docs, declared="lang", host="source")
    return judged.where("accepted").select(*docs.columns)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    copies = jaccard.similar_groups(docs).where("id != component_id").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def repeat_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    cut = repeats.remove_repeats(docs, whole_characters=True)
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(F.col("kept").cast("string"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def benchmark_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    found = contamination.find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(*docs.columns)


def token_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language", language_stage),
    ("near_duplicates", near_duplicate_stage),
    ("repeats", repeat_stage),
    ("benchmark", benchmark_stage),
    ("tokens", token_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tables = Tables(spark, "pipeline")
    for name, stage in STAGES:
        docs = tables.keep(name, stage(spark, docs, sf_dir))
    return docs
