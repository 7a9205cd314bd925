"""Drawing documents that resemble a target: importance resampling with hashed n-grams.

Words come with their offsets from a split by pattern, which needs no training.  Runs of
words are windows over these offsets, and each falls into one of a fixed number of
buckets.  A bucket's gain says how much more often it occurs in the target than in the
documents; a document's weight is the sum of its gains.  Random noise by document key
(Gumbel noise) turns "highest scores first" into drawing without replacement by weight.

Each text is split once.  Its buckets are written to the shared folder, from where both the
counts and the weights are taken.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulagraph.functions.ranking import with_global_position
from aulagraph.llm.texts import text_parts
from aulagraph.llm.work import Tables
from aulagraph.session import materialize

# ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def feature_buckets(df: DataFrame, id: str, text: str, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """Per row `id`, `n_words` and `features`, the bucket of every run of 1 to `longest` words, repeats included.

    A-Z count as a-z.  A null or empty text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Regex, pre_tokenizers

        split = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)

        def read(whole: str) -> tuple[int, list[int]]:
            count, found, tail = 0, [], []
            for part in text_parts(whole):
                new = [word for word, _ in split.pre_tokenize_str(part.encode().lower().decode())]
                words = " ".join([*tail, *new]).encode()
                stops = [*np.flatnonzero(np.frombuffer(words, np.uint8) == 0x20).tolist(), len(words)] if words else []
                starts = [0, *(stop + 1 for stop in stops[:-1])]
                for length in range(1, longest + 1):
                    # runs that end in this part
                    first = max(0, len(tail) - length + 1)
                    found += [zlib.crc32(words[a:b]) % buckets for a, b in zip(starts[first:], stops[first + length - 1 :])]
                count += len(new)
                tail = [*tail, *new][-(longest - 1) :] if longest > 1 else []
            return count, found

        for batch in batches:
            read_texts = [read(t.as_py() or "") for t in batch["text"]]
            offsets = np.cumsum([0, *(len(found) for _, found in read_texts)])
            flat = np.fromiter((b for _, found in read_texts for b in found), np.int32, offsets[-1])
            features = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([n for n, _ in read_texts], pa.int64()), features], ["id", "n_words", "features"])

    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, features array<int>")


def bucket_totals(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket.  Tasks add theirs up first, so the driver gets one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            counts += np.bincount(batch["features"].flatten().to_numpy(), minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in features.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, with one feature added to each."""
    all_documents, all_target = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_documents / ((s + 1.0) * all_target))) for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """`id`, `n_words`, `n_features` and `weight`, the summed gains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["features"].value_lengths().to_numpy().astype(np.int64)
            sums = np.concatenate([[0], np.cumsum(gains[batch["features"].flatten().to_numpy()])])
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_words"], pa.array(sizes), pa.array(sums[ends] - sums[ends - sizes])], names)

    names = ["id", "n_words", "n_features", "weight"]
    return features.mapInArrow(run, f"id {features.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def noise(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the key and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(uniform))).cast("long")


def resample(documents: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", longest: int = 1, buckets: int = 10_000,
             percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Every document with `n_features`, `weight`, `score` and `rank`.

    Of the documents with at least `least_words` words, `percent` % are drawn and ranked by score, ties by smaller id;
    `rank` is NULL for all others.  A row without an id has no score and isn't drawn.  Rows with the same id are
    drawn one by one.
    """
    tables = Tables(documents.sparkSession, "resampling")
    features = tables.keep("features", feature_buckets(documents, id, text, longest, buckets))
    gains = bucket_gains(bucket_totals(features, buckets), bucket_totals(feature_buckets(target, text, text, longest, buckets), buckets))
    scored = materialize(weigh(features, gains).withColumn("score", F.col("weight") + noise(F.col("id"), seed)))
    tables.drop("features")
    fit = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    drawn = scored.where(fit).count() * percent // 100
    ranked = with_global_position(scored.where(fit), [F.col("score").desc(), "id", "weight"], "place")
    rank = F.when(F.col("place") <= drawn, F.col("place"))
    both = ranked.withColumn("rank", rank).drop("place").unionByName(scored.where(~fit).withColumn("rank", F.lit(None).cast("long")))
    return both.select(F.col("id").alias(id), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those that resemble the benchmark texts most likely."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return resample(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("text"))
