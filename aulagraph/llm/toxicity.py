"""Severity of toxic language, by ordinal regression on the words of a text.

The grades 0, 1, 2, ... are cut from one score: P(grade > k) = sigmoid(score - cut[k])
with cuts in ascending order, so all thresholds share the same weights.  The score
adds the weight of every distinct feature in the text: whole words and the first
`STEM` bytes of longer ones.  The model is fitted on at most `sample` labelled rows;
it keeps the features that tell the grades apart best.

`severity` is the expected grade, `grade` the most probable one.  A null or empty text
has no features and gets what the cuts alone say.  Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulagraph.llm.rolling import Spans, parts
from aulagraph.llm.words import LOWER, PUNCTUATION, words

STEM = 8


class Model(NamedTuple):
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    cuts: np.ndarray


def features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and stems, and the number of the text that each belongs to."""
    start, stop, ends, hashes = words(raw, offsets, PUNCTUATION)
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    long = stop - start > STEM
    stems = Spans(LOWER[raw]).digest(start[long], start[long] + STEM) ^ np.uint64(1)
    return np.concatenate([hashes, stems]), np.concatenate([owner, owner[long]])


def fit(rows: list[tuple[int, np.ndarray]], size: int = 4096, steps: int = 400, decay: float = 1e-4) -> Model:
    """Fit from (grade, distinct features) of each text."""
    grades = np.array([g for g, _ in rows], np.int64)
    top = int(grades.max(initial=0))
    if not top:
        return Model(np.empty(0, np.uint64), np.empty(0), np.full(max(top, 1), 10.0))
    known, place = np.unique(np.concatenate([f for _, f in rows]), return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), [len(f) for _, f in rows])
    counts = np.bincount(place, minlength=len(known))
    expected = counts * grades.mean()
    surplus = np.bincount(place, grades[owner], minlength=len(known)) - expected
    chosen = np.sort(np.argsort(-np.abs(surplus) / np.sqrt(expected + 1), kind="stable")[:size])
    slot = np.full(len(known), -1)
    slot[chosen] = np.arange(len(chosen))
    owner, place = owner[slot[place] >= 0], slot[place][slot[place] >= 0]
    weights, cuts = np.zeros(len(chosen)), np.arange(1.0, top + 1)
    above = grades[:, None] > np.arange(top)
    moments = [np.zeros(len(chosen) + top) for _ in range(2)]
    for step in range(1, steps + 1):
        score = np.bincount(owner, weights[place], minlength=len(rows))
        odds = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -30, 30)))  # P(grade > k)
        ends = np.concatenate([np.ones((len(rows), 1)), odds, np.zeros((len(rows), 1))], axis=1)
        chance = np.maximum(ends[np.arange(len(rows)), grades] - ends[np.arange(len(rows)), grades + 1], 1e-9)
        slopes = odds * (1 - odds)
        by_cut = np.where(np.arange(top) == grades[:, None] - 1, slopes, 0) - np.where(np.arange(top) == grades[:, None], slopes, 0)
        by_cut /= chance[:, None]  # d log-likelihood / d (score - cut)
        slope = np.concatenate([np.bincount(place, by_cut.sum(axis=1)[owner], minlength=len(chosen)) / len(rows) - decay * weights, -by_cut.mean(axis=0)])
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = 0.05 * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, cuts = weights + move[: len(chosen)], np.maximum.accumulate(cuts + move[len(chosen) :])
    return Model(known[chosen], weights, cuts)


def train(texts: DataFrame, labels: DataFrame, id: str, text: str, grade: str, sample: int) -> Model:
    """Fit on the `sample` labelled rows whose ids have the smallest hashes."""
    few = (labels.where(F.col(grade).isNotNull() & F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(grade).cast("int").alias("grade"))
           .orderBy(F.xxhash64("id"), "id", "grade").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw, offsets in parts(batch, "text"):
                found, owner = features(raw, offsets)
                own = [np.unique(found[owner == i]).view(np.int64) for i in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays([part["grade"], pa.array(own, pa.list_(pa.int64()))], ["grade", "features"])

    # `few` has at most `sample` rows, so it can go to every task
    chosen = texts.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(few), "id").select("grade", "text")
    table = chosen.mapInArrow(run, "grade int, features array<long>").toArrow()
    rows = [(g.as_py(), f.values.to_numpy().view(np.uint64)) for g, f in zip(table["grade"], table["features"])]
    return fit(sorted(rows, key=lambda r: (r[0], len(r[1]), r[1].tobytes())))


def grade_texts(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add `severity` and `grade`."""
    kept = df.drop("severity", "grade")
    schema = T.StructType([*kept.schema, T.StructField("severity", T.DoubleType()), T.StructField("grade", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rough = np.zeros(1 << 20, bool)  # rules out most features before the exact search
        rough[model.features & np.uint64(len(rough) - 1)] = True
        for batch in batches:
            for part, raw, offsets in parts(batch, text):
                found, owner = features(raw, offsets)
                near = np.flatnonzero(rough[found & np.uint64(len(rough) - 1)])
                place = np.searchsorted(model.features, found[near])
                hit = place < len(model.features)
                hit[hit] = model.features[place[hit]] == found[near][hit]
                pairs = np.unique(np.stack([owner[near][hit], place[hit]]), axis=1)
                score = np.bincount(pairs[0], model.weights[pairs[1]], minlength=part.num_rows)
                odds = 1 / (1 + np.exp(np.clip(model.cuts - score[:, None], -30, 30)))
                chances = -np.diff(np.concatenate([np.ones((len(odds), 1)), odds, np.zeros((len(odds), 1))], axis=1), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(odds.sum(axis=1)), pa.array(chances.argmax(axis=1).astype(np.int32))], schema.names)

    return kept.mapInArrow(run, schema)


def document_severity(spark: SparkSession, sf_dir: str, sample: int = 8000) -> DataFrame:
    """Every document's expected severity and whether it counts as toxic, after fitting on labelled documents."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id", "text", "toxic", sample)
    return grade_texts(documents, model).select("doc_id", "severity", "grade", (F.col("grade") > 0).alias("toxic"))
