"""Language of each text, by Bayesian fusion of several kinds of evidence.

* Text: likelihood of its hashed byte trigrams under each language, counted over all
  rows that name their language, and under an even spread that stands for any other.
* Markup: the language that the row declares, believed with probability `trust`.  It is
  the label with the same code or, if there is none, the labels whose codes begin alike
  before the first hyphen; case does not matter, and underscores count as hyphens.
* Address: how often the languages occur on the row's host and under the host's
  last name part.  The host's shares are smoothed towards those of the suffix, and
  these towards the shares of the whole table; all come from grouped counts of what
  the texts alone say.

Every language is modelled.  Texts are scored under one block of languages after another,
which bounds what goes to every task: first for the counts by host, then for the result.

A row is accepted if a known language has at least half of the probability.  Null,
empty or letterless texts have no language and are not accepted; rows keep their
other columns, repeated rows are judged alike, and rows without a host or a declared
language are judged by the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulagraph.llm.rolling import parts
from aulagraph.llm.work import Tables
from aulagraph.llm.words import LOWER

BUCKETS = 1 << 15
PLACES = np.random.default_rng(3).integers(0, BUCKETS, (3, 256), dtype=np.uint16)
PLACES = PLACES[:, LOWER]
#: Digits, punctuation and control characters say nothing about the language.
MUTE = np.array([b < 128 and not chr(b).isalpha() and b != 0x20 for b in range(256)])
ENOUGH = 100  # trigrams from which on a longer text does not add certainty
HELD = 200  # languages whose counts a task holds before it passes them on


def trigrams(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all trigrams without mute bytes, and the position where each text's trigrams end."""
    if len(raw) < 3:
        return np.empty(0, np.uint16), np.zeros(len(offsets) - 1, np.int64)
    buckets = PLACES[0][raw[:-2]] ^ PLACES[1][raw[1:-1]] ^ PLACES[2][raw[2:]]
    mute = MUTE[raw]
    good = ~(mute[:-2] | mute[1:-1] | mute[2:])
    for back in (1, 2):
        edges = offsets[1:] - back
        good[edges[(edges >= 0) & (edges < len(good))]] = False
    ends = np.concatenate([[0], np.cumsum(good)])[np.minimum(offsets[1:], len(good))]
    return buckets[good], ends


def count_trigrams(rows: DataFrame) -> DataFrame:
    """`language`, `bucket` and `n` over all rows that name a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}

        def give() -> Iterator[pa.RecordBatch]:
            for language, found in counts.items():
                used = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(found[used])],
                                                 ["language", "bucket", "n"])
            counts.clear()

        for batch in batches:
            for part, raw, offsets in parts(batch, "text"):
                buckets, ends = trigrams(raw, offsets)
                for language, own in zip(part["language"].to_pylist(), np.split(buckets, ends[:-1])):
                    if language not in counts and len(counts) >= HELD:
                        yield from give()
                    counts.setdefault(language, np.zeros(BUCKETS, np.int64))[:] += np.bincount(own, minlength=BUCKETS)
        yield from give()

    parted = rows.where("language is not null and text is not null").mapInArrow(run, "language string, bucket int, n long")
    return parted.groupBy("language", "bucket").agg(F.sum("n").alias("n"))


class Model(NamedTuple):
    languages: list[str]  # those with the most text first
    counts: DataFrame

    def likelihoods(self, languages: list[str]) -> np.ndarray:
        """Log-likelihood of every trigram bucket under each of these languages, with an even spread as the last row."""
        table = self.counts.where(F.col("language").isin(languages)).toArrow()
        found = np.full((len(languages) + 1, BUCKETS), 0.5)
        row = pa.compute.index_in(table["language"], pa.array(languages, pa.string())).to_numpy()
        found[row, table["bucket"].to_numpy()] += table["n"].to_numpy()
        return np.log(found / found.sum(axis=1, keepdims=True))


def fit(rows: DataFrame) -> Model:
    """Trigram counts of all languages that `rows` name in `language` for their `text`."""
    counts = Tables(rows.sparkSession, "trigrams").keep("counts", count_trigrams(rows))
    sizes = counts.groupBy("language").agg(F.sum("n").alias("all")).orderBy(F.desc("all"), "language")
    return Model([r.language for r in sizes.select("language").collect()], counts)


def score_texts(df: DataFrame, text: str, likelihoods: np.ndarray) -> DataFrame:
    """Add `_likelihoods`: the log-likelihood of the text under each language; null without letters."""
    schema = T.StructType([*df.schema, T.StructField("_likelihoods", T.ArrayType(T.DoubleType()))])
    shared = df.sparkSession.sparkContext.broadcast(likelihoods)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for part, raw, offsets in parts(batch, text):
                buckets, ends = trigrams(raw, offsets)
                first = np.concatenate([[0], ends[:-1]])
                sums = [np.concatenate([[0.0], np.cumsum(likely[buckets])]) for likely in table]
                length = ends - first
                weight = np.minimum(length, ENOUGH) / np.maximum(length, 1)
                scores = np.stack([(s[ends] - s[first]) * weight for s in sums], axis=1)
                letters = np.concatenate([[0], np.cumsum(~MUTE[raw] & (raw != 0x20))])
                worded = np.diff(letters[offsets]) > 0
                values = pa.array([row if any_ else None for row, any_ in zip(scores.tolist(), worded)], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*part.columns, values], schema.names)

    return df.mapInArrow(run, schema)


def host_shares(tally: DataFrame, start: int, size: int, languages: int, strength: float) -> DataFrame:
    """`_host` and `_prior`, how often each of `size` languages from number `start` on is to be expected there."""
    by_language = F.array(*[F.sum(F.when(F.col("_top") == start + i + 1, F.col("n")).otherwise(0)).cast("double") for i in range(size)])
    known = F.sum(F.when(F.col("_top") > 0, F.col("n")).otherwise(0)).cast("double")
    whole = tally.agg(by_language.alias("_all"), F.coalesce(known, F.lit(0.0)).alias("_all_n")).withColumn(
        "_all", F.transform("_all", lambda n: F.coalesce(n, F.lit(0.0))))
    suffixes = tally.where("_host is not null").groupBy("_suffix").agg(by_language.alias("_of_suffix"), known.alias("_suffix_n"))
    hosts = tally.where("_host is not null").groupBy("_host", "_suffix").agg(by_language.alias("_of_host"), known.alias("_host_n"))
    overall = F.transform("_all", lambda n: (n + 1) / (F.col("_all_n") + languages))
    spread = lambda counts, total, above: F.zip_with(counts, above, lambda n, share: (n + strength * share) / (F.col(total) + strength))
    return (hosts.join(suffixes, "_suffix").crossJoin(F.broadcast(whole))
            .select("_host", "_of_host", "_host_n", "_of_suffix", "_suffix_n", overall.alias("_above"))
            .select("_host", "_of_host", "_host_n", spread("_of_suffix", "_suffix_n", "_above").alias("_above"))
            .select("_host", spread("_of_host", "_host_n", "_above").alias("_prior")))


def identify(df: DataFrame, text: str = "text", declared: str | None = None, host: str | None = None, labels: str = "lang",
             trust: float = 0.9, strength: float = 20.0, model: Model | None = None, block: int = 200) -> DataFrame:
    """Add `language`, `probability` and `accepted`.

    `labels` names the column that the text model is counted from, unless `model` is given; `declared` and `host`
    name the columns with the declared language and the host, if there are any.  Texts are scored under `block`
    languages at a time.
    """
    model = model or fit(df.select(F.col(text).alias("text"), F.col(labels).alias("language")))
    languages = model.languages
    rows = df.drop("language", "probability", "accepted")
    if not languages:
        return rows.selectExpr("*", "cast(null as string) as language", "0D as probability", "false as accepted")
    blocks = [(start, languages[start : start + block]) for start in range(0, len(languages), block)]
    tables, last = Tables(df.sparkSession, "language"), None

    def score(texts: DataFrame, names: list[str]) -> DataFrame:
        return score_texts(texts.drop("_likelihoods"), text, model.likelihoods(names))

    def keep(name: str, texts: DataFrame) -> DataFrame:
        """Write the texts with what is known of them so far, in place of the table before."""
        nonlocal last
        kept = tables.keep(name, texts)
        if last:
            tables.drop(last)
        last = name
        return kept

    # the likeliest language by the text alone, as its number from 1 on, or 0 for the even spread
    scored = rows.withColumns({"_host": F.lower(F.col(host).cast("string")) if host else F.lit(None).cast("string"),
                               "_top": F.lit(None).cast("long"), "_most": F.lit(None).cast("double")})
    peak = F.array_max("_likelihoods")
    place = F.array_position("_likelihoods", peak)
    for start, names in blocks:
        scored = keep(f"top-{start}", score(scored, names).withColumns({
            "_top": F.when(F.col("_most").isNull() | (peak > F.col("_most")), F.when(place <= len(names), place + start).otherwise(0)).otherwise(F.col("_top")),
            "_most": F.greatest("_most", peak)}))
    tally = scored.where("_most is not null").groupBy("_host", "_top").agg(F.count(F.lit(1)).alias("n"))
    tally = tables.keep("tally", tally.withColumn(
        "_suffix", F.when(F.col("_host").contains("."), F.substring_index("_host", ".", -1)).otherwise(F.lit(""))))

    code = F.lower(F.trim(F.translate(F.col(declared).cast("string"), "_", "-"))) if declared else F.lit(None).cast("string")
    codes = {name: name.replace("_", "-").strip(" ").lower() for name in languages}
    begins = {name: own.split("-")[0] for name, own in codes.items()}
    begin = F.substring_index(code, "-", 1)
    # the even spread stands for any other language and is as likely beforehand as a rare one
    fused = scored.withColumns({"_says": F.when(code.isin([*codes.values()]), code), "_begins": F.when(~code.isin([*codes.values()]) & begin.isin([*begins.values()]), begin),
                                "_best": F.lit(None).cast("string"), "_high": F.element_at("_likelihoods", -1) + float(np.log(0.01)), "_sum": F.lit(1.0)})
    for start, names in reversed(blocks):  # the last block's likelihoods are still there
        if start != blocks[-1][0]:
            fused = keep(f"fused-{start}", score(fused, names))
        shares = host_shares(tally, start, len(names), len(languages), strength)
        named = F.array(*[F.lit(name) for name in names])
        coded = F.array(*[F.struct(F.lit(codes[name]).alias("code"), F.lit(begins[name]).alias("begin")) for name in names])
        prior = F.coalesce("_prior", F.array_repeat(F.lit(1.0 / len(languages)), len(names)))
        belief = F.zip_with(coded, prior, lambda own, share: F.log(share) + F.when(F.coalesce("_says", "_begins").isNull(), 0.0)
                            .when((own["code"] == F.col("_says")) | (own["begin"] == F.col("_begins")), float(np.log(trust))).otherwise(float(np.log((1 - trust) / max(1, len(languages) - 1)))))
        joint = F.zip_with(F.slice("_likelihoods", 1, len(names)), belief, lambda a, b: a + b)
        fused = fused.join(shares, "_host", "left").withColumn("_joint", joint).withColumn("_peak", F.array_max("_joint"))
        high = F.greatest("_high", "_peak")
        here = F.aggregate("_joint", F.lit(0.0), lambda a, b: a + F.exp(b - F.col("_peak")))
        fused = fused.select(
            *rows.columns, "_host", "_says", "_begins",
            F.when(F.col("_peak") >= F.col("_high"), F.element_at(named, F.array_position("_joint", F.col("_peak")).cast("int"))).otherwise(F.col("_best")).alias("_best"),
            high.alias("_high"), (F.col("_sum") * F.exp(F.col("_high") - high) + here * F.exp(F.col("_peak") - high)).alias("_sum"))
    known = F.col("_best").isNotNull()
    return fused.select(
        *rows.columns,
        F.col("_best").alias("language"),
        F.coalesce(F.when(known, 1 / F.col("_sum")), F.lit(0.0)).alias("probability"),
        F.coalesce(known & (1 / F.col("_sum") >= 0.5), F.lit(False)).alias("accepted"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, from its text, its declared language and its source."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return identify(documents, declared="lang", host="source").select("doc_id", "language", "probability", "accepted")
