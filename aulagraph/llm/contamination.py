"""Benchmark items that documents contain, also reworded, by latent semantic retrieval.

1. Every word becomes a 16-bit code; documents are kept as codes, so that their texts
   are read once.  Word weights are inverse frequencies over all documents.
2. A randomised singular value decomposition of the weighted passages by words: every
   task multiplies its passages with a random matrix and back, the products are added
   up by word, and what remains to be factorised is as small as the latent space.
3. Windows of two lengths over all documents are compared with all items by cosine in
   the latent space.  A likely pair is settled on its words: the longest common
   subsequence must hold `overlap` of the item, and half of its answer if it has one.

Items are searched in blocks of `block`, which bounds what goes to every task.  Null
and empty texts contain nothing and are contained in nothing; documents without an id
are left out, and rows that share an id are one document for the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulagraph.llm.rolling import parts
from aulagraph.llm.words import PUNCTUATION, words
from aulagraph.llm.work import Tables

TERMS = 2048  # columns of the word matrix, shared by the codes that are equal modulo this
STEP = 12  # words from one window to the next
WINDOWS = (2, 4)  # their lengths in steps, powers of two
PASSAGE = 48  # words of a row of the decomposed matrix


def encode_words(texts: DataFrame) -> DataFrame:
    """`id` and `codes`, the 16-bit codes of a text's words.  `texts` has `id` and `text`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw, offsets in parts(batch, "text"):
                found = words(raw, offsets, PUNCTUATION)
                data = (found.hashes >> np.uint64(48)).astype("<u2").tobytes()
                ends = [0, *(2 * found.ends).tolist()]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], ["id", "codes"])

    return texts.mapInArrow(run, "id long, codes binary")


def rows_of(codes: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Terms of all texts in rows of `width`, each text's last row filled up with TERMS; and each text's rows."""
    lengths = np.array([len(c) // 2 for c in codes])
    rows = -(-lengths // width)
    out = np.full(int(rows.sum()) * width, TERMS, np.int64)
    first = (np.cumsum(rows) - rows) * width
    flat = np.frombuffer(b"".join(codes), "<u2").astype(np.int64) % TERMS
    out[np.repeat(first - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(flat))] = flat
    return out.reshape(-1, width), rows


def add_up(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum of the vectors of each row's terms."""
    total, taken = np.zeros((2, len(rows), vectors.shape[1]), np.float32)
    for column in np.ascontiguousarray(rows.T):
        total += np.take(vectors, column, axis=0, out=taken, mode="clip")
    return total


def byte_parts(batch: pa.RecordBatch, size: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about `size` bytes of codes."""
    reached = np.cumsum([len(c) for c in batch["codes"].to_pylist()])
    edges = [0, *np.flatnonzero(np.diff(reached // size)) + 1, batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def term_weights(coded: DataFrame) -> np.ndarray:
    """Inverse frequency of every term over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(TERMS, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch["codes"].to_pylist()), "<u2") % TERMS, minlength=TERMS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS)), pa.array(counts)], ["term", "n"])

    table = coded.select("codes").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(TERMS)
    counts[table["term"].to_numpy()] += table["n"].to_numpy()
    return np.append(np.log1p(counts.sum() / TERMS / counts), 0).astype(np.float32)  # the last is for filled-up places


#: Share of the strongest direction's energy up to which a direction counts as rounding error.
NOISE = 1e-4


def latent_space(coded: DataFrame, weights: np.ndarray, size: int, spare: int = 8) -> np.ndarray:
    """Weighted vectors of all terms in the space of the leading singular vectors."""
    random = np.random.default_rng(1).standard_normal((TERMS + 1, size + spare)).astype(np.float32)
    probe = random * weights[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TERMS + 1, size + spare))
        for batch in batches:
            for part in byte_parts(batch, 1 << 15):
                rows, _ = rows_of(part["codes"].to_pylist(), PASSAGE)
                places = (rows + np.arange(len(rows))[:, None] * (TERMS + 1)).ravel()
                matrix = np.bincount(places, minlength=len(rows) * (TERMS + 1)).reshape(-1, TERMS + 1).astype(np.float32)
                total += matrix.T @ (matrix @ probe)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS)), pa.array(list(total[:TERMS]), pa.list_(pa.float64()))], ["term", "sums"])

    def merge(table: pa.Table) -> pa.Table:
        sums = np.sum([s.values.to_numpy() for s in table["sums"]], axis=0)
        return pa.table({"term": table["term"][:1], "sums": pa.array([sums], pa.list_(pa.float64()))})

    schema = "term long, sums array<double>"
    table = coded.select("codes").mapInArrow(run, schema).groupBy("term").applyInArrow(merge, schema).toArrow()
    product = np.zeros((TERMS, size + spare))
    for term, sums in zip(table["term"].to_pylist(), table["sums"]):
        product[term] = sums.values.to_numpy()
    product *= weights[:TERMS, None]  # (matrix' matrix) random
    basis, _ = np.linalg.qr(product)
    inner = np.linalg.lstsq((basis.T @ random[:TERMS]).T, (basis.T @ product).T, rcond=None)[0]
    energy, turned = np.linalg.eigh((inner + inner.T) / 2)
    # With few passages the last directions hold nothing but rounding errors, which the division below would blow up.
    real = energy[::-1][:size] > energy[-1] * NOISE
    energy = np.maximum(energy[::-1][:size], np.abs(energy).mean() * 1e-3 + 1e-12)
    # Dividing by the singular values keeps what a whole language has in common from outweighing the rest.
    leading = basis @ turned[:, ::-1][:, :size] * real / np.sqrt(energy)
    return np.vstack([leading * weights[:TERMS, None], np.zeros(size)]).astype(np.float32)


def places_of(codes: np.ndarray) -> dict[int, int]:
    """Where each word lies in an item, as the set bits of a number."""
    places: dict[int, int] = {}
    for i, code in enumerate(codes.tolist()):
        places[code] = places.get(code, 0) | 1 << i
    return places


def common_length(places: dict[int, int], size: int, span: list[int], least: float = 0) -> int:
    """Length of the longest common subsequence of an item of `size` words and a span, one bit per word of the item.
    0 if it is certain to be below `least`, since too few of the span's words are in the item."""
    hits = list(filter(None, map(places.get, span)))
    if len(hits) < least or sum(map(int.bit_count, set(hits))) < least:
        return 0
    full = (1 << size) - 1
    free = full
    for places_of_word in hits:
        hit = free & places_of_word
        free = ((free + hit) | (free - hit)) & full
    return size - free.bit_count()


class Item(NamedTuple):
    id: int
    codes: np.ndarray
    answer: np.ndarray
    places: dict[int, int]


def search(coded: DataFrame, items: list[Item], vectors: np.ndarray, cosine: float, overlap: float) -> DataFrame:
    """Contained items: `id`, `item`, `share` of the item's words found in order, and `at`, the window's first word."""
    unit = lambda rows: rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)
    wanted = unit(np.stack([vectors[item.codes % TERMS].sum(axis=0) for item in items])).astype(np.float32)
    shared = coded.sparkSession.sparkContext.broadcast((items, vectors, wanted))

    def settle(codes: np.ndarray, item: Item, at: int, stop: int) -> float:
        span = codes[max(0, at - len(item.codes)) : stop + len(item.codes)]
        words, size = span.tolist(), len(item.codes)
        share = common_length(item.places, size, words, int(overlap * size)) / size
        if share < overlap:
            return 0.0
        answered = not len(item.answer) or 2 * common_length(places_of(item.answer), len(item.answer), words) >= len(item.answer)
        return share if answered else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, vectors, wanted = shared.value
        for batch in batches:
            for part in byte_parts(batch):
                codes = part["codes"].to_pylist()
                rows, counts = rows_of(codes, STEP)
                sums, reached = add_up(rows, vectors), 1
                owner, ends = np.repeat(np.arange(len(codes)), counts), np.cumsum(counts)
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for length in WINDOWS:
                    while reached < length:  # a window at a text's end runs on into the next, which does no harm
                        sums[:-reached] += sums[reached:].copy()
                        reached *= 2
                    least = cosine * np.sqrt(np.einsum("ij,ij->i", sums, sums)) + 1e-9
                    for row, k in zip(*np.nonzero(sums @ wanted.T >= least[:, None])):
                        doc = owner[row]
                        if (doc, k) not in best or best[doc, k][0] < 1:
                            own, at = np.frombuffer(codes[doc], "<u2"), int(row - ends[doc] + counts[doc]) * STEP
                            if (share := settle(own, items[k], at, at + length * STEP)) > best.get((doc, k), (0.0, 0))[0]:
                                best[doc, k] = share, at
                found = sorted(best.items())
                yield pa.RecordBatch.from_arrays([
                    part["id"].take(pa.array([d for (d, _), _ in found], pa.int64())), pa.array([items[k].id for (_, k), _ in found], pa.int64()),
                    pa.array([s for _, (s, _) in found], pa.float64()), pa.array([a for _, (_, a) in found], pa.int64()),
                ], ["id", "item", "share", "at"])

    return coded.mapInArrow(run, "id long, item long, share double, at long")


def find_items(df: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
               answer: str | None = None, size: int = 96, cosine: float = 0.45, overlap: float = 0.6, block: int = 5000) -> DataFrame:
    """One row for each document and benchmark item that it contains: `id`, `item`, `share` and `at`."""
    tables = Tables(df.sparkSession, "contamination")
    texts = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    coded = tables.keep("codes", encode_words(texts))
    weights = term_weights(coded)
    vectors = latent_space(coded, weights, size)
    questions = benchmark.select(F.col(item).cast("long").alias("id"), F.col(item_text).alias("text")).where("id is not null and text is not null")
    answers = benchmark.select(F.col(item).cast("long").alias("id"), (F.col(answer) if answer else F.lit("")).alias("text"))
    both = encode_words(questions).join(encode_words(answers.where("id is not null")).withColumnRenamed("codes", "answer"), "id", "left")
    rows = (Item(r.id, codes := np.frombuffer(r.codes, "<u2"), np.frombuffer(r.answer or b"", "<u2"), places_of(codes)) for r in both.where("length(codes) > 0").distinct().toLocalIterator())
    found = None
    for number, items in enumerate(batched(rows, block)):
        part = tables.keep(f"found-{number}", search(coded, list(items), vectors, cosine, overlap))
        found = part if found is None else found.unionByName(part)
    if found is None:
        return df.sparkSession.createDataFrame([], "id long, item long, share double, at long")
    tables.drop("codes")
    return found.groupBy("id", "item").agg(F.max("share").alias("share"), F.min_by("at", F.struct(-F.col("share"), F.col("at"))).alias("at"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items.  An item's last sentence counts as its answer."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet").withColumn("answer", F.regexp_extract("text", r"([^.?!]+[.?!]*)\s*$", 1))
    found = find_items(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), benchmark, answer="answer")
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id", "at": "first_word"})
