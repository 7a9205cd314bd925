"""Which tokens of one tokenizer stand for the same bytes as which tokens of another.

Both tokenizers encode the whole text.  Neither joins what stands on both sides of a single
space between words, so a text's tokens are those of its words, one after the other.  Words
repeat, so each is encoded and aligned once and remembered.

How often two ids are linked in all texts decides which link of an id is its best.  Texts are
read in blocks; a block lists its different id pairs once, and only these lists are summed,
joined with the totals and sent back to the block's texts.  They grow far more slowly than
the texts, and no task ever needs the totals of all pairs.
"""

from __future__ import annotations

import ctypes
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from aulagraph.llm.shards import load_tokenizer
from aulagraph.llm.texts import BETWEEN_WORDS, text_parts
from aulagraph.llm.work import Tables

PAIR = np.int64(1 << 32)  # a pair of ids as one number: the first id times this, plus the second


def ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that begin at `first`, one after the other."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def return_free_memory() -> None:
    """Give freed memory back to the system.  C libraries keep it for the process, and some can be told not to."""
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


class Pieces:
    """A SentencePiece model that puts a space before each text, and the bytes its pieces stand for."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = [self.bytes_of(i) for i in range(self.model.get_piece_size())]
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)

    def bytes_of(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()


@lru_cache(maxsize=1)
def load(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


class Aligner:
    """Aligns each word once while there is room for `room` words, or `characters`."""

    def __init__(self, byte_path: str, piece_path: str, room: int = 300_000, characters: int = 1 << 23):
        self.a, self.b, self.room, self.characters = load_tokenizer(byte_path), Pieces(piece_path), room, characters
        # ids as decimals, each followed by what can stand after it
        self.names = [f"{i}{mark}" for i in range(max(len(self.a.tokens), len(self.b.tokens))) for mark in ",|;"]
        self.known: dict[str, tuple[str, bytes, int, int] | None] = {}
        self.held = 0  # characters of the known words

    def forget(self) -> None:
        """Drop all remembered words and slices."""
        self.known, self.held = {}, 0
        self.a.forget()

    def align(self, a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> Iterator[tuple[str, bytes, int, int]]:
        """Groups as text, linked id pairs and tokens of both, of successive words.  `a` and `b` hold the words' ids, and `sizes_a`
        and `sizes_b` say how many belong to each word."""
        a, b = a.astype(np.int64), b.astype(np.int64)
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        # each token of the first side overlaps the second side's tokens from the one it begins in to the one it ends in
        first, last = np.searchsorted(ends_b, ends_a - self.a.lengths[a], side="right"), np.searchsorted(ends_b, ends_a)
        links = last - first + 1
        pairs = (np.repeat(a * PAIR, links) + b[ranges(first, links)]).tobytes()
        closes_a, closes_b = ends_b[last] == ends_a, np.zeros(len(b), bool)
        closes_b[last[closes_a]] = True
        until_a, until_b = np.flatnonzero(closes_a) + 1, np.flatnonzero(closes_b) + 1  # tokens up to the end of each group
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, until_b)[np.cumsum(closes_a) - closes_a]] = 3 * a + closes_a
        order[np.arange(len(b)) + until_a[np.cumsum(closes_b) - closes_b]] = 3 * b + 2 * closes_b
        names = list(map(self.names.__getitem__, order.tolist()))
        names_to, pairs_to = np.cumsum(sizes_a + sizes_b).tolist(), (8 * np.cumsum(links)[np.cumsum(sizes_a) - 1]).tolist()
        for p, q, r, s, n_a, n_b in zip([0, *names_to], names_to, [0, *pairs_to], pairs_to, sizes_a.tolist(), sizes_b.tolist()):
            yield "".join(names[p:q])[:-1], pairs[r:s], n_a, n_b

    def learn(self, words: list[str]) -> None:
        """Encode and align words that stand after a space, and remember them; None if the tokens' bytes differ from the word's."""
        spaced = [" " + word for word in words]
        # the first tokenizer's ids always stand for the bytes that they were made from
        a, ends_a = self.a.encode(spaced)
        b = self.b.model.encode(words, num_threads=1)
        same = np.array([b"".join(map(self.b.tokens.__getitem__, ids)) == word.encode() for ids, word in zip(b, spaced)])
        sizes_a, sizes_b = np.diff(ends_a, prepend=0), np.array([len(ids) for ids in b])
        b = np.fromiter(chain.from_iterable(b), np.int32)
        self.known.update(dict.fromkeys(words))
        if same.any():
            aligned = self.align(a[np.repeat(same, sizes_a)], b[np.repeat(same, sizes_b)], sizes_a[same], sizes_b[same])
            self.known.update(zip(compress(words, same.tolist()), aligned))
        self.held += sum(map(len, words))

    def words(self, parts: list[str], size: int = 1 << 18) -> Iterator[list[tuple[str, bytes, int, int] | None]]:
        """The aligned words of each part, which begins with a space; about `size` characters are cut into words at once."""
        at = 0
        while at < len(parts):
            split, held = [], 0
            while at < len(parts) and held < size:
                split.append(BETWEEN_WORDS.split(parts[at][1:]))
                held += len(parts[at])
                at += 1
            different = dict.fromkeys(chain.from_iterable(split))
            new = [word for word in different if word not in self.known]
            if new and (len(self.known) + len(new) > self.room or self.held > self.characters):
                self.known, self.held = {}, 0
                new = list(different)
            if new:
                self.learn(new)
            yield from [list(map(self.known.__getitem__, words)) for words in split]

    def texts(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Tokens of both, groups, the groups' digest and all links of each text; zeros if the tokens don't make up the text."""
        parts = [list(text_parts(" " + text)) if text else [] for text in texts]
        words = self.words([part for held in parts for part in held])
        for held in parts:
            found = [word for _ in held for word in next(words)]
            if not found or None in found:
                yield 0, 0, 0, "", np.empty(0, np.int64)
                continue
            groups, links, n_a, n_b = zip(*found)
            groups = ";".join(groups)
            yield sum(n_a), sum(n_b), groups.count(";") + 1, hashlib.sha256(groups.encode()).hexdigest(), np.frombuffer(b"".join(links), np.int64)


def blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list, list[str]]]:
    """Keys and texts of successive rows, with about `size` characters together."""
    keys, texts, held = [], [], 0
    for batch in batches:
        for key, text in zip(batch["id"], batch["text"]):
            keys.append(key.as_py())
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held >= size:
                yield keys, texts
                keys, texts, held = [], [], 0
    if keys:
        yield keys, texts


def link_texts(df: DataFrame, byte_path: str, piece_path: str, id: str, text: str, size: int = 1 << 22) -> DataFrame:
    """One row per text, and one per block of texts with `pairs`, its different id pairs, and `counts`, their links.

    A text's `links` are positions in the pairs of its block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = load(byte_path, piece_path), TaskContext.get().partitionId()
        for number, (keys, texts) in enumerate(blocks(batches, size)):
            found = list(aligner.texts(texts))
            pairs, where, counts = np.unique(np.concatenate([f[4] for f in found]), return_inverse=True, return_counts=True)
            offsets = np.cumsum([0, *(len(f[4]) for f in found)])
            rows = len(keys) + 1
            none = pa.array([None] * len(keys), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([
                pa.array([(task << 32) + number] * rows, pa.int64()), pa.array([*keys, None], key_type),
                *(pa.array([*(f[k] for f in found), None], pa.int64()) for k in range(3)), pa.array([*(f[3] for f in found), None], pa.string()),
                pa.concat_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(where.astype(np.int32))), pa.array([None], pa.list_(pa.int32()))]),
                *(pa.concat_arrays([none, pa.array([values], pa.list_(pa.int64()))]) for values in (pairs, counts)),
            ], ["block", "id", "n_a", "n_b", "n_groups", "groups_sha256", "links", "pairs", "counts"])
            del found, pairs, where, counts
        # the process stays for later tasks, while joins of the pairs need the memory
        aligner.forget()
        return_free_memory()

    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"))
    key_type = to_arrow_type(rows.schema["id"].dataType)
    return rows.mapInArrow(run, f"block long, id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                                "groups_sha256 string, links array<int>, pairs array<long>, counts array<long>")


def pair_totals(linked: DataFrame) -> DataFrame:
    """By block and position in its pairs: links of the pair in all texts, and whether its second id has no better pair."""
    listed = linked.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "p")).select("block", "at", "p.pairs", "p.counts")
    totals = listed.groupBy("pairs").agg(F.sum("counts").alias("total"))
    best = totals.groupBy((F.col("pairs") % int(PAIR)).alias("second")).agg(F.max("total").alias("most"))
    rated = totals.withColumn("second", F.col("pairs") % int(PAIR)).join(best, "second").select("pairs", "total", (F.col("total") == F.col("most")).alias("best"))
    return listed.select("block", "at", "pairs").join(rated, "pairs").select("block", "at", "total", "best")


def align(df: DataFrame, byte_path: str, piece_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text the numbers of tokens, groups and links, `n_best` and `count_sum`.

    Groups lie between the bytes where tokens of both end.  Tokens that share a byte are linked; `count_sum` adds up how often
    each link's ids are linked in all texts, and `n_best` counts the links whose second id is linked with no other id more
    often.  Null and empty texts have no tokens, nor have texts that one of the tokenizers changes.  The first tokenizer is
    byte-level and gets a space before the text; the second puts one there itself.
    """
    linked = Tables(df.sparkSession, "alignment").keep("linked", link_texts(df, byte_path, piece_path, id, text))
    texts = linked.where("pairs is null").select("block", "id", "n_a", "n_b", "n_groups", "groups_sha256", "links")

    def rate(left: pa.Table, right: pa.Table) -> pa.Table:
        totals, best = np.zeros(len(right), np.int64), np.zeros(len(right), np.int64)
        totals[right["at"].to_numpy()], best[right["at"].to_numpy()] = right["total"].to_numpy(), right["best"].to_numpy()
        links = left["links"].combine_chunks()
        sizes, where = links.value_lengths().to_numpy().astype(np.int64), links.flatten().to_numpy()
        ends = np.cumsum(sizes)
        sums = [np.concatenate([[0], np.cumsum(values[where])]) for values in (best, totals)]
        return pa.Table.from_arrays([*(left[c] for c in ("id", "n_a", "n_b", "n_groups")), pa.array(sizes),
                                     *(pa.array(s[ends] - s[ends - sizes]) for s in sums), left["groups_sha256"]], names)

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    # a block is a few megabytes of text, so both sides of a group are small
    totals = pair_totals(linked).select(F.col("block").alias("of_block"), "at", "total", "best")
    rated = texts.groupBy("block").cogroup(totals.groupBy("of_block")).applyInArrow(rate, schema)
    return rated.withColumnRenamed("id", id)


def aligned_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return align(documents, os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
