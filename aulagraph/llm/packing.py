"""Packing tokenised documents into as few sequences of a fixed length as possible.

Only how many pieces there are of each length matters, so the packing is planned from a
histogram, which has at most one entry per token of a sequence however many documents
there are.  The plan is a solution of the configuration linear program: a configuration is
a set of lengths that fit one sequence, and every length must be covered.

Every length has a price.  A knapsack by dynamic programming finds the configurations worth
most, for every length the best one that holds it, and those close to the best are taken as
often as the remaining pieces allow.  Prices of the lengths they use fall by a factor
each time (multiplicative weights), so that no length is left behind.  Taking whole
multiples rounds the solution on the way; the few pieces left over, at most a sequence's
worth of each length, are placed one by one where they fit best.

Pieces are then numbered by length on the cluster, and a piece's number tells its place.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulagraph.functions.ranking import with_global_position
from aulagraph.llm.texts import byte_characters, text_parts
from aulagraph.llm.work import Tables

#: How fast a length's price falls as it is used up, how much more long pieces are worth per token, and how close to the
#: best a configuration must come to be taken.
FALL, PREMIUM, CLOSE = 0.05, 1.0, 0.002

Configuration = dict[int, int]


def knapsack(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to `len(prices) - 1`, the most that pieces in it can be worth, and the last piece of that choice."""
    best, last = np.zeros(len(prices)), np.zeros(len(prices), np.int64)
    for room in range(1, len(prices)):
        worth = prices[1 : room + 1] + best[room - 1 :: -1]
        length = int(worth.argmax())
        if worth[length] > 0:
            best[room], last[room] = worth[length], length + 1
    return best, last


def configuration(last: np.ndarray, length: int) -> Configuration:
    """The best configuration that holds a piece of this length."""
    held, room = {length: 1}, len(last) - 1 - length
    while room and last[room]:
        piece = int(last[room])
        held[piece] = held.get(piece, 0) + 1
        room -= piece
    return held


def solve(counts: np.ndarray) -> list[tuple[Configuration, int]]:
    """Configurations and how often to use each, so that every piece has a place.  `counts[n]` pieces have length n."""
    left, share = counts.astype(np.int64), np.arange(len(counts)) / (len(counts) - 1)
    worth, weight, taken = share + PREMIUM * share**2, np.ones(len(counts)), []
    usable = left > 0
    while usable.any():
        prices = np.where(usable, worth * weight, -np.inf)
        best, last = knapsack(prices)
        total = prices + best[::-1]
        close = np.flatnonzero(total >= (1 - CLOSE) * total.max())
        before = len(taken)
        for length in close[np.argsort(-total[close], kind="stable")].tolist():
            held = configuration(last, length)
            times = min(int(left[piece]) // n for piece, n in held.items())
            if times:
                taken.append((held, times))
                for piece, n in held.items():
                    left[piece] -= n * times
                    weight[piece] *= (1 - FALL) ** (n * times / counts[piece])
        if len(taken) == before:  # too few pieces of some length for the best configuration: they are left over
            for piece, n in configuration(last, int(total.argmax())).items():
                usable[piece] &= left[piece] >= n
        usable &= left > 0
    return taken + [(held, 1) for held in best_fit(left)]


def best_fit(left: np.ndarray) -> list[Configuration]:
    """Single pieces, longest first, each into the sequence with the least room that still takes it."""
    rooms, sequences = [], []
    for length in range(len(left) - 1, 0, -1):
        for _ in range(int(left[length])):
            at = bisect_left(rooms, (length, 0))
            room, number = rooms.pop(at) if at < len(rooms) else (len(left) - 1, len(sequences))
            if number == len(sequences):
                sequences.append({})
            sequences[number][length] = sequences[number].get(length, 0) + 1
            insort(rooms, (room - length, number))
    return sequences


def places(counts: np.ndarray, plan: list[tuple[Configuration, int]]) -> np.ndarray:
    """Where successive pieces go if they are ordered by length: rows of the first piece's number, its length, the first
    sequence, how many such pieces each sequence takes, and their offset in it."""
    rows, sequence, reached = [], 0, np.cumsum(counts) - counts
    for held, times in plan:
        offset = 0
        for length, n in held.items():
            rows.append((int(reached[length]), length, sequence, n, offset))
            reached[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int, order: list[str]) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `size`.

    Pieces follow each other from offset 0 without a gap.  `order` names columns that order pieces of equal length; pieces
    that are equal in them too may swap places.
    """
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most `size` rows
        counts[row["length"]] = row["count"]
    table = places(counts, solve(counts))
    numbered = with_global_position(pieces, ["length", *order], "number")
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["number"].to_numpy() - 1
            first, length, sequence, n, offset = table[np.searchsorted(table[:, 0], number, side="right") - 1].T
            nth = number - first
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence + nth // n), pa.array(offset + nth % n * length)], schema.names)

    return numbered.select(*pieces.columns, "number").mapInArrow(run, schema)


class WordIds(dict):
    """Token ids, as bytes, of what stands between two spaces, by a tokenizer with word ends that lowers letters and drops white space.
    Each is encoded once while there is room.

    Words of common letters and signs go through a fast encoder with the same vocabulary, in which a control character
    stands for the end of a word.  All others, and those that may hold a special token, go through the library.
    """

    COMMON = re.compile("[\t-\r\x20-\x7e\xa0-\u012f]+")
    PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    END = "\x01"

    def __init__(self, path: str, room: int = 500_000):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.library, self.room, byte = Tokenizer.from_file(path).encode, room, byte_characters()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        added = {token["content"] for token in content["added_tokens"]}
        ranks = {}
        for token, i in content["model"]["vocab"].items():
            if token not in added:
                inner = token.removesuffix("</w>")
                ranks[bytes(map(byte.__getitem__, inner)) + self.END.encode() * (inner != token)] = i
        self.merge = Encoding("words", pat_str=f"[^{self.END}]+{self.END}", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.room:
            self.clear()
        if self.COMMON.fullmatch(word) and "<|" not in word:
            pieces = self.PIECE.findall(word.lower())
            ids = self.merge(self.END.join([*pieces, ""]))
        else:
            ids = self.library(word, add_special_tokens=False).ids
        self[word] = held = np.array(ids, "<u4").tobytes()
        return held

    def of(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(b"".join(map(self.__getitem__, part.split(" "))) for part in text_parts(text)), "<u4")


@lru_cache(maxsize=1)
def load(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(df: DataFrame, tokenizer_path: str, size: int, id: str = "doc_id", text: str = "text", end: int = 0) -> DataFrame:
    """Each text's token ids and the end id, cut into pieces of `size` tokens where they are more: `id`, `piece`, `start`,
    `length` and `ids` (little-endian unsigned 32-bit integers).

    A null or empty text is the end id alone.  `tokenizer_path` names a file, for a tokenizer that drops white space, which
    all executors can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load(tokenizer_path)
        for batch in batches:
            for key, value in zip(batch["id"], batch["text"]):
                ids = np.append(words.of(value.as_py() or ""), np.uint32(end)).astype("<u4")
                starts = np.arange(0, len(ids), size)
                cut = [ids[at : at + size] for at in starts.tolist()]
                yield pa.RecordBatch.from_arrays([
                    pa.array([key.as_py()] * len(cut), batch["id"].type), pa.array(range(len(cut)), pa.int32()), pa.array(starts),
                    pa.array([len(c) for c in cut], pa.int64()), pa.array([c.tobytes() for c in cut], pa.binary())], names)

    names = ["id", "piece", "start", "length", "ids"]
    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: `ids` of its pieces one after the other, and where each piece begins, for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all, part: F.concat(all, part["ids"])).alias("ids"), F.col("parts.offset").alias("starts")
    )


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None, size: int = 2048) -> DataFrame:
    """Pack all documents into sequences; every piece with its place and a checksum of its ids."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    pieces = Tables(spark, "packing").keep("pieces", token_pieces(documents, tokenizer_path, size).withColumn("ids_crc32", F.crc32("ids")))
    return pack(pieces.drop("ids"), size, ["id", "piece"]).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
