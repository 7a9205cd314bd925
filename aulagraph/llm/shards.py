"""Token ids as raw binary shards with constant-time access by document key.

`<shard>.ids` holds the ids of successive documents as little-endian unsigned integers,
each document closed by an end id.  An id takes two bytes if the whole vocabulary fits
into them, and four if not.  `<shard>.npz` holds this width, the documents' keys in
file order and an index: a minimal perfect hash gives each key one slot, and the
slot holds a fingerprint of the key, the offset of its ids and their number.  A key
that the shard lacks fails the fingerprint, but for one in 2**32.

Shards follow each other in ascending order of the key.  A task writes its shard under
a name of its own and renames it when complete, so a task that runs again, or twice,
leaves the same files.
"""

from __future__ import annotations

import io
import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulagraph.llm.bpe import ByteBpe, blocks
from aulagraph.llm.rolling import mix
from aulagraph.llm.texts import byte_characters
from aulagraph.session import new_work_dir

SEED = np.uint64(0xA0761D6478BD642F)


class PerfectHash:
    """Slots 0..n-1 for n distinct keys.  Each level has two cells per remaining key; a key alone in its cell
    stays there, the others go on to the next level.  A key's slot is the number of taken cells before its own."""

    def __init__(self, sizes: np.ndarray, taken: np.ndarray):
        self.sizes, self.taken = sizes, taken
        self.before = np.cumsum(taken) - taken

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys)
            cells = cls.cells(keys, len(sizes), size)
            alone = np.bincount(cells, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[cells]]
        return cls(np.array(sizes, np.int64), np.concatenate([*levels, np.zeros(0, bool)]))

    @staticmethod
    def cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.int64).view(np.uint64) + np.uint64(level + 1) * SEED) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 for some keys that were not there when it was built."""
        out, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            cells = base + self.cells(keys[open_], level, size)
            here = self.taken[cells]
            out[open_[here]] = self.before[cells[here]]
            open_, base = open_[~here], base + size
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return mix(keys.astype(np.int64).view(np.uint64) ^ SEED).astype(np.uint32)


class Index:
    """Where each key's ids lie in its shard.  Of a repeated key, the first document counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, width: int):
        self.keys, self.counts, self.width = keys, counts, width
        distinct, first = np.unique(keys, return_index=True)
        self.hash = PerfectHash.build(distinct)
        slots = self.hash.slots(distinct)
        self.prints, self.starts, self.sizes = np.empty(len(distinct), np.uint32), np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64)
        self.prints[slots], self.starts[slots], self.sizes[slots] = fingerprints(distinct), (np.cumsum(counts) - counts)[first], counts[first]

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, keys=self.keys, counts=self.counts, level_sizes=self.hash.sizes, taken=np.packbits(self.hash.taken),
                 prints=self.prints, starts=self.starts, sizes=self.sizes, width=self.width)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> Index:
        index, held = cls.__new__(cls), np.load(io.BytesIO(data))
        index.keys, index.counts, index.prints, index.starts, index.sizes = (held[k] for k in ("keys", "counts", "prints", "starts", "sizes"))
        index.width = int(held["width"])
        cells = int(held["level_sizes"].sum())
        index.hash = PerfectHash(held["level_sizes"], np.unpackbits(held["taken"], count=cells).astype(bool))
        return index

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First id and number of ids of each key; -1 and 0 for keys that the shard lacks."""
        if not len(self.prints):
            return np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        slots = self.hash.slots(keys)
        there = (slots >= 0) & (self.prints[slots] == fingerprints(keys))
        return np.where(there, self.starts[slots], -1), np.where(there, self.sizes[slots], 0)

    def read(self, file: pa.NativeFile, start: int, size: int) -> np.ndarray:
        """`size` ids of the shard's file, from id `start` on, as 32-bit integers."""
        file.seek(self.width * start)
        return np.frombuffer(file.read(self.width * size), f"<u{self.width}").astype("<u4")


class JsonBpe(ByteBpe):
    """Byte-level BPE from a tokenizer's JSON file.  Texts that hold one of its added tokens are rare and go
    through the tokenizer library itself."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        added = {token["content"] for token in content["added_tokens"]}
        byte = byte_characters()
        super().__init__({bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in added})
        self.added, self.library = added, Tokenizer.from_file(path)

    def encode_each(self, texts: list[str]) -> list[np.ndarray]:
        ids, ends = self.encode(texts)
        found = np.split(ids, ends[:-1])
        for i, text in enumerate(texts):
            if any(token in text for token in self.added):
                found[i] = np.array(self.library.encode(text, add_special_tokens=False).ids, np.int32)
        return found


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> JsonBpe:
    return JsonBpe(path)


def files(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}")


def write_shards(df: DataFrame, folder: str, tokenizer_path: str, id: str = "doc_id", text: str = "text", end: int = 2) -> DataFrame:
    """Write all documents as shards and return one row per shard: `shard`, `documents` and `tokens`.

    A null or empty text is the end id alone.  Rows without a key are left out, as nothing could find them; repeated
    keys are written one after the other.  `folder` is one that all executors share; it must not exist yet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard = load_tokenizer(tokenizer_path), f"{TaskContext.get().partitionId():06d}"
        system, path = files(folder)
        system.create_dir(path, recursive=True)
        own = f"{path}/_{uuid.uuid4().hex}"
        width = 2 if max(len(tokenizer.tokens), tokenizer.library.get_vocab_size(), end + 1) <= 1 << 16 else 4
        keys, counts = [], []
        with system.open_output_stream(f"{own}.ids") as out:
            for batch in batches:
                for part, texts in blocks(batch, "text"):
                    found = tokenizer.encode_each(texts)
                    counts += [len(ids) + 1 for ids in found]
                    keys.append(part["id"].to_numpy())
                    out.write(np.concatenate([x for ids in found for x in (ids, [end])]).astype(f"<u{width}").tobytes())
        index = Index(np.concatenate([*keys, np.empty(0, np.int64)]).astype(np.int64), np.array(counts, np.int64), width)
        with system.open_output_stream(f"{own}.npz") as out:
            out.write(index.dump())
        for kind in ("ids", "npz"):
            system.move(f"{own}.{kind}", f"{path}/{shard}.{kind}")
        yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([len(counts)], pa.int64()), pa.array([sum(counts)], pa.int64())], ["shard", "documents", "tokens"])

    rows = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    written = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, "shard string, documents long, tokens long")
    written.write.parquet(f"{folder}/shards")
    return df.sparkSession.read.parquet(f"{folder}/shards")


def read_shards(shards: DataFrame, folder: str) -> DataFrame:
    """Every document of the shards: `id`, `start` (ids of all documents before it), `n_tokens` and `ids_crc32`.
    Each key is looked up through the index, and its ids are read from the place that it gives."""
    # one row per shard: the running total is the only thing that needs them together
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = files(folder)
        for batch in batches:
            for shard, first in zip(batch["shard"].to_pylist(), batch["before"].to_pylist()):
                with system.open_input_file(f"{path}/{shard}.npz") as file:
                    index = Index.load(file.read())
                with system.open_input_file(f"{path}/{shard}.ids") as file:
                    for at in range(0, len(index.keys), 1000):
                        keys = index.keys[at : at + 1000]
                        starts, sizes = index.find(keys)
                        sums = [zlib.crc32(index.read(file, start, size)) for start, size in zip(starts.tolist(), sizes.tolist())]
                        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(first + starts), pa.array(sizes), pa.array(sums, pa.int64())],
                                                         ["id", "start", "n_tokens", "ids_crc32"])

    # a given number of partitions, because few bytes describe much work here and adaptive execution would join them all
    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "shard").mapInArrow(run, "id long, start long, n_tokens long, ids_crc32 long")


def lookup(folder: str, shard: str, keys: list[int]) -> dict[int, np.ndarray]:
    """Token ids of the keys that a shard holds."""
    system, path = files(folder)
    with system.open_input_file(f"{path}/{shard}.npz") as file:
        index = Index.load(file.read())
    starts, sizes = index.find(np.array(keys, np.int64))
    found = {}
    with system.open_input_file(f"{path}/{shard}.ids") as file:
        for key, start, size in zip(keys, starts.tolist(), sizes.tolist()):
            if start >= 0:
                found[key] = index.read(file, start, size)
    return found


def document_shards(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None, folder: str | None = None) -> DataFrame:
    """Write the token ids of every document as shards, read them back and report each document's place and checksum."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = folder or f"{new_work_dir(spark, 'shards')}/ids"
    shards = write_shards(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), folder, tokenizer_path)
    return read_shards(shards, folder).withColumnRenamed("id", "doc_id")
