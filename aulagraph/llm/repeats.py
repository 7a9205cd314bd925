"""Removal of long byte strings that occur more than once in a collection of texts.

A string of `length` bytes that starts at two places makes both places copies.
`keep="first"` removes the later copies and leaves the first, in order of id and
position; `keep="none"` removes them all.

1. Every window of `length` bytes has an anchor: the smallest hash of the short
   strings inside it.  Equal windows have equal anchors, so only places that
   share an anchor need comparing.  Successive windows with their anchor in one
   place form a run; equal windows are never in the same run.
2. Runs with the same bytes are grouped by hash; all but the first are copies.
3. Different runs with a common anchor can still share windows.  The first
   occurrence of each goes to a bucket per anchor, where a suffix order finds
   them: windows that are equal over `length` bytes lie side by side in it, in
   text order, so the neighbour before a window is its previous smaller position,
   and having one means that the longest previous factor reaches `length`.
4. An anchor with too many different runs for one task is compared window by
   window through a grouped count instead.

Ids identify texts: rows that share an id share one result.  Rows without an id
are left as they are and are nobody's copy.  A null text is empty; a text shorter
than `length` bytes has no copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulagraph.llm.rolling import Spans, parts, sliding_min, utf8
from aulagraph.llm.work import Tables

WORD = 32  # bytes of the strings whose hashes are anchors
RUNS = "anchor long, digest long, id long, start int, windows int"


def find_runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs of windows with one anchor, by anchor and hash of their bytes.  `texts` has `id` and `text`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw, offsets in parts(batch, "text"):
                spans = Spans(raw)
                words = spans.windows(WORD)
                anchors = sliding_min(words, length - WORD + 1)
                owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))[: len(anchors)]
                whole = np.arange(len(anchors)) + length <= offsets[1:][owner]
                changes = np.ones(len(anchors), bool)
                changes[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])
                changes[1:] |= words[: len(anchors) - 1] == anchors[:-1]  # the same anchor, found further on
                edges = np.append(np.flatnonzero(changes), len(anchors))
                first, stop = edges[:-1], edges[1:]
                first, stop = first[whole[first]], stop[whole[first]]
                at = owner[first]
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchors[first].view(np.int64)),
                    pa.array(spans.digest(first, stop + length - 1).view(np.int64)),
                    part["id"].take(pa.array(at)),
                    pa.array((first - offsets[at]).astype(np.int32)),
                    pa.array((stop - first).astype(np.int32)),
                ], ["anchor", "digest", "id", "start", "windows"])

    return texts.mapInArrow(run, RUNS)


def copies(runs: DataFrame, groups: DataFrame, keep: str) -> DataFrame:
    """The runs whose bytes occur more than once; without the first of each if that one is kept."""
    found = runs.join(groups.where("copies > 1").select("anchor", "digest", "first"), ["anchor", "digest"])
    if keep == "first":
        found = found.where("id != first.id or start != first.start")
    return found.select("id", "start", "windows")


def group_runs(runs: DataFrame) -> DataFrame:
    return runs.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "start", "windows")).alias("first"))


def cut_strings(places: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The bytes of runs (`anchor`, `id`, `start`, `windows`), taken from their texts."""
    wanted = places.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("runs"))
    joined = texts.join(wanted, "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw, offsets in parts(batch, "text"):
                runs = part["runs"]
                counts = np.diff(runs.offsets.to_numpy())
                anchor, start, windows = runs.flatten().flatten()
                at = np.repeat(offsets[:-1], counts) + start.to_numpy()
                ends = at + windows.to_numpy() + length - 1
                data = raw.tobytes()
                yield pa.RecordBatch.from_arrays([
                    anchor, part["id"].take(pa.array(np.repeat(np.arange(part.num_rows), counts))), start,
                    pa.array([data[a:b] for a, b in zip(at.tolist(), ends.tolist())], pa.binary()),
                ], ["anchor", "id", "start", "bytes"])

    return joined.select("id", "text", "runs").mapInArrow(run, "anchor long, id long, start int, bytes binary")


def prefix_ranks(raw: np.ndarray, width: int) -> np.ndarray:
    """Rank of the `width` bytes (a power of two, 8 at least) from each position, by doubling their length."""
    ahead = lambda values, by: np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])
    keys = raw.astype(np.uint64)
    for by in (1, 2, 4):
        keys = (keys << np.uint64(8 * by)) | ahead(keys, by)
    reach = 8
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        ranks = np.empty(len(keys), np.uint64)
        ranks[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]])).astype(np.uint64)
        if reach == width:
            return ranks
        keys = (ranks << np.uint64(32)) | ahead(ranks, reach)
        reach *= 2


def window_copies(raw: np.ndarray, starts: np.ndarray, length: int, keep: str) -> np.ndarray:
    """For ascending window starts: whether the window has an earlier copy, or for `keep="none"` any other."""
    width = 1 << (length.bit_length() - 1)
    ranks = prefix_ranks(raw, width)
    keys = (ranks[starts] << np.uint64(32)) | ranks[starts + length - width]
    order = np.argsort(keys, kind="stable")  # suffix order; equal windows stay in text order
    same = np.diff(keys[order]) == 0
    copied = np.concatenate([[False], same])
    if keep == "none":
        copied |= np.concatenate([same, [False]])
    out = np.empty(len(starts), bool)
    out[order] = copied
    return out


def compare_buckets(strings: DataFrame, length: int, keep: str, size: int = 1 << 20) -> DataFrame:
    """Copied windows among different strings with a common anchor, as runs.  A task takes whole anchors
    together until it holds about `size` bytes."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by([("id", "ascending"), ("start", "ascending")]).combine_chunks()
        raw, offsets = utf8(table["bytes"].chunk(0))
        counts = np.diff(offsets) - length + 1
        owner = np.repeat(np.arange(len(counts)), counts)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        copied = window_copies(raw, offsets[owner] + inside, length, keep)
        begins = copied & np.concatenate([[True], ~copied[:-1] | (inside[1:] == 0)])
        first = np.flatnonzero(begins)
        stops = np.flatnonzero(np.concatenate([begins[1:] | ~copied[1:], [True]]) & copied) + 1
        at = owner[first]
        return pa.RecordBatch.from_arrays([
            table["id"].chunk(0).take(pa.array(at)),
            pa.array((table["start"].chunk(0).to_numpy()[at] + inside[first]).astype(np.int32)),
            pa.array((stops - first).astype(np.int32)),
        ], ["id", "start", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            first = 0
            anchors = batch["anchor"].to_numpy()
            offsets = utf8(batch["bytes"])[1]
            begins = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
            if held and held[-1]["anchor"][-1].as_py() == anchors[0]:
                begins = begins[1:]
            have = sum(b["bytes"].nbytes for b in held)
            for at in begins.tolist():
                if have + offsets[at] - offsets[first] >= size:
                    yield solve(pa.Table.from_batches([*held, batch.slice(first, at - first)]))
                    held, first, have = [], at, 0
            held.append(batch.slice(first))
        if held:
            yield solve(pa.Table.from_batches(held))

    return (strings.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, "id long, start int, windows int"))


def single_windows(strings: DataFrame, length: int) -> DataFrame:
    """Every window of some strings as a run of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw, offsets in parts(batch, "bytes"):
                counts = np.diff(offsets) - length + 1
                owner = np.repeat(np.arange(len(counts)), counts)
                inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = offsets[owner] + inside
                rows = pa.array(owner)
                yield pa.RecordBatch.from_arrays([
                    part["anchor"].take(rows), pa.array(Spans(raw).digest(at, at + length).view(np.int64)), part["id"].take(rows),
                    pa.array((part["start"].to_numpy()[owner] + inside).astype(np.int32)), pa.array(np.ones(len(owner), np.int32)),
                ], ["anchor", "digest", "id", "start", "windows"])

    return strings.mapInArrow(run, RUNS)


def find_copies(texts: DataFrame, length: int, keep: str, bucket: int) -> DataFrame:
    """`id` and `spans`, the copied byte ranges as runs of windows."""
    tables = Tables(texts.sparkSession, "repeats")
    runs = tables.keep("runs", find_runs(texts, length))
    # written first, so that both sides of the join are dealt out anew and a very common anchor can be split
    shared = tables.keep("shared", runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    candidates = tables.keep("candidates", runs.join(shared, "anchor"))
    tables.drop("runs")
    tables.drop("shared")
    groups = tables.keep("groups", group_runs(candidates))
    several = groups.groupBy("anchor").agg(F.count(F.lit(1)).alias("strings")).where("strings > 1")
    different = groups.join(several, "anchor").select("anchor", "first.*", "strings")
    strings = tables.keep("strings", cut_strings(different.select("anchor", "id", "start", "windows"), texts, length))
    large = several.where(F.col("strings") > bucket).select("anchor")
    windows = tables.keep("windows", single_windows(strings.join(large, "anchor"), length))
    spans = (copies(candidates, groups, keep)
             .unionByName(compare_buckets(strings.join(large, "anchor", "left_anti"), length, keep))
             .unionByName(copies(windows, group_runs(windows), keep)))
    found = tables.keep("spans", spans.groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans")))
    for name in ("candidates", "groups", "strings", "windows"):
        tables.drop(name)
    return found


def inner_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The part of a byte range that holds whole UTF-8 characters only."""
    within = lambda at: at < len(data) and data[at] & 0xC0 == 0x80
    while start < end and within(start):
        start += 1
    while start < end and within(end):
        end -= 1
    return start, end


def remove_repeats(df: DataFrame, id: str = "doc_id", text: str = "text", length: int = 200, keep: str = "first",
                   bucket: int = 4000, whole_characters: bool = False) -> DataFrame:
    """Add `kept`, the remaining bytes of each text, and `removed`, the byte ranges taken out of it.

    With `whole_characters`, a character that a copy covers in part stays, so that `kept` is valid UTF-8.
    `bucket` bounds the different strings of one anchor that a task compares; anchors with more are compared by a
    grouped count, with the same result.  Columns already named `kept` or `removed` are replaced.
    """
    if length < 2 * WORD or keep not in ("first", "none"):
        raise ValueError(f"length must be {2 * WORD} or more, and keep 'first' or 'none'")
    texts = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    spans = find_copies(texts, length, keep, bucket).withColumnsRenamed({"id": "_id", "spans": "_spans"})
    rows = df.drop("kept", "removed")
    names = rows.columns
    joined = rows.join(spans, F.col(id).cast("long") == F.col("_id"), "left").drop("_id")
    ranges = "array<struct<start:int,end:int>>"
    schema = rows.limit(0).selectExpr("*", "cast(null as binary) as kept", f"cast(null as {ranges}) as removed").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for value, spans in zip(batch[text], batch["_spans"]):
                data = value.as_py().encode() if value.is_valid else b""
                merged: list[list[int]] = []
                for span in sorted((s["start"], min(s["start"] + s["windows"] + length - 1, len(data))) for s in spans.as_py() or ()):
                    if merged and span[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span[1])
                    elif span[0] < span[1]:
                        merged.append(list(span))
                if whole_characters:
                    merged = [span for span in (inner_characters(data, *span) for span in merged) if span[0] < span[1]]
                edges = [0, *(x for span in merged for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in merged])
            columns = [batch[name] for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], schema.names)

    return joined.mapInArrow(run, schema)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many bytes belong to 200-byte strings that also start elsewhere, and a digest of the rest."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start)
    return remove_repeats(documents, keep="none").select(
        "doc_id",
        (F.length("kept") + length).cast("long").alias("n_bytes"),
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
