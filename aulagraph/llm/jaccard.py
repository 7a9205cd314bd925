"""Exact n-gram Jaccard join: groups of texts whose shingle sets overlap by a given share.

1. Texts with equal sets are one from here on.
2. Min-hash bands gather texts that may be alike.  With the default 30 bands of 4
   rows, a pair at a similarity of 0.8 shares none with a probability of 1.3e-7.
   Each band links its texts to one of them; the components of these links are
   families, and no pair at the threshold lies across two.
3. A family's texts are banded by set size, so that similar texts lie in the same
   or in neighbouring bands, and large bands are dealt into blocks.  A tile holds
   two neighbouring bands of two blocks.  In a tile, hashed bitmaps bound every
   overlap from above by counting bits; pairs that could still reach the threshold
   are settled by intersecting the sorted sets.  Texts already known to be connected
   are not compared again, so a tile returns fewer links than it has texts.

Ids identify texts: of rows that share an id, equal sets are one text, and a link
of any of them counts for the id.  Rows without an id, and texts without words, have
no links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulagraph.llm.components import components
from aulagraph.llm.rolling import mix, parts
from aulagraph.llm.words import shingle_sets
from aulagraph.llm.work import Tables

FACTORS = np.random.default_rng(9).integers(1, 1 << 63, 512, dtype=np.uint64) | np.uint64(1)


def sketch(texts: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """`id`, set size, hash of the whole set, and its min-hash bands.  `texts` has `id` and `text`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw, offsets in parts(batch, "text"):
                sets = shingle_sets(raw, offsets, size)
                counts = np.array([len(s) for s in sets])
                full = np.flatnonzero(counts)
                digests, keys = np.zeros(len(sets), np.uint64), np.zeros((len(sets), bands), np.uint64)
                if len(full):
                    joined = np.concatenate(sets)
                    begins = (np.cumsum(counts) - counts)[full]
                    digests[full] = mix(np.add.reduceat(mix(joined), begins) + counts[full].astype(np.uint64))
                    for band in range(bands):
                        key = np.full(len(full), band, np.uint64)
                        for factor in FACTORS[band * rows : (band + 1) * rows]:
                            key = mix(key + np.minimum.reduceat(joined * factor, begins))
                        keys[full, band] = key
                ends = np.arange(0, keys.size + 1, bands, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    part["id"], pa.array(counts), pa.array(digests.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
                ], ["id", "n", "digest", "bands"])

    return texts.mapInArrow(run, "id long, n long, digest long, bands array<long>")


def similar_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links of a spanning forest over all pairs of sets with 100 * intersection >= percent * union."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, ids = [sets[i] for i in order], ids[order]
    sizes = np.array([len(s) for s in sets])
    bits = 1 << int(np.clip(4 * int(np.median(sizes)), 256, 8192) - 1).bit_length()
    maps = np.zeros((len(sets), bits), bool)
    maps[np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets) & np.uint64(bits - 1)] = True
    maps = np.packbits(maps, axis=1).view(np.uint64)
    ones = np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    group, links = np.arange(len(sets)), []
    reach = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    for i in range(len(sets)):
        near = i + 1 + np.flatnonzero(group[i + 1 : reach[i]] != group[i])
        if not len(near):
            continue
        common = np.bitwise_count(maps[near] & maps[i]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[i] - ones[i], sizes[near] - ones[near]) + common
        for j in near[100 * most >= percent * (sizes[i] + sizes[near] - most)].tolist():
            if group[j] != group[i]:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    links.append((int(ids[i]), int(ids[j])))
                    group[group == group[j]] = group[i]
    return links


def compare_tiles(texts: DataFrame, places: DataFrame, size: int, percent: int) -> DataFrame:
    """Links `a`-`b` found in all tiles; `places` says which tiles each id belongs to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw, offsets in parts(batch, "text"):
                sets = [s.tobytes() for s in shingle_sets(raw, offsets, size)]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sets, pa.binary()), part["tiles"]], ["id", "shingles", "tiles"])

    def solve(tile: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"].to_pylist()]
        links = similar_links(tile["id"].to_numpy(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    sets = texts.join(places, "id").select("id", "text", "tiles").mapInArrow(read, "id long, shingles binary, tiles array<string>")
    return (sets.select("id", "shingles", F.explode("tiles").alias("tile")).groupBy("tile")
            .applyInArrow(solve, "a long, b long"))


def similar_groups(df: DataFrame, id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80,
                   bands: int = 30, rows: int = 4, tile: int = 2000) -> DataFrame:
    """Per id: `id`, `n_shingles` and `component_id`, the smallest id that links reach from it.

    `tile` is the number of texts up to which a family is compared in one task, and about half of what a tile of a
    larger family holds.
    """
    texts = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    tables = Tables(df.sparkSession, "jaccard")
    sketches = tables.keep("sketches", sketch(texts, size, bands, rows))
    distinct = tables.keep("distinct", sketches.where("n > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands")))
    keys = distinct.select("id", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    families = components(keys.join(hubs, "band").select(F.col("id").alias("a"), F.col("hub").alias("b")))
    placed = families.join(distinct.select("id", "n"), "id").withColumn(
        "band", F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100.0 / percent)) + 1e-9))
    crowds = (placed.groupBy("component", "band").agg(F.count(F.lit(1)).alias("texts"))
              .groupBy("component").agg(F.sum("texts").alias("texts"), F.max("texts").alias("largest")))
    blocks = F.ceil(F.col("largest") / tile).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    tiles = F.flatten(F.transform(F.array(F.col("band") - 1, F.col("band")), lambda b: F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.concat_ws("/", "component", b, F.least(own, other), F.greatest(own, other)))))
    places = placed.join(crowds, "component").select(
        "id", F.when(F.col("texts") <= tile, F.array(F.col("component").cast("string"))).otherwise(tiles).alias("tiles"))
    links = tables.keep("links", compare_tiles(texts, places, size, percent))
    same = sketches.where("n > 0").join(distinct.select("digest", F.col("id").alias("first")), "digest").select("id", "first")
    again = same.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    labels = components(links.unionByName(again))
    counts = sketches.groupBy("id").agg(F.max("n").alias("n_shingles"))
    return counts.join(labels, "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of distinct five-word shingles and its group at a similarity of 0.8."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return similar_groups(documents).withColumnRenamed("id", "doc_id")
