"""Byte-level BPE encoding and decoding of a text column.

Texts are cut into pre-tokens without a regular expression.  Every code point
gets a class, every class is a transition function of a small automaton, and an
associative scan composes these functions over a whole batch, so the state after
each character, and with it every boundary, comes from a few array operations.
The slices then go through pair merging with a bounded cache.

A null or empty text has no tokens and decodes to empty bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulagraph.llm.rolling import Spans

# States of the automaton: what the token that ends in this character may still take.
CLOSED, LETTERS, NUMBERS, SYMBOLS, SPACES, ONE_SPACE, TAKE_ONE, TAKE_TWO = range(8)
STATES = 8
# Character classes.  An apostrophe before a contraction ending says how long that ending is; white space is
# split by what follows, because the last white space before other text starts a token of its own.
LETTER, NUMBER, SYMBOL, QUOTE_ONE, QUOTE_TWO, SPACE_INNER, SPACE_LAST, BLANK_LAST, END = range(9)


def step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character, and whether the character starts a token."""
    if kind == END:
        return CLOSED, True
    if state == TAKE_TWO:
        return TAKE_ONE, False
    if state == TAKE_ONE:
        return CLOSED, False
    if kind == SPACE_INNER:
        return SPACES, state != SPACES
    if kind in (SPACE_LAST, BLANK_LAST):
        return (ONE_SPACE if kind == BLANK_LAST else CLOSED), True
    if kind in (QUOTE_ONE, QUOTE_TWO) and state not in (SYMBOLS, ONE_SPACE):
        return (TAKE_ONE if kind == QUOTE_ONE else TAKE_TWO), True
    run = {LETTER: LETTERS, NUMBER: NUMBERS}.get(kind, SYMBOLS)
    return run, state not in (run, ONE_SPACE)


@lru_cache(maxsize=1)
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Transition functions closed under composition: the composition table, each function's state after a
    CLOSED start, the function of each class, and where a token starts by (state before, class)."""
    single = [tuple(step(s, k)[0] for s in range(STATES)) for k in range(9)]
    known = {f: i for i, f in enumerate(dict.fromkeys(single))}
    todo = list(known)
    while todo:
        f = todo.pop()
        for g in single:
            both = tuple(g[s] for s in f)
            if both not in known:
                known[both] = len(known)
                todo.append(both)
    functions = list(known)
    table = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    after = np.array([f[CLOSED] for f in functions], np.uint8)
    starts = np.array([[step(s, k)[1] for k in range(9)] for s in range(STATES)])
    return table, after, np.array([known[f] for f in single], np.uint16), starts


def scan(functions: np.ndarray, table: np.ndarray, width: int = 64) -> np.ndarray:
    """Composition of all functions up to and including each position."""
    if len(functions) <= 1:
        return functions
    pad = -len(functions) % width
    blocks = np.concatenate([functions, np.repeat(functions[-1:], pad)]).reshape(-1, width).T.copy()
    for row in range(1, width):
        blocks[row] = table[blocks[row - 1], blocks[row]]
    if blocks.shape[1] > 1:
        before = scan(blocks[-1], table, width)[:-1]
        blocks[:, 1:] = table[before, blocks[:, 1:]]
    return blocks.T.ravel()[: len(functions)]


@lru_cache(maxsize=1)
def code_point_kinds() -> np.ndarray:
    """LETTER, NUMBER, SYMBOL or SPACE_INNER for every code point, by the character tables of the tokenizer
    library, so that both follow the same version of Unicode."""
    import tiktoken

    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    kinds = np.full(0x110000, SYMBOL, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE_INNER, r"\s")):
        single = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        found = bytes(single.encode_ordinary(every)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return kinds


def pre_token_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """First positions of all pre-tokens.  `points` holds code points of texts that are each followed by one
    separator, at positions `ends`; every separator is a pre-token of its own."""
    kinds = code_point_kinds()[points]
    kinds[ends] = END
    ahead = np.append(kinds[1:], END)
    last = (kinds == SPACE_INNER) & (ahead != SPACE_INNER) & (ahead != END)
    kinds[last] = np.where(points[last] == 0x20, BLANK_LAST, SPACE_LAST)
    quotes = np.flatnonzero((points == ord("'")) & (kinds == SYMBOL))
    if len(quotes):
        first, second = (points[np.minimum(quotes + k, len(points) - 1)] for k in (1, 2))
        kinds[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = QUOTE_ONE
        pairs = [(first == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")]
        kinds[quotes[np.logical_or.reduce(pairs)]] = QUOTE_TWO
    table, after, of_kind, starts = automaton()
    states = after[scan(of_kind[kinds], table)]
    before = np.concatenate([np.zeros(1, np.uint8), states[:-1]])
    return np.flatnonzero(starts[before, kinds])


def kinds_of_slices(points: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One slice of each different content, and for every slice which of them it equals.

    Hashes group the slices, and every slice is compared with its group's first; should two contents share a hash,
    the slices are told apart by their characters alone."""
    _, first, which = np.unique(Spans(points.astype(np.uint64)).digest(starts, stops), return_index=True, return_inverse=True)
    sizes, model = stops - starts, first[which]
    if np.array_equal(sizes, sizes[model]):
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        if np.array_equal(points[at], points[at + np.repeat(starts[model] - starts, sizes)]):
            return first, which
    contents = [points[a:b].tobytes() for a, b in zip(starts.tolist(), stops.tolist())]
    numbers = {content: i for i, content in enumerate(dict.fromkeys(contents))}
    which = np.array([numbers[content] for content in contents])
    return np.unique(which, return_index=True)[1], which


class ByteBpe:
    """Pair merging by a rank table.  Each slice is merged once while there is room for `room` slices, or `characters`."""

    def __init__(self, ranks: dict[bytes, int], room: int = 500_000, characters: int = 1 << 24):
        import tiktoken

        self.merge = tiktoken.Encoding("slices", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.int32)
        self.room, self.characters = room, characters
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.ids = np.empty(1 << 16, np.int32)
        self.ends = np.zeros(self.room + 1, np.int64)

    def entries(self, slices: list[str]) -> np.ndarray:
        """Cache entries of distinct slices."""
        if len(self.known) + len(slices) > self.room or self.held > self.characters:
            self.room = max(self.room, len(slices))
            self.forget()
        found = np.array([self.known.get(s, -1) for s in slices], np.int64)
        new = np.flatnonzero(found < 0)
        if len(new):
            unknown = [slices[i] for i in new.tolist()]
            merged = list(map(self.merge, unknown))
            first = len(self.known)
            found[new] = np.arange(first, first + len(new))
            self.known.update(zip(unknown, range(first, first + len(new))))
            self.held += sum(map(len, unknown))
            ends = self.ends[first] + np.cumsum([len(m) for m in merged])
            self.ends[first + 1 : first + len(new) + 1] = ends
            if ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty(ends[-1] + len(self.ids), np.int32)])
            self.ids[self.ends[first] : ends[-1]] = np.fromiter(chain.from_iterable(merged), np.int32)
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the position where each text's ids end."""
        joined = "\0".join(texts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = pre_token_starts(points, ends)
        stops = np.append(starts[1:], len(points))
        own = np.ones(len(starts), bool)
        own[np.searchsorted(starts, ends)] = False  # separators
        pieces = np.cumsum(own)[np.searchsorted(starts, ends)]
        starts, stops = starts[own], stops[own]
        first, which = kinds_of_slices(points, starts, stops)
        entries = self.entries([joined[a:b] for a, b in zip(starts[first].tolist(), stops[first].tolist())])[which]
        sizes = self.ends[entries + 1] - self.ends[entries]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(self.ends[entries] - total[:-1], sizes) + np.arange(total[-1])], total[pieces]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bytes of a sequence of ids; `ends` holds the byte offset where each one ends."""
        lengths = self.lengths[ids]
        source = np.repeat(self.places[ids] - (ends - lengths), lengths)
        return self.table[source + np.arange(len(source))]

    @cached_property
    def table(self) -> np.ndarray:
        return np.frombuffer(b"".join(self.tokens), np.uint8)

    @cached_property
    def places(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    with open(path, "rb") as lines:
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def blocks(batch: pa.RecordBatch, column: str, size: int = 1 << 18) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Successive parts of a batch with about `size` characters of text each; a longer text is a part alone.
    Only one part's texts are Python strings at a time."""
    for part in slices(batch, pc.utf8_length(batch[column]), size):
        yield part, [t or "" for t in part[column].to_pylist()]


def slices(batch: pa.RecordBatch, sizes: pa.Array, size: int) -> Iterator[pa.RecordBatch]:
    """Successive parts of a batch whose rows' `sizes` add up to `size` at most; a larger row is a part alone."""
    first = held = 0
    for i, own in enumerate(sizes.fill_null(0).to_pylist()):
        if i > first and held + own > size:
            yield batch.slice(first, i - first)
            first, held = i, 0
        held += own
    if first < batch.num_rows:
        yield batch.slice(first)


def encode(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add `token_ids` and `token_ends`, the byte offset in the text where each token ends.

    `ranks_path` names a rank file (base64 token and rank per line) that all executors can open.  A column that
    already has one of the two names is replaced.
    """
    kept = df.drop("token_ids", "token_ends")
    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([*kept.schema, T.StructField("token_ids", numbers), T.StructField("token_ends", numbers)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_path)
        for batch in batches:
            for part, texts in blocks(batch, text):
                ids, ends = bpe.encode(texts)
                offsets = np.concatenate([[0], ends])
                reached = np.concatenate([[0], np.cumsum(bpe.lengths[ids])])
                within = reached[1:] - np.repeat(reached[offsets[:-1]], np.diff(offsets))
                both = (pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v, pa.int32())) for v in (ids, within))
                yield pa.RecordBatch.from_arrays([*part.columns, *both], schema.names)

    return kept.mapInArrow(run, schema)


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Add `decoded`, the bytes that `token_ids` stand for; `token_ends` says where each token's bytes go.
    Null ids decode to empty bytes."""
    kept = df.drop("decoded")
    schema = T.StructType([*kept.schema, T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_path)
        for batch in batches:
            for part in slices(batch, pc.list_value_length(batch["token_ids"]), 1 << 18):
                rows = zip(part["token_ids"], part["token_ends"])
                decoded = [bpe.decode(i.values.to_numpy(), e.values.to_numpy()).tobytes() if i.is_valid and len(i.values) else b"" for i, e in rows]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], schema.names)

    return kept.mapInArrow(run, schema)


def document_digests(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document: token count, and digests of the ids and of the decoded text."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode(documents, ranks_path).select("doc_id", "token_ids", "token_ends")
    return decode(encoded, ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
