"""Number of unigram tokens of each text, without the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character
of a word.  Dynamic programming over the characters carries the best score and the
number of pieces that reach it, so no path is kept.  Ties go as in the tokenizer: of
equal scores the longest last piece wins, and a character is unknown only where no
piece is that character alone; it then costs `PENALTY` more than the worst piece and
counts as its UTF-8 bytes.

Words begin at spaces, and no piece reaches over one, so words are counted one by one
and remembered while there is room.  A null or empty text has no tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PENALTY = 10.0
SPACE = "▁"  # how pieces write a space


class UnigramCounts(dict):
    """Token count of a word (without its leading space)."""

    def __init__(self, pieces: Iterable[tuple[str, float]], room: int = 400_000):
        import ahocorasick

        self.room = room
        self.pieces = ahocorasick.Automaton()
        scores = dict(pieces)
        for piece, score in scores.items():
            if SPACE not in piece[1:]:
                self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(scores.values()) - PENALTY

    def __missing__(self, word: str) -> int:
        text = SPACE + word
        size = len(text) + 1
        best, tokens, single = [None] * size, [0] * size, [False] * size
        best[0] = 0.0
        at = 1  # ends before this one are settled
        for last, (length, score) in self.pieces.iter(text):
            end = last + 1
            while at < end:
                self.settle(text, at, best, tokens, single)
                at += 1
            total = best[end - length] + score
            if best[end] is None or total > best[end]:
                best[end], tokens[end] = total, tokens[end - length] + 1
            single[end] |= length == 1
        while at < size:
            self.settle(text, at, best, tokens, single)
            at += 1
        if len(self) >= self.room:
            self.clear()
        self[word] = tokens[-1]
        return tokens[-1]

    def settle(self, text: str, end: int, best: list, tokens: list, single: list) -> None:
        """Consider the character before `end` as unknown, after all pieces that end there."""
        if not single[end] and (best[end] is None or best[end - 1] + self.unknown > best[end]):
            best[end] = best[end - 1] + self.unknown
            tokens[end] = tokens[end - 1] + len(text[end - 1].encode())

    def count(self, text: str) -> int:
        words = text.split(" ")
        return sum(map(self.__getitem__, words[text[:1] == " " :])) if text else 0


@lru_cache(maxsize=1)
def load(path: str) -> UnigramCounts:
    """Pieces and scores of a SentencePiece model file, without its control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return UnigramCounts((model.id_to_piece(i), model.get_score(i)) for i in ids
                         if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))


def count_tokens(df: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add `n_tokens`.  `model_path` names a model file that all executors can open."""
    kept = df.drop("n_tokens")
    schema = T.StructType([*kept.schema, T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = load(model_path)
        for batch in batches:
            found = np.fromiter((counts.count(t.as_py() or "") for t in batch[text]), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], schema.names)

    return kept.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's number of tokens, to plan batches and budgets before encoding."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), model_path).select("doc_id", "n_tokens")
