import base64
import os
import random

import pyarrow as pa
import tiktoken
from pyspark.sql import types as T

from aulagraph.llm.bpe import blocks, decode, encode

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def colliding_word(letters):
    """2,048 letters by the parity of the ones in each position's number; with the letters exchanged, sums of powers modulo 2**64 are equal."""
    return "".join(letters[i.bit_count() % 2] for i in range(2048))


def test_ids_and_decoded_text_equal_the_library(spark):
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    letters = list("''''strevlmdaé9 1  \n\t .!  字\U0001f600\x00\x1f́ ")
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(30))) for _ in range(3000)]
    texts += [colliding_word("ab"), colliding_word("ba"), f"{colliding_word('ab')} {colliding_word('ba')}"]
    texts += ["", None, "x" * 100_000, "we'll  see\n\n", "same", "same"]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, text string, decoded string")
    for row in decode(encode(rows, RANKS), RANKS).collect():
        text = row.text or ""
        assert row.token_ids == library.encode_ordinary(text), text
        assert bytes(row.decoded) == text.encode()
        assert (row.token_ends or [0])[-1] == len(text.encode())
    assert decode(encode(spark.createDataFrame([], "text string"), RANKS), RANKS).count() == 0


def test_large_batches_are_encoded_and_decoded_in_parts():
    class Rows:
        def __init__(self, schema):
            self.schema = schema

        def drop(self, *names):
            return self

        def mapInArrow(self, run, schema):
            return run

    texts = [None, "", *("some words " * 1000 for _ in range(300)), "x" * 600_000, "end"]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    parts = list(blocks(batch, "text"))
    assert [t for _, part in parts for t in part] == [t or "" for t in texts]
    assert all(sum(map(len, part)) <= 1 << 18 or len(part) == 1 for _, part in parts)
    encoded = pa.Table.from_batches(encode(Rows(T.StructType().add("text", "string")), RANKS)(iter([batch]))).combine_chunks().to_batches()
    assert len(encoded) == 1
    numbers = T.ArrayType(T.IntegerType())
    ids = Rows(T.StructType().add("text", "string").add("token_ids", numbers).add("token_ends", numbers))
    found = list(decode(ids, RANKS)(iter(encoded)))
    assert len(found) > 1 and all(part.num_rows < 300 for part in found)
    assert [bytes(d).decode() for part in found for d in part["decoded"].to_pylist()] == [t or "" for t in texts]
