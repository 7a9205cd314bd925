import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from aulagraph.llm.packing import best_fit, pack, sequences, solve, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
random = np.random.default_rng(5)


# lengths, and how many sequences are enough, as a share of those that best fit alone takes
@pytest.mark.parametrize("lengths, share", [
    (random.integers(1, 500, 20000), 1.001), (random.integers(145, 190, 9000), 0.95), (random.integers(1, 60, 5000), 1), (np.full(7, 500), 1), (np.array([], int), 1),
])
def test_plan_covers_every_piece_with_few_sequences(lengths, share):
    counts, covered, used = np.bincount(lengths, minlength=501), np.zeros(501, int), 0
    for held, times in solve(counts):
        assert sum(length * n for length, n in held.items()) <= 500
        used += times
        for length, n in held.items():
            covered[length] += n * times
    assert (covered == counts).all()
    assert np.ceil(lengths.sum() / 500) <= used <= len(best_fit(counts)) * share


def test_pieces_hold_what_the_library_encodes(spark):
    texts = ["It's  a TEST\n of words", None, "", "<|endoftext|> as text", "añb \x1c! b  \t é", "long text " * 40000, "same", "same", "ΑΣ ΣΑΣ"]
    rows = [(7 - i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no key", "x", 1), (50, "twice", "x", 1), (50, "twice", "x", 1)]
    pieces = token_pieces(spark.createDataFrame(rows, "doc_id long, text string, id string, length int"), TOKENIZER, 64)
    placed = pack(pieces, 64, ["id", "piece"])
    documents = defaultdict(dict)
    library = Tokenizer.from_file(TOKENIZER)
    taken = defaultdict(list)
    for r in placed.collect():
        documents[r.id][r.piece] = bytes(r.ids)
        taken[r.sequence_id].append((r.offset, r.length))
        assert r.start == 64 * r.piece and len(r.ids) == 4 * r.length
    for key, text, *_ in rows:
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(documents[key][n] for n in range(len(documents[key]))) == want
    for parts in taken.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    whole = {r.sequence_id: r for r in sequences(placed).collect()}
    assert {k: (len(r.ids), list(r.starts)) for k, r in whole.items()} == {k: (4 * sum(n for _, n in v), sorted(at for at, _ in v)) for k, v in taken.items()}
    assert sum(zlib.crc32(r.ids) > 0 for r in whole.values()) == len(taken)
    assert pack(pieces.limit(0), 64, ["id", "piece"]).count() == 0
