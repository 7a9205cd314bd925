import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from aulagraph.llm.shards import PerfectHash, lookup, read_shards, write_shards

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_perfect_hash_is_minimal():
    for n in (0, 1, 2, 1000):
        keys = np.random.default_rng(n).choice(10**12, n, replace=False)
        assert sorted(PerfectHash.build(keys).slots(keys).tolist()) == list(range(n))


def test_files_hold_what_the_library_encodes(spark, scratch):
    texts = ["it's  a test", "", None, "añb\n\n c", "<|endoftext|> as text", "long " * 20000, "same", "same"]
    rows = [(7 * i - 10, t, "x", 1) for i, t in enumerate(texts)] + [(500, "twice", "x", 1)] * 2 + [(None, "no key", "x", 1)]
    shards = write_shards(spark.createDataFrame(rows, "doc_id long, text string, id string, start int"), f"{scratch}/ids", TOKENIZER)
    library = Tokenizer.from_file(TOKENIZER)
    want, start = {}, 0
    for key, text, *_ in sorted(r for r in rows if r[0] is not None and r[0] != 500):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want[key] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    found = read_shards(shards, f"{scratch}/ids").collect()
    assert len(found) == len(rows) - 1
    assert {r.id: tuple(r)[1:] for r in found if r.id != 500} == want
    got = {}
    for shard in shards.collect():
        got |= lookup(f"{scratch}/ids", shard.shard, [-10, 500, 12345])
    assert set(got) == {-10, 500} and got[500][-1] == 2
    empty = write_shards(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", TOKENIZER)
    assert read_shards(empty, f"{scratch}/none").count() == 0
