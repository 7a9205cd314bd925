import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from aulagraph.llm.resampling import resample
from aulagraph.llm.texts import text_parts

WORD = re.compile("[a-z0-9\x80-\U0010ffff]+")


def in_plain_python(rows, target, longest, percent, least):
    def features(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    read = {key: features(text) for key, text in rows}
    own, wanted = Counter(b for _, f in read.values() for b in f), Counter(b for t in target for b in features(t)[1])
    size, target_size = own.total() + 10000, wanted.total() + 10000
    out = {}
    for key, (words, found) in read.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * size / ((own[b] + 1) * target_size))) for b in found)
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        out[key] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    fit = sorted((k for k in read if read[k][0] >= least), key=lambda k: (-out[k][2], k))
    rank = {k: n + 1 for n, k in enumerate(fit[: percent * len(fit) // 100])}
    return {k: (*v, rank.get(k)) for k, v in out.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_plain_python_draws_the_same(spark, longest):
    rows = [(k, f"Word{k % 7} the CAT-{k % 5} número ÀÉ_x\x85 {k}") for k in range(60)]
    rows += [(60, None), (61, ""), (62, "!?"), (63, "one two " * 90000), (64, "one two"), (65, "日本 語" * 9)]
    target = ["the cat 3 número", None, "word2 the cat", "the cat 3 número"]
    documents = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, id string, rank int")
    found = resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, percent=40, least_words=3)
    want = in_plain_python(rows, target, longest, 40, 3)
    assert sum(v[-1] is not None for v in want.values()) > 20
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == want


def test_odd_rows(spark):
    schema, target = "doc_id long, text string", spark.createDataFrame([], "text string")
    assert resample(spark.createDataFrame([], schema), target).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], schema)
    found = resample(rows, target, percent=100, least_words=1).collect()
    assert sorted((r.doc_id or 0, r.n_features, r.rank or 0) for r in found) == [(0, 2, 0), (1, 2, 1), (1, 2, 2), (2, 0, 0)]


def test_parts_make_up_the_text():
    text = "ab  cd\n ef gh " * 50 + " "
    parts = list(text_parts(text, 20))
    assert "".join(parts) == text and len(parts) > 20 and all(p[0] == " " and p[1] != " " for p in parts[1:])
    assert list(text_parts("x" * 99, 20)) == ["x" * 99] and list(text_parts("")) == [""]
