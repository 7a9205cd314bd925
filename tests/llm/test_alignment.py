import hashlib
import os
from collections import Counter, defaultdict

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from aulagraph.llm.alignment import Aligner, align, link_texts, load

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def spans(tokens):
    at, out = 0, []
    for i, token in tokens:
        out.append((at, at + len(token), i))
        at += len(token)
    return out


def in_plain_python(rows):
    library, pieces = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    read, counts = {}, Counter()
    for key, text in rows:
        a = [(i, bytes(byte[c] for c in library.id_to_token(i))) for i in library.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            read[key] = [], [], [], []
            continue
        a, b = spans(a), spans(b)
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = [",".join(str(i) for s, e, i in a if first <= s < last) + "|" + ",".join(str(i) for s, e, i in b if first <= s < last) for first, last in zip([0, *ends], ends)]
        links = [(i, j) for s, e, i in a for p, q, j in b if s < q and p < e]
        counts.update(links)
        read[key] = a, b, groups, links
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return {key: (len(a), len(b), len(groups), len(links), sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links),
                  hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for key, (a, b, groups, links) in read.items()}


def test_plain_python_aligns_the_same(spark):
    texts = ["The quick brown fox doesn't", None, "", " ", "  two  spaces \n\n and\tlines ", "naïve 日本語 \U0001f642 ÀÉ", "<|endoftext|> </s> <s>", "a▁b", "x\x00y\r\n",
             "extraordinarily internationalisation", "The quick brown fox", "The quick brown fox", "1234567 89.5% (see)", "é   nbsp", "<0x41> tail "]
    rows = list(enumerate(texts)) + [(90, "ab" * 200)]
    documents = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, id string, links int").repartition(3)
    want = in_plain_python(rows)
    assert {r.doc_id: tuple(r)[1:] for r in align(documents, BYTES, PIECES).collect()} == want
    assert want[7][0] == 0 < want[6][0]


def test_long_and_odd_rows(spark):
    text = "internationalisation of don't \n" * 25
    rows = spark.createDataFrame([(None, text), (5, text), (5, text), (6, text * 600)], "doc_id long, text string")
    found = sorted((r.n_links, r.n_groups, r.n_a) for r in align(rows, BYTES, PIECES).collect())
    assert len(found) == 4 and found[0] == found[1] == found[2] and found[3][0] > 590 * found[0][0]
    assert align(rows.limit(0), BYTES, PIECES).count() == 0


def test_a_finished_task_remembers_nothing(spark):
    rows = spark.createDataFrame([(i, f"word{i} and others") for i in range(50)], "doc_id long, text string").coalesce(1)

    def remembered(batches):
        aligner = load(BYTES, PIECES)
        for _ in batches:
            pass
        yield pa.RecordBatch.from_pydict({"windows": [len(aligner.known)], "slices": [len(aligner.a.known)]})

    class Here:
        """Runs a step in the same process as the check that follows it."""

        sparkSession, schema = spark, rows.schema

        def select(self, *columns):
            return type("Selected", (), {"schema": rows.select(*columns).schema, "mapInArrow": lambda _, run, schema: rows.select(*columns).mapInArrow(
                lambda batches: remembered(run(batches)), "windows long, slices long")})()

    assert [tuple(r) for r in link_texts(Here(), BYTES, PIECES, "doc_id", "text").collect()] == [(0, 0)]


def test_a_repeated_word_is_encoded_once():
    aligner, encoded = Aligner(BYTES, PIECES), []
    encode = aligner.b.model.encode

    def counted(texts, **options):
        encoded.extend([texts] if isinstance(texts, str) else texts)
        return encode(texts, **options)

    aligner.b.model.encode = counted
    first, second = aligner.texts(["the same few words again " * 100 + "end", "few words"])
    assert first[2] >= 501 and second[2] >= 2
    assert sum(map(len, encoded)) < 100


def test_forgotten_words_are_aligned_again():
    texts = ["some words and others", "no\u2581space", "others and some more", "", "some  words\n and others "] * 3
    want = [(*f[:4], f[4].tolist()) for f in Aligner(BYTES, PIECES).texts(texts)]
    small = Aligner(BYTES, PIECES, room=3)
    assert [(*f[:4], f[4].tolist()) for text in texts for f in small.texts([text])] == want
    assert want[1][0] == 0 < want[4][0]
