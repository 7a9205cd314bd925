import os
import random

import sentencepiece
from tokenizers import Tokenizer, models, pre_tokenizers

from aulagraph.llm.counts import UnigramCounts, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def library(pieces):
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    return tokenizer



def test_ties_follow_the_tokenizer():
    rng = random.Random(2)
    for _ in range(60):
        made = {"".join(rng.choice("ab▁") if k == 0 else rng.choice("ab") for k in range(rng.randint(1, 4))) for _ in range(12)} | {"▁", "a", "b"}
        pieces = [(p, float(-rng.randint(1, 4))) for p in sorted(made)]
        tokenizer, counts = library(pieces), UnigramCounts(pieces)
        for _ in range(30):
            text = "".join(rng.choice("aabb ") for _ in range(rng.randint(0, 12)))
            assert counts.count(text) == len(tokenizer.encode(text).ids), (text, pieces)


def test_counts_of_a_public_vocabulary(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(259, model.get_piece_size())]
    tokenizer = library(pieces)
    texts = ["The quick brown fox", " two  spaces ", "ein Lied für dich\nund mich", "", "naïve 12.5%", "x" * 5000]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(9, None, 7), (9, None, 7)]
    found = count_tokens(spark.createDataFrame(rows, "id int, text string, n_tokens int"), MODEL).collect()
    assert sorted((r.id, r.n_tokens) for r in found) == sorted((i, len(tokenizer.encode(t or "").ids)) for i, t, _ in rows)
    one = count_tokens(spark.createDataFrame([("\U00013000",)], "text string"), MODEL).first()
    assert one.n_tokens == 1 + len("\U00013000".encode())
    assert count_tokens(spark.createDataFrame([], "text string"), MODEL).count() == 0
