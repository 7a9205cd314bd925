import random

import pytest

from aulagraph.llm.repeats import remove_repeats


def brute(rows, length, keep):
    """Kept bytes per id, by listing every window."""
    seen = {}
    texts = {i: (t or "").encode() for i, t in rows if i is not None}
    for i in sorted(texts):
        for k in range(len(texts[i]) - length + 1):
            seen.setdefault(texts[i][k : k + length], []).append((i, k))
    out = {}
    for i, data in texts.items():
        gone = set()
        for k in range(len(data) - length + 1):
            places = seen[data[k : k + length]]
            if len(places) > 1 and (keep == "none" or places[0] != (i, k)):
                gone.update(range(k, k + length))
        out[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    return out


def made_up_texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (30, 45, 60)]
    rows = [(i, prose(rng.randint(0, 60)) + rng.choice(["", *shared]) + prose(rng.randint(0, 30)) + rng.choice(["", "", shared[0][20:]])) for i in range(60)]
    rows += [(100 + k, rows[k][1]) for k in range(5)]  # whole copies
    rows += [(200, None), (201, ""), (202, "a" * 900), (203, "a" * 150), (204, shared[1] + shared[1]), (205, "ab" * 300), (None, shared[0])]
    return rows


@pytest.mark.parametrize("keep", ["none", "first"])
@pytest.mark.parametrize("bucket", [4000, 3])
def test_equals_listing_every_window(spark, keep, bucket):
    rows = made_up_texts()
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=100, keep=keep, bucket=bucket).collect()
    want = brute(rows, 100, keep)
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert bytes(row.kept) == rows[-1][1].encode() and row.removed == []
            continue
        assert bytes(row.kept) == want[row.doc_id], row.doc_id
        text = (row.text or "").encode()
        assert len(text) == len(row.kept) + sum(r.end - r.start for r in row.removed)


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    schema = "id long, text string, kept string, anchor int, start int, spans int"
    assert remove_repeats(spark.createDataFrame([], schema), id="id").count() == 0
    text = "the same words again and again in two rows " * 10
    rows = [(1, text, "x", 1, 2, 3)] * 2 + [(2, "short", None, None, None, None)]
    found = remove_repeats(spark.createDataFrame(rows, schema), id="id", keep="none").collect()
    assert sorted((r.id, len(r.kept), r.anchor) for r in found) == [(1, 0, 1), (1, 0, 1), (2, 5, None)]


def test_characters_stay_whole(spark):
    """The repeated bytes begin and end inside characters, as "é" and "ĩ" end in the same byte, and "ê" and "ë" begin with one.
    Replacement characters that the text had before stay."""
    shared = " ".join(f"passage {i}" for i in range(40))
    rows = [(1, "one \ufffd é" + shared + "ê end"), (2, "two \ufffd ĩ" + shared + "ë\ufffd")]
    found = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), whole_characters=True).collect()}
    assert bytes(found[1].kept).decode() == rows[0][1]
    assert bytes(found[2].kept).decode() == "two \ufffd ĩë\ufffd"
