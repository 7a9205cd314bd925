import random
import re

import pytest

from aulagraph.llm.jaccard import similar_groups


def brute(rows):
    sets = {}
    for i, text in rows:
        if i is None:
            continue
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if v == old else v for i, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def made_up_texts():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdeéÉAB") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    rows = []
    for family in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 5, 9, 60, 200]))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) * 3, rng.choice([" ", "\n", " \t "]).join(copy)))
    return rows + [(1000, None), (1001, ""), (1002, " \n"), (1003, "ONE two"), (1004, "one TWO"), (None, "one two"), (1005, "w " * 9000),
                   *((1010 + k, "".join(letters[i.bit_count() % 2] for i in range(2048))) for k, letters in enumerate(("ab", "ba")))]  # equal sums of powers


@pytest.mark.parametrize("tile", [2000, 4])
def test_equals_comparing_all_pairs(spark, tile):
    rows = made_up_texts()
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), tile=tile).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == brute(rows)


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    schema = "doc_id long, text string, id int, n int, digest string, band int"
    assert similar_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(5, "a b c d e f", 1, 1, "x", 1)] * 2 + [(4, "A b c d e f", 1, 1, "x", 1)]
    found = similar_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found)) == [(4, 2, 4), (5, 2, 4)]
