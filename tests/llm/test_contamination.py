import random

from aulagraph.llm.contamination import common_length, find_items, places_of


def test_common_length():
    import numpy as np

    rng = random.Random(5)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randint(1, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        longest, places = table[-1][-1], places_of(np.array(a))
        assert common_length(places, len(a), b) == longest
        assert common_length(places, len(a), b, longest) == longest
        assert common_length(places, len(a), b, longest + 1) in (0, longest)


def test_exact_and_reworded_items_are_found(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(3000)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [prose(rng.randint(15, 60)) for _ in range(20)]
    rows, want = [], set()
    for i in range(400):
        text = prose(rng.randint(0, 300))
        if i % 4 == 0:
            k = rng.randrange(20)
            copy = [w if rng.random() > 0.08 else rng.choice(vocabulary) for w in items[k]] if i % 8 else items[k]
            at = rng.randint(0, len(text))
            text[at:at] = copy
            want.add((i, k))
        rows.append((i, " ".join(text), i))
    rows += [(900, None, 1), (901, "", 1), (None, "x", 1), (0, rows[0][1], 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, item long")
    benchmark = spark.createDataFrame([(k, " ".join(item).upper()) for k, item in enumerate(items)] + [(50, None), (51, "")], "item_id int, text string")
    found = {(r.id, r.item) for r in find_items(frame, benchmark, block=7).collect()}
    assert not found - want
    assert {p for p in want if p[0] % 8 == 0} <= found and len(found) >= 0.95 * len(want)
    assert find_items(frame, benchmark.limit(0)).count() == 0
    assert find_items(frame.limit(0), benchmark).count() == 0
