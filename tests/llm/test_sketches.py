import random

from pyspark.sql import functions as F

from aulagraph.llm.sketches import changed_passages, fingerprint, with_keys, with_likeness


def test_peeling_recovers_the_changed_passages(spark):
    rng = random.Random(3)
    prose = lambda n: "\n".join(" ".join(rng.choice(["ab", "cde", "f", "éö"]) + str(rng.randrange(999)) for _ in range(rng.randint(1, 60))) for _ in range(n))
    rows = [(0, None, None), (1, "", " \n "), (2, "one line", "one line"), (3, "one line", None), (4, "a\na\na", "a")]
    for i in range(5, 60):
        text = prose(rng.choice([1, 3, 20, 80]))
        lines = text.split("\n")
        for _ in range(rng.choice([0, 1, 5, 40])):
            lines[rng.randrange(len(lines))] = prose(1)
        rows.append((i, text, "\n".join(lines) if i % 3 else prose(rng.choice([1, 50]))))
    frame = with_keys(spark.createDataFrame(rows, "id int, a string, b string"), x="a", y="b")
    found = with_likeness(frame.withColumns({"changed": changed_passages("x", "y"), "fa": fingerprint("x"), "fb": fingerprint("y")}), "near", "x", "y")
    for row in found.collect():
        a, b = ({key for group in groups for key in group} for groups in (row.x, row.y))
        assert set(row.changed) == a - b | {-key for key in b - a}
        assert len(row.changed) == len(a ^ b)
        assert abs(row.near - (len(a & b) / len(a | b) if a | b else 1)) < 1e-9
        assert (row.fa == row.fb) == (a == b)
    assert frame.limit(0).select(F.size("x")).count() == 0
