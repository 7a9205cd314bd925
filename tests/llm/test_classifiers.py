import random

from aulagraph.llm.language import identify
from aulagraph.llm.toxicity import grade_texts, train

# Made-up languages: each has its own syllables.
SYLLABLES = {"aa": ["ba", "ko", "li"], "bb": ["tsch", "ung", "er"], "cc": ["éau", "ois", "qu"]}


def prose(rng, language, n):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, name, rng.randint(3, 60)), name if i % 2 else None, f"{name}.example", name) for i, name in enumerate(sorted(SYLLABLES) * 60)]
    odd = [(900, None, "aa", "h", ""), (901, "", "aa", None, ""), (902, "12 %", "aa", "h", ""), (903, "ЖЩФ ЮЖЩ ФЫВА ЦУКЕН ГШЩЗ ХЪ " * 9, None, None, "")]
    frame = spark.createDataFrame(rows + odd, "doc_id int, text string, lang string, host string, language string")
    found = {r.doc_id: r for r in identify(frame, host="host").collect()}
    assert sum(found[i].language == want for i, _, _, _, want in rows) >= 0.98 * len(rows)
    assert not any(found[i].accepted for i in (900, 901, 902, 903))
    assert identify(frame.limit(0), host="host").count() == 0


def test_more_languages_than_are_scored_at_once(spark):
    rng = random.Random(10)
    letters = [chr(c) for c in range(0x430, 0x450)]
    rows = []
    for i in range(205):  # made-up languages, the last ones with the least text
        syllables = ["".join(rng.choices(letters, k=4)) for _ in range(3)]
        texts = [" ".join("".join(rng.choices(syllables, k=2)) for _ in range(60 if i < 200 else 40)) for _ in range(3)]
        rows += [(f"l{i}", text, f"l{i}") for text in texts]
    found = identify(spark.createDataFrame(rows, "own string, text string, lang string")).collect()
    assert len(found) == len(rows) and all(r.language == r.own and r.accepted for r in found)


def test_declared_codes_of_any_length(spark):
    text = prose(random.Random(11), "aa", 40)  # the same for all labels, so that only the declared code decides
    said = {"xa": "XA", "xab": "xab", "xac": "xac_Latn", "xd-YY": "xd"}
    rows = [(label, code, text) for label, code in said.items()]
    found = identify(spark.createDataFrame(rows, "lang string, said string, text string"), declared="said").collect()
    assert {r.lang: (r.language, r.accepted) for r in found} == {label: (label, True) for label in said}


def test_severity_of_held_out_texts(spark):
    rng = random.Random(9)
    marks = {0: [], 1: ["mildword"], 2: ["mildword", "harshword"]}  # made-up insults
    rows = []
    for i in range(600):
        words = prose(rng, "aa", rng.randint(5, 80)).split() + marks[i % 3]
        rng.shuffle(words)
        rows.append((i, " ".join(words), i % 3, "x"))
    frame = spark.createDataFrame(rows + [(900, None, None, "x"), (901, "", None, "x")], "doc_id int, text string, grade int, severity string")
    model = train(frame, frame.where("doc_id < 300").select("doc_id", "grade"), "doc_id", "text", "grade", 250)
    found = {r.doc_id: r for r in grade_texts(frame, model).collect()}
    assert len(found) == 602 and all(model.cuts[:-1] <= model.cuts[1:])
    assert sum(found[i].grade == i % 3 for i in range(300, 600)) >= 290
    assert found[300].severity < found[301].severity < found[302].severity
    assert grade_texts(frame.limit(0), model).count() == 0
