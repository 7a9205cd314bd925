import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture()
def folder(spark, scratch):
    """Made-up documents: a clean text, a copy, a repeated passage with non-ASCII letters, a leak, and texts of no language."""
    words = lambda a, n: " ".join(f"word{chr(97 + i % 26)}é{chr(97 + (i * a) % 26)}{chr(97 + (i // 26 * a + i) % 26)}" for i in range(n))
    shared, item = words(3, 70), words(5, 30)
    texts = [words(7, 90), words(7, 90), shared + " " + words(11, 60), words(17, 80) + "é" + shared, words(9, 50) + " " + item, "", None, "123 456"]
    rows = [(i, t, "fr", "src", len(t or ""), "kept") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_every_stage_takes_effect(spark, folder):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {0, 2, 3}
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert found[0].text == before[0] and found[2].text == before[2]
    assert len(found[3].text) == found[3].n_chars < len(before[3]) - 400
    assert all(r.token_ids and r.id == "kept" for r in found.values())


def test_no_documents(spark, folder, tmp_path_factory):
    empty = str(tmp_path_factory.mktemp("empty"))
    spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False)).write.parquet(f"{empty}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
