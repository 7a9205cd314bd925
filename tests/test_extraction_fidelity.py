"""Pages of years the catalogue already holds give back the stored values.

The stored catalogue was loaded from earlier fetches of the same pages, so
for re-fetched years the extracted records should agree with it almost
everywhere (pages can be reworded between fetches, hence the tolerance).
"""

from pyspark.sql import functions as F

from aulagraph.operators import extract
from aulagraph.sources.catalog import read_catalog, read_raw_pages

YEARS = (2017, 2018)


def share(part, whole):
    return part / whole if whole else 1.0


def test_class_groups_match_store(spark, sf001):
    cat, raw = read_catalog(spark, sf001), read_raw_pages(spark, sf001)
    key = ["subject_code", "year", "semester", "group"]
    groups = extract.extract_class_groups(extract.read_schedules(raw)).where(F.col("year").isin(*YEARS))
    stored = cat.class_group.select(*key, *[F.col(c).alias(f"{c}_stored") for c in ("schedule", "room", "language")])
    j = groups.join(stored, key)
    n = j.count()
    assert n >= 0.9 * groups.count()
    for c in ("schedule", "room", "language"):
        assert share(j.where(F.col(c).eqNullSafe(F.col(f"{c}_stored"))).count(), n) >= 0.95, c


def test_profiles_and_subjects_match_store(spark, sf001):
    cat, raw = read_catalog(spark, sf001), read_raw_pages(spark, sf001)
    profs = extract.extract_professors(extract.read_profiles(raw)).where(F.col("year").isin(*YEARS))
    j = profs.join(cat.professor.select("name", F.col("department").alias("d"), F.col("email").alias("e")), "name")
    assert share(j.count(), profs.count()) >= 0.95
    assert share(j.where(F.col("department").eqNullSafe(F.col("d")) & F.col("email").eqNullSafe(F.col("e"))).count(),
                 j.count()) >= 0.95
    subjects = extract.extract_subjects(extract.read_subject_lists(raw)).where(F.col("year").isin(*YEARS))
    s = subjects.join(cat.subject.select(F.col("code").alias("subject_code"), F.col("name").alias("n")), "subject_code")
    assert share(s.where(F.col("name") == F.col("n")).count(), subjects.count()) >= 0.95


def test_competence_links_match_store(spark, sf001):
    cat, raw = read_catalog(spark, sf001), read_raw_pages(spark, sf001)
    comps = extract.split_competences(extract.extract_competence_texts(raw)).where(F.col("year").isin(*YEARS))
    pairs = comps.select("subject_code", "competence_id").distinct()
    stored = pairs.join(cat.subject_competence, ["subject_code", "competence_id"], "left_semi")
    assert share(stored.count(), pairs.count()) >= 0.9
    ids = comps.select(F.col("competence_id").alias("id")).distinct()
    assert ids.join(cat.competence, "id", "left_anti").count() <= 0.1 * ids.count()


def test_assignments_match_store(spark, sf001):
    from aulagraph.plans import crawl_jobs

    cat = read_catalog(spark, sf001)
    key = ["subject_code", "year", "semester", "group"]
    stored = (
        cat.class_group_professor.join(cat.class_group.withColumnRenamed("id", "class_group_id"), "class_group_id")
        .join(cat.professor.select(F.col("code").alias("professor_code"), F.col("name").alias("professor_name")),
              "professor_code")
        .select(*key, "professor_name")
    )
    last = crawl_jobs.resolve_assignments_last(spark, sf001).where(F.col("year").isin(*YEARS))
    every = crawl_jobs.resolve_assignments_all(spark, sf001).where(F.col("year").isin(*YEARS))
    n = last.count()
    assert n > 0 and share(last.join(stored, [*key, "professor_name"], "left_semi").count(), n) >= 0.9
    assert last.join(every, [*key, "professor_name"], "left_anti").count() == 0
