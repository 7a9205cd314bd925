"""What changed over the academic years: curricula from list pages, competences from stored teaching plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulagraph.functions import html
from aulagraph.functions.text import split_competence
from aulagraph.operators.extract import extract_subjects, map_pages
from aulagraph.schemas import I, L, S, struct


def curriculum_history(list_rows: DataFrame) -> DataFrame:
    """Periods in which a degree lists a subject with the same type, name and credits, from parsed subject-list pages.

    A period runs over successive years for which the degree has a page, even one that lists nothing; years without
    any page neither end nor interrupt it.  In each year the row with the largest seq, then pos, counts.
    """
    by_degree = Window.partitionBy("degree_code").orderBy("year")
    years = list_rows.where("degree_code is not null").select("degree_code", "year").distinct().withColumn("nth", F.row_number().over(by_degree))
    state = F.struct("type", "name", "credits")
    listed = (
        extract_subjects(list_rows).where("degree_code is not null")
        .groupBy("degree_code", "subject_code", "year")
        .agg(F.max(F.struct("seq", "pos", state.alias("state"))).alias("last"))
        .join(years, ["degree_code", "year"])
    )
    by_subject = Window.partitionBy("degree_code", "subject_code").orderBy("year")
    goes_on = (F.lag("nth").over(by_subject) == F.col("nth") - 1) & F.lag("last.state").over(by_subject).eqNullSafe(F.col("last.state"))
    return (
        listed.select("degree_code", "subject_code", "year", "last.state", goes_on.alias("goes_on"))
        .withColumn("period", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(by_subject))
        .groupBy("degree_code", "subject_code", "period")
        .agg(F.min("year").alias("from_year"), F.max("year").alias("to_year"), F.first("state").alias("state"))
        .select("degree_code", "subject_code", "from_year", "to_year", "state.*")
    )


PLAN_TEXTS = struct(subject_code=S, year=I, pos=L, raw_text=S)


def _plan_records(row):
    return [{"subject_code": row["subject_code"], "year": row["year"], "pos": pos, "raw_text": text}
            for pos, text in enumerate(html.read_competence_texts(row["pla_docent"]))]


def competence_history(subject_year: DataFrame) -> DataFrame:
    """Per subject and competence, the years whose stored plan lists it and those whose plan doesn't.

    `description` is the newest year's first one, and `wordings` counts the different ones.  Years without a plan are in
    neither list.
    """
    plans = subject_year.where("pla_docent is not null").select("subject_code", "year", "pla_docent")
    competence_id, description, _ = split_competence("raw_text")
    listed = map_pages(plans, _plan_records, PLAN_TEXTS).select(
        "subject_code", "year", "pos", competence_id.alias("competence_id"), description.alias("description")
    )
    newest_first = F.struct(F.col("year"), -F.col("pos"))
    found = listed.groupBy("subject_code", "competence_id").agg(
        F.sort_array(F.collect_set("year")).alias("years"),
        F.max_by("description", newest_first).alias("description"),
        F.count_distinct("description").alias("wordings"),
    )
    planned = plans.groupBy("subject_code").agg(F.sort_array(F.collect_set("year")).alias("planned"))
    return found.join(planned, "subject_code").select(
        "subject_code", "competence_id", "years", F.array_except("planned", "years").alias("missing_years"), "description", "wordings"
    )
