"""Jobs over the crawl log: outcomes, health, frontier, extraction and loading.

Each job takes `(spark, location)`, where `location` holds `raw_pages.parquet`
and the catalogue tables.  Loading jobs never write to `location`: they read its
tables in place and put new rows into a work folder.  The whole load and the
streaming jobs take that folder as `work`, and go on where an earlier run with
the same folder stopped; without one they start afresh in a new folder under the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulagraph.operators import crawl, extract, ingest, load
from aulagraph.session import materialize, new_work_dir
from aulagraph.sources.catalog import read_catalog, read_raw_pages, table_path
from aulagraph.streaming import catalog_load, crawl_log


def _raw(spark: SparkSession, location: str) -> DataFrame:
    return read_raw_pages(spark, location)


# -- the log -------------------------------------------------------------------

def resolve_fetch_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """One outcome per crawl request: ok with its page, missing, or retry."""
    return crawl.resolve_fetch_outcomes(_raw(spark, location))


def crawl_status_summary(spark: SparkSession, location: str) -> DataFrame:
    """Attempts, logged rows and requests per page kind and HTTP status."""
    return crawl.crawl_status_summary(_raw(spark, location))


def page_change_report(spark: SparkSession, location: str) -> DataFrame:
    """Requests whose successful fetches returned different pages."""
    return crawl.page_change_report(_raw(spark, location))


def crawl_retry_queue(spark: SparkSession, location: str) -> DataFrame:
    """Requests to fetch again, written as a request table."""
    path = new_work_dir(spark, "retry-queue")
    crawl.crawl_retry_queue(_raw(spark, location)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def seed_requests(spark: SparkSession, location: str) -> DataFrame:
    """The first crawl frontier: one subject-list request per degree, year and type."""
    return crawl.seed_requests(read_catalog(spark, location).degree)


def _implied(raw: DataFrame, keep_seq: bool = False) -> DataFrame:
    subjects = extract.extract_subjects(extract.read_subject_lists(raw))
    refs, _ = extract.extract_professor_refs(extract.read_schedules(raw))
    return crawl.expand_requests(subjects, refs, keep_seq)


def expand_requests(spark: SparkSession, location: str) -> DataFrame:
    """Requests implied by fetched pages: plans, schedules and profiles."""
    return _implied(_raw(spark, location))


def crawl_frontier(spark: SparkSession, location: str) -> DataFrame:
    """Seeds and implied requests never attempted, written as the next request table."""
    raw = _raw(spark, location)
    candidates = crawl.seed_requests(read_catalog(spark, location).degree).unionByName(_implied(raw)).distinct()
    path = new_work_dir(spark, "frontier")
    crawl.unattempted(candidates, raw).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def crawl_frontier_fixpoint(spark: SparkSession, location: str) -> DataFrame:
    """Every request reachable from the seeds, with its smallest depth and its outcome."""
    raw = _raw(spark, location)
    seeds = crawl.seed_requests(read_catalog(spark, location).degree)
    return crawl.frontier_fixpoint(seeds, raw, _implied(raw, keep_seq=True))


# -- extraction ---------------------------------------------------------------

def html_select_elements(spark: SparkSession, location: str, tag: str = "td", css_class: str = "ioAssigDesc") -> DataFrame:
    """Every td.ioAssigDesc of settled subject-list pages, with text and source."""
    return extract.select_elements(_raw(spark, location), "subject_list", tag, css_class)


def extract_degrees(spark: SparkSession, location: str) -> DataFrame:
    """Degree titles of subject-list pages; pages without a title cell go to a rejects table."""
    lists = materialize(extract.read_subject_lists(_raw(spark, location)))
    degrees, rejects = extract.extract_degrees(lists)
    rejects.write.mode("overwrite").parquet(new_work_dir(spark, "degree-rejects"))
    return degrees


def extract_subjects(spark: SparkSession, location: str) -> DataFrame:
    """Subject rows and degree memberships read from subject-list pages."""
    return extract.extract_subjects(extract.read_subject_lists(_raw(spark, location)))


def build_subject_years(spark: SparkSession, location: str) -> DataFrame:
    """Subject-year records from settled plan fetches, with the plan page."""
    return extract.build_subject_years(_raw(spark, location))


def extract_competence_texts(spark: SparkSession, location: str) -> DataFrame:
    """Competence texts listed on settled plan pages."""
    return extract.extract_competence_texts(_raw(spark, location))


def split_competences(spark: SparkSession, location: str) -> DataFrame:
    """Competence texts split into id and description (MD5 id when unparsable)."""
    return extract.split_competences(extract.extract_competence_texts(_raw(spark, location)))


def extract_class_groups(spark: SparkSession, location: str) -> DataFrame:
    """Class-group blocks of schedule pages: group, timetable, room, language."""
    return extract.extract_class_groups(extract.read_schedules(_raw(spark, location)))


def extract_professor_refs(spark: SparkSession, location: str) -> DataFrame:
    """Professor links of schedule blocks; anchors without a reference go to a rejects table."""
    blocks = materialize(extract.read_schedules(_raw(spark, location)))
    refs, rejects = extract.extract_professor_refs(blocks)
    rejects.write.mode("overwrite").parquet(new_work_dir(spark, "anchor-rejects"))
    return refs


def normalize_professor_names(spark: SparkSession, location: str) -> DataFrame:
    """Raw professor names from profile pages with their normalised form."""
    return extract.normalize_professor_names(extract.read_profiles(_raw(spark, location)))


def extract_professors(spark: SparkSession, location: str) -> DataFrame:
    """Professor records read from profile pages."""
    return extract.extract_professors(extract.read_profiles(_raw(spark, location)))


def merged_professor_refs(spark: SparkSession, location: str) -> DataFrame:
    """Names shared by several site references, which the catalogue would merge."""
    return extract.merged_professor_refs(extract.extract_professors(extract.read_profiles(_raw(spark, location))))


def _assignments(spark: SparkSession, location: str, keep: str) -> DataFrame:
    raw = _raw(spark, location)
    blocks = materialize(extract.read_schedules(raw))
    refs, bad = extract.extract_professor_refs(blocks)
    professors = extract.extract_professors(extract.read_profiles(raw))
    return extract.resolve_assignments(extract.extract_class_groups(blocks), refs, bad, professors, keep)


def resolve_assignments_last(spark: SparkSession, location: str) -> DataFrame:
    """Class groups linked to the last professor listed in their block."""
    return _assignments(spark, location, "last")


def resolve_assignments_all(spark: SparkSession, location: str) -> DataFrame:
    """Class groups linked to every professor listed in their block."""
    return _assignments(spark, location, "all")


# -- loading -----------------------------------------------------------------

def _new_delta(spark: SparkSession, location: str) -> load.Delta:
    return load.Delta(location, new_work_dir(spark, "store"))


def _stored(spark: SparkSession, store: load.Delta, name: str) -> DataFrame:
    return load.read_store_table(spark, store, name)


def insert_new_subjects(spark: SparkSession, location: str) -> DataFrame:
    """Append extracted subjects with new codes; returns the subject table after the load."""
    store = _new_delta(spark, location)
    rows = extract.extract_subjects(extract.read_subject_lists(_raw(spark, location))).select(
        "seq", "pos", F.col("subject_code").alias("code"), "name", F.coalesce("credits", F.lit("6")).alias("credits")
    )
    new = load.insert_if_absent(_stored(spark, store, "subject"), rows, ["code"], ["seq", "pos"], ["code", "name", "credits"])
    load.append(new, store, "subject")
    return _stored(spark, store, "subject")


def insert_new_subject_competences(spark: SparkSession, location: str) -> DataFrame:
    """The competence bridge after appending the extracted pairs it lacks."""
    store = _new_delta(spark, location)
    pairs = extract.split_competences(extract.extract_competence_texts(_raw(spark, location))).select(
        "subject_code", "competence_id"
    )
    load.append(load.insert_distinct(_stored(spark, store, "subject_competence"), pairs), store, "subject_competence")
    return _stored(spark, store, "subject_competence").distinct()


def get_or_create_professor_codes(spark: SparkSession, location: str) -> DataFrame:
    """Codes for every professor name on profile pages; new professors appended."""
    store = _new_delta(spark, location)
    batch = materialize(extract.extract_professors(extract.read_profiles(_raw(spark, location))).select(
        "seq", "name", "department", "email"
    ))
    resolved, new = load.get_or_create_ids(
        _stored(spark, store, "professor"), batch, ["name"], "code", ["seq"], ["department", "email"]
    )
    resolved = materialize(resolved)
    load.append(new, store, "professor")
    return resolved.select("name", "code", "department", "email", "is_new")


def get_or_create_class_group_ids(spark: SparkSession, location: str) -> DataFrame:
    """Stable ids for every extracted class group; new groups appended."""
    store = _new_delta(spark, location)
    groups = materialize(extract.extract_class_groups(extract.read_schedules(_raw(spark, location))))
    resolved, new = load.get_or_create_ids(
        _stored(spark, store, "class_group"), groups, ["subject_code", "year", "semester", "group"], "id",
        ["seq", "block"], ["schedule", "room", "language"],
    )
    resolved = materialize(resolved)
    load.append(new, store, "class_group")
    return resolved.select("subject_code", "year", "semester", "group", "id", "schedule", "room", "language", "is_new")


def class_group_rows_exist(spark: SparkSession, location: str) -> DataFrame:
    """For each extracted class-group block, whether its natural key is stored."""
    probe = extract.extract_class_groups(extract.read_schedules(_raw(spark, location)))
    stored = read_catalog(spark, location).class_group
    return load.rows_exist(probe, stored, ["subject_code", "year", "semester", "group"], "id").select(
        "seq", "block", "exists", "stored_ids"
    )


def ingest_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Records the load sets aside, written to a rejects table."""
    cat = read_catalog(spark, location)
    x = ingest.extract_all(_raw(spark, location))
    degrees = cat.degree.select("code").unionByName(x.degrees.select("code"))
    years = cat.subject_year.select("subject_code", "year").unionByName(x.subject_years.select("subject_code", "year"))
    path = new_work_dir(spark, "rejects")
    ingest.rejects(x, degrees, years).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def catalogue_ingest(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Load the whole log on top of the stored catalogue; per-table rows added and totals.

    Each run writes its rejects and constraint violations to a new folder in `<work>/reports`.
    """
    work = work or new_work_dir(spark, "ingest")
    store = load.Delta(location, f"{work}/store")
    reports = ingest.new_reports_folder(work)
    return ingest.ingest(spark, _raw(spark, location), store, f"{reports}/rejects", f"{reports}/violations")


# -- streaming ----------------------------------------------------------------

def _log_stream(spark: SparkSession, location: str) -> DataFrame:
    """The log as a stream: from its folder of part files, or, as a single file can't be streamed itself, by its name."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(location, "raw_pages"))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return crawl_log.read_log_stream(spark, path.toString())
    return crawl_log.read_log_stream(spark, location.rstrip("/"), glob="raw_pages.parquet")


def fetch_outcome_stream(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Fetch outcomes kept up to date while the log is read as a stream."""
    work = work or new_work_dir(spark, "outcome-stream")
    return crawl_log.run_fetch_outcomes(spark, _log_stream(spark, location), f"{work}/outcomes", f"{work}/checkpoint")


def crawl_status_stream(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Attempts per hour of request start and page kind, read as a stream."""
    work = work or new_work_dir(spark, "status-stream")
    return crawl_log.run_crawl_status(spark, _log_stream(spark, location), f"{work}/status", f"{work}/checkpoint")


def catalogue_ingest_stream(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """Parse the log's pages as they stream in, then load the catalogue as the batch load does."""
    work = work or new_work_dir(spark, "ingest-stream")
    return catalog_load.load_stream(spark, _log_stream(spark, location), load.Delta(location, f"{work}/store"), work)
