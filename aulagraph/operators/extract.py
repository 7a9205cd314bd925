"""Page extraction: crawled HTML → record tables.

Each page kind is parsed once per page inside Spark tasks (`mapInArrow`,
Arrow batches in and out) by the small tree helper in
`aulagraph.functions.html`; everything else — choosing the deciding fetch,
splitting and normalising text, joining records — stays in JVM-side
DataFrame code.  Records keep their page's request keys, its `seq` and their
position in the page, so "first" and "last" are well defined downstream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from aulagraph.functions import html
from aulagraph.schemas import ARRAY_S, BOOL, I, L, S, struct
from aulagraph.functions.text import normalize_name, split_competence
from aulagraph.operators.crawl import attach_bodies, outcome_summary


def map_pages(
    pages: DataFrame, reader: Callable[[dict], list[dict]], out: T.StructType, at_once: int = 128
) -> DataFrame:
    """Run `reader` on every page row (a dict of its columns); it returns output rows as dicts.

    A batch may hold thousands of pages.  Only `at_once` of them, and their records, are Python objects at a time.
    """
    arrow_schema = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, at_once):
                records = [record for row in batch.slice(first, at_once).to_pylist() for record in reader(row)]
                yield pa.RecordBatch.from_pylist(records, schema=arrow_schema)

    return pages.mapInArrow(run, out)


def _pages(raw: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    return raw.where((F.col("kind") == kind) & (F.col("status") == 200)).select(*columns)


def keep_deciding(records: DataFrame, decided: DataFrame, kind: str, record_key: list[str]) -> DataFrame:
    """Records of each request's deciding attempt, once (logged copies give identical records)."""
    deciding = decided.where((F.col("kind") == kind) & (F.col("outcome") == "ok")).select("seq")
    return records.join(deciding, "seq", "left_semi").dropDuplicates(record_key)


def parse_settled_pages(
    raw: DataFrame, kind: str, columns: list[str], reader: Callable[[dict], list[dict]], out: T.StructType,
    record_key: list[str], decided: DataFrame | None = None,
) -> DataFrame:
    """Records of one kind's settled pages: those of each request's deciding attempt.

    The deciding attempts are picked by seq (an integer column) first, so that no page is parsed in vain: the same
    plan or profile is often fetched many times.  Parsing a page takes far longer than moving it, and the join on seq
    also deals the pages evenly over all tasks, however the log's files are cut.  Logged copies of one attempt give
    identical records, which the final de-duplication on `record_key` folds.
    `decided` (the output of `outcome_summary`, all kinds) may be passed when several kinds are parsed from one log,
    so outcomes are resolved once.
    """
    settled = decided if decided is not None else outcome_summary(raw.where(F.col("kind") == kind))
    deciding = settled.where((F.col("kind") == kind) & (F.col("outcome") == "ok")).select("seq")
    # a stated number of tasks: adaptive execution would join small partitions, but a megabyte of pages takes a second
    tasks = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = _pages(raw, kind, columns).repartition(tasks, "seq").join(deciding, "seq", "left_semi")
    return map_pages(pages.select(*columns), reader, out).dropDuplicates(record_key)


SELECTED = struct(seq=L, pos=L, text=S, outer_html=S)


def select_elements(raw: DataFrame, kind: str, tag: str, css_class: str | None = None) -> DataFrame:
    """Every element of `tag` (with `css_class` among its classes) on the settled
    pages of one kind, in document order."""

    def read(row):
        return [
            {"seq": row["seq"], "pos": pos, "text": text, "outer_html": src}
            for pos, text, src in html.select_elements(row["body"] or "", tag, css_class)
        ]

    return parse_settled_pages(raw, kind, ["seq", "body"], read, SELECTED, ["seq", "pos"])


ELEMENTS = struct(pos=L, text=S, string=S, attrs=T.MapType(S, S), outer_html=S)


def select_elements_from(
    df: DataFrame,
    html_col: str,
    id_cols: list[str],
    tag: str,
    css_class: str | None = None,
    attr_prefix: tuple[str, str] | None = None,
    within: tuple[str, str | None] | None = None,
) -> DataFrame:
    """One row per matching element of the HTML in `html_col`, keyed by `id_cols`:
    `pos, text, string, attrs, outer_html` (see `html.select`)."""
    out = T.StructType([*[df.schema[c] for c in id_cols], *ELEMENTS.fields])

    def read(row):
        base = {c: row[c] for c in id_cols}
        return [{**base, **el} for el in html.select(row[html_col] or "", tag, css_class, attr_prefix, within)]

    return map_pages(df.select(*id_cols, html_col), read, out)


LIST_PAGE = struct(
    seq=L, degree_code=S, year=I, type=S, has_title=BOOL, title=S, pos=L, subject_code=S, name=S, credits=S
)


def _list_records(row):
    has_title, title, rows = html.read_subject_list(row["body"] or "")
    base = {k: row[k] for k in ("seq", "degree_code", "year", "type")}
    out = [{**base, "has_title": has_title, "title": title}]
    for pos, code, name, credits in rows:
        out.append({**base, "pos": pos, "subject_code": code, "name": name, "credits": credits})
    return out


def read_subject_lists(raw: DataFrame, decided: DataFrame | None = None) -> DataFrame:
    """Parse ok subject-list pages once: one row per subject row, plus one title row (pos NULL)."""
    return parse_settled_pages(raw, "subject_list", *PAGE_READERS["subject_list"], decided)


def extract_degrees(list_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(degrees, rejects) from parsed subject-list pages.

    A page whose title cell is blank gives no degree; a page without the cell
    is rejected with reason 'no_title'.
    """
    titles = list_rows.where(F.col("pos").isNull())
    degrees = titles.where(F.col("has_title") & (F.col("title") != "")).select(
        "seq", F.col("degree_code").alias("code"), "year", "type", F.col("title").alias("name")
    )
    rejects = titles.where(~F.col("has_title")).select("seq", F.lit("no_title").alias("reason"), F.lit("").alias("item"))
    return degrees, rejects


def extract_subjects(list_rows: DataFrame) -> DataFrame:
    """Subject rows with their degree membership, from parsed subject-list pages."""
    return list_rows.where(F.col("pos").isNotNull()).select(
        "seq", "pos", "degree_code", "year", "type", "subject_code", "name", "credits"
    )


def build_subject_years(raw: DataFrame, decided: DataFrame | None = None) -> DataFrame:
    """Subject-year records from plan fetches settled as ok or missing (missing: NULL plan)."""
    plans = raw.where(F.col("kind") == "plan")
    settled = decided.where(F.col("kind") == "plan") if decided is not None else outcome_summary(plans)
    pages = attach_bodies(plans, settled.where(F.col("outcome") != "retry"))
    return pages.select(
        "subject_code",
        "year",
        F.concat_ws("-", F.col("year").cast("string"), (F.col("year") + 1).cast("string")).alias("year_alias"),
        F.col("body").alias("pla_docent"),
        "seq",
    )


BUILD_SUBJECT_YEARS_SQL = """
WITH a AS (
  SELECT subject_code, year, min(CASE WHEN status = 200 THEN seq END) AS ok_seq,
         min(CASE WHEN status = 404 THEN seq END) AS missing_seq
  FROM raw_pages WHERE kind = 'plan'
  GROUP BY kind, degree_code, year, type, subject_code, semester, professor_ref),
d AS (SELECT *, least(ok_seq, missing_seq) AS seq FROM a WHERE least(ok_seq, missing_seq) IS NOT NULL),
b AS (SELECT seq, any_value(body) AS body FROM raw_pages WHERE status = 200 AND kind = 'plan' GROUP BY seq)
SELECT d.subject_code, d.year, CAST(d.year AS VARCHAR) || '-' || CAST(d.year + 1 AS VARCHAR) AS year_alias,
       CASE WHEN d.seq = d.ok_seq THEN b.body END AS pla_docent, d.seq
FROM d LEFT JOIN b ON b.seq = d.seq
"""


COMPETENCE_TEXTS = struct(seq=L, pos=L, subject_code=S, year=I, raw_text=S)


def _competence_records(row):
    return [
        {"seq": row["seq"], "pos": pos, "subject_code": row["subject_code"], "year": row["year"], "raw_text": t}
        for pos, t in enumerate(html.read_competence_texts(row["body"] or ""))
    ]


def extract_competence_texts(raw: DataFrame, decided: DataFrame | None = None) -> DataFrame:
    """Single-string spans of the competence tables of ok plan pages."""
    return parse_settled_pages(raw, "plan", *PAGE_READERS["plan"], decided)


def split_competences(texts: DataFrame) -> DataFrame:
    """"ID. description" → (competence_id, description); otherwise an MD5 id."""
    cid, desc, matched = split_competence("raw_text")
    return texts.select(
        "seq", "pos", "subject_code", "year",
        cid.alias("competence_id"), desc.alias("description"), matched.alias("matched"),
    )


SCHEDULE_BLOCKS = struct(
    seq=L, block=L, degree_code=S, subject_code=S, year=I, semester=S,
    group=S, schedule=S, room=S, language=S, refs=ARRAY_S,
)


def _schedule_records(row):
    base = {k: row[k] for k in ("seq", "degree_code", "subject_code", "year", "semester")}
    return [{**base, **b} for b in html.read_schedule(row["body"] or "")]


def read_schedules(raw: DataFrame, decided: DataFrame | None = None) -> DataFrame:
    """Parse ok schedule pages once: one row per class-group block, with its anchors' references
    (NULL where an anchor has no professor reference)."""
    return parse_settled_pages(raw, "schedule", *PAGE_READERS["schedule"], decided)


def extract_class_groups(blocks: DataFrame) -> DataFrame:
    """Blocks that have a group cell."""
    return blocks.where(F.col("group").isNotNull()).select(
        "seq", "block", "degree_code", "subject_code", "year", "semester", "group", "schedule", "room", "language"
    )


def extract_professor_refs(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(refs, rejects): one row per professor anchor; anchors without a reference are rejected ('bad_href')."""
    anchors = blocks.select(
        "seq", "block", "degree_code", "subject_code", "year", "semester",
        F.posexplode("refs").alias("anchor", "professor_ref"),
    ).withColumn("anchor", F.col("anchor").cast("bigint"))
    refs = anchors.where(F.col("professor_ref").isNotNull()).select(
        "seq", "block", "anchor", "degree_code", "subject_code", "year", "semester", "professor_ref"
    )
    rejects = anchors.where(F.col("professor_ref").isNull()).select(
        "seq", "block", "anchor", F.lit("bad_href").alias("reason")
    )
    return refs, rejects


PROFILES = struct(seq=L, degree_code=S, year=I, professor_ref=S, raw_name=S, department=S, email=S)


def _profile_records(row):
    got = html.read_profile(row["body"] or "")
    if got is None:
        return []
    name, dept, email = got
    return [{
        "seq": row["seq"], "degree_code": row["degree_code"], "year": row["year"],
        "professor_ref": row["professor_ref"], "raw_name": name, "department": dept, "email": email,
    }]


def read_profiles(raw: DataFrame, decided: DataFrame | None = None) -> DataFrame:
    """Parse ok profile pages that have a name cell: raw name, department, email."""
    return parse_settled_pages(raw, "profile", *PAGE_READERS["profile"], decided)


# Per page kind: the columns a reader needs, the reader, its record schema and the record key.
PAGE_READERS = {
    "subject_list": (["seq", "degree_code", "year", "type", "body"], _list_records, LIST_PAGE, ["seq", "pos"]),
    "plan": (["seq", "subject_code", "year", "body"], _competence_records, COMPETENCE_TEXTS, ["seq", "pos"]),
    "schedule": (
        ["seq", "degree_code", "subject_code", "year", "semester", "body"], _schedule_records, SCHEDULE_BLOCKS,
        ["seq", "block"],
    ),
    "profile": (["seq", "degree_code", "year", "professor_ref", "body"], _profile_records, PROFILES, ["seq"]),
}


def parse_pages(raw: DataFrame, kind: str) -> DataFrame:
    """Records of every status-200 page of one kind, before choosing deciding attempts."""
    columns, reader, out, _ = PAGE_READERS[kind]
    return map_pages(_pages(raw, kind, columns), reader, out)


def extract_professors(profiles: DataFrame) -> DataFrame:
    """Professor records with normalised names."""
    return profiles.select(
        "seq", "degree_code", "year", "professor_ref", normalize_name("raw_name").alias("name"), "department", "email"
    )


def normalize_professor_names(profiles: DataFrame) -> DataFrame:
    """Each distinct raw name (exact) with its normalised form."""
    return profiles.select("raw_name").distinct().select("raw_name", normalize_name("raw_name").alias("name"))


def merged_professor_refs(professors: DataFrame) -> DataFrame:
    """Normalised names held by two or more site references."""
    return (
        professors.select("name", "professor_ref")
        .distinct()
        .groupBy("name")
        .agg(F.sort_array(F.collect_list("professor_ref")).alias("refs"))
        .withColumn("n_refs", F.size("refs").cast("bigint"))
        .where(F.col("n_refs") >= 2)
    )


def resolve_assignments(
    groups: DataFrame, refs: DataFrame, rejects: DataFrame, professors: DataFrame, keep: str = "last"
) -> DataFrame:
    """Class groups linked to professors through the block's anchors and the profile pages.

    keep='last': only the block's last anchor counts, and if its profile has
    no record the block links nobody.  keep='all': every anchor with a
    profile record counts.  A block with a rejected anchor links nobody.
    Output: distinct (subject_code, year, semester, group, professor_name).
    """
    block = ["seq", "block"]
    clean = refs.join(rejects.select(*block).distinct(), block, "left_anti")
    if keep == "last":
        last = clean.groupBy(*block).agg(F.max("anchor").alias("anchor"))
        clean = clean.join(last, [*block, "anchor"], "left_semi")
    elif keep != "all":
        raise ValueError("keep must be 'last' or 'all'")
    names = professors.select(
        F.col("degree_code").alias("p_degree"), F.col("year").alias("p_year"), F.col("professor_ref").alias("p_ref"), "name"
    ).distinct()
    linked = clean.join(
        names,
        clean["degree_code"].eqNullSafe(names["p_degree"])
        & (clean["year"] == names["p_year"])
        & (clean["professor_ref"] == names["p_ref"]),
    ).select(*block, F.col("name").alias("professor_name"))
    return (
        groups.select(*block, "subject_code", "year", "semester", "group")
        .join(linked, block)
        .select("subject_code", "year", "semester", "group", "professor_name")
        .distinct()
    )
