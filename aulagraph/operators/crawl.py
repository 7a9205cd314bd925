"""The crawl log as data: outcomes, health reports and the request frontier.

A request is the tuple of seven key parts (`schemas.REQUEST_KEY`); NULL parts
compare equal to each other.  Rows with one `seq` are copies of one attempt.
Every per-request summary here is a plain aggregation (partial, map-side), so
a request attempted very many times still reduces to one row per map task
before any shuffle.
"""

from __future__ import annotations

from itertools import count

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulagraph.schemas import REQUEST, REQUEST_KEY
from aulagraph.session import materialize

K = REQUEST_KEY
# The first crawl frontier: academic years and subject types requested per degree.
SEED_YEARS = (2017, 2018, 2019, 2020)
SEED_TYPES = ("FB", "OB", "OT", "TR", "PR")
# Statuses that settle a request; anything else (NULL, 403, 5xx) is retried.
OK, MISSING = 200, 404


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str] = K):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _requests_only(df: DataFrame) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in REQUEST.fields])


def outcome_summary(raw: DataFrame) -> DataFrame:
    """Per request: deciding seq and outcome, distinct attempts and first start time (no body)."""
    agg = raw.select(*K, "seq", "status", "fetched_at").groupBy(*K).agg(
        F.min(F.when(F.col("status") == OK, F.col("seq"))).alias("ok_seq"),
        F.min(F.when(F.col("status") == MISSING, F.col("seq"))).alias("missing_seq"),
        F.countDistinct("seq").alias("attempts"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    seq = F.least("ok_seq", "missing_seq")
    outcome = F.when(seq.isNull(), "retry").when(seq == F.col("ok_seq"), "ok").otherwise("missing")
    return agg.select(*K, outcome.alias("outcome"), seq.alias("seq"), "attempts", "first_fetched_at")


def attach_bodies(raw: DataFrame, decided: DataFrame) -> DataFrame:
    """Add `body` for rows whose outcome is ok, joining the log on the deciding seq."""
    ok_seqs = decided.where(F.col("outcome") == "ok").select("seq")
    bodies = (
        raw.where(F.col("status") == OK)
        .select("seq", "body")
        .join(ok_seqs, "seq", "left_semi")
        .dropDuplicates(["seq"])
    )
    return decided.join(bodies, "seq", "left")


def resolve_fetch_outcomes(raw: DataFrame) -> DataFrame:
    """One outcome per request: `ok` with its page, `missing` (404) or `retry`.

    The deciding attempt is the smallest seq with status 200 or 404; later
    attempts never change it.
    """
    out = attach_bodies(raw, outcome_summary(raw))
    return out.select(*K, "outcome", "seq", "body", "attempts", "first_fetched_at")


RESOLVE_FETCH_OUTCOMES_SQL = """
WITH a AS (
  SELECT kind, degree_code, year, type, subject_code, semester, professor_ref,
         min(CASE WHEN status = 200 THEN seq END) AS ok_seq,
         min(CASE WHEN status = 404 THEN seq END) AS missing_seq,
         count(DISTINCT seq) AS attempts, min(fetched_at) AS first_fetched_at
  FROM raw_pages GROUP BY ALL),
d AS (SELECT *, least(ok_seq, missing_seq) AS dseq FROM a),
b AS (SELECT seq, any_value(body) AS body FROM raw_pages WHERE status = 200 GROUP BY seq)
SELECT kind, degree_code, year, type, subject_code, semester, professor_ref,
       CASE WHEN dseq IS NULL THEN 'retry' WHEN dseq = ok_seq THEN 'ok' ELSE 'missing' END AS outcome,
       dseq AS seq, CASE WHEN dseq = ok_seq THEN b.body END AS body, attempts, first_fetched_at
FROM d LEFT JOIN b ON b.seq = d.dseq
"""


def crawl_retry_queue(raw: DataFrame) -> DataFrame:
    """Requests attempted without a definite answer: attempts, last status, last start time."""
    agg = raw.select(*K, "seq", "status", "fetched_at").groupBy(*K).agg(
        F.coalesce(F.max(F.col("status").isin(OK, MISSING)), F.lit(False)).alias("settled"),
        F.countDistinct("seq").alias("attempts"),
        F.max_by("status", "seq").alias("last_status"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return agg.where(~F.col("settled")).select(*K, "attempts", "last_status", "last_fetched_at")


CRAWL_RETRY_QUEUE_SQL = """
SELECT kind, degree_code, year, type, subject_code, semester, professor_ref,
       count(DISTINCT seq) AS attempts, arg_max_null(status, seq) AS last_status, max(fetched_at) AS last_fetched_at
FROM raw_pages GROUP BY ALL
HAVING coalesce(max(CASE WHEN status IN (200, 404) THEN 1 ELSE 0 END), 0) = 0
"""


def crawl_status_summary(raw: DataFrame) -> DataFrame:
    """Per (kind, status): distinct attempts, logged rows and distinct requests."""
    per_seq = raw.select(*K, "status", "seq").groupBy(*K, "status", "seq").agg(F.count(F.lit(1)).alias("r"))
    per_request = per_seq.groupBy(*K, "status").agg(F.count(F.lit(1)).alias("a"), F.sum("r").alias("r"))
    return per_request.groupBy("kind", "status").agg(
        F.sum("a").alias("attempts"), F.sum("r").alias("rows"), F.count(F.lit(1)).alias("requests")
    )


CRAWL_STATUS_SUMMARY_SQL = """
SELECT kind, status, count(DISTINCT seq) AS attempts, count(*) AS rows,
       count(DISTINCT (kind, degree_code, year, type, subject_code, semester, professor_ref)) AS requests
FROM raw_pages GROUP BY kind, status
"""


def page_change_report(raw: DataFrame) -> DataFrame:
    """Requests with two or more distinct bodies among their status-200 attempts.

    Bodies are compared by SHA-256 digest, so the shuffle carries digests, not pages.
    """
    ok = (
        raw.where(F.col("status") == OK)
        .select(*K, "seq", F.coalesce(F.sha2("body", 256), F.lit("")).alias("digest"))
        .dropDuplicates(["seq"])
    )
    per_body = ok.groupBy(*K, "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")
    )
    return (
        per_body.groupBy(*K)
        .agg(
            F.sum("n").alias("ok_attempts"),
            F.count(F.lit(1)).alias("bodies"),
            F.min("lo").alias("first_seq"),
            F.max("hi").alias("last_seq"),
        )
        .where(F.col("bodies") >= 2)
    )


PAGE_CHANGE_REPORT_SQL = """
WITH ok AS (SELECT DISTINCT seq, kind, degree_code, year, type, subject_code, semester, professor_ref,
                   coalesce(sha256(body), '') AS digest FROM raw_pages WHERE status = 200)
SELECT kind, degree_code, year, type, subject_code, semester, professor_ref,
       count(*) AS ok_attempts, count(DISTINCT digest) AS bodies, min(seq) AS first_seq, max(seq) AS last_seq
FROM ok GROUP BY ALL HAVING count(DISTINCT digest) >= 2
"""


def seed_requests(degree: DataFrame, years: Sequence[int] = SEED_YEARS, types: Sequence[str] = SEED_TYPES) -> DataFrame:
    """One subject-list request per stored degree code, year and type."""
    return _requests_only(
        degree.select(
            F.lit("subject_list").alias("kind"),
            F.col("code").alias("degree_code"),
            F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year"),
        ).select(
            "kind",
            "degree_code",
            "year",
            F.explode(F.array(*[F.lit(t) for t in types])).alias("type"),
            F.lit(None).cast("string").alias("subject_code"),
            F.lit(None).cast("string").alias("semester"),
            F.lit(None).cast("string").alias("professor_ref"),
        )
    )


def expand_requests(subject_rows: DataFrame, professor_refs: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Requests implied by fetched pages: per subject row a plan and two schedules,
    per professor link a profile.  Distinct; with `keep_seq`, per implying page."""
    null = F.lit(None).cast("string")
    page = ["seq"] if keep_seq else []
    plans = subject_rows.select(
        *page, F.lit("plan").alias("kind"), null.alias("degree_code"), "year", null.alias("type"), "subject_code",
        null.alias("semester"), null.alias("professor_ref"),
    )
    schedules = subject_rows.select(
        *page, F.lit("schedule").alias("kind"), "degree_code", "year", null.alias("type"), "subject_code",
        F.explode(F.array(F.lit("1"), F.lit("2"))).alias("semester"), null.alias("professor_ref"),
    )
    profiles = professor_refs.select(
        *page, F.lit("profile").alias("kind"), "degree_code", "year", null.alias("type"), null.alias("subject_code"),
        null.alias("semester"), "professor_ref",
    )
    out = plans.unionByName(schedules).unionByName(profiles)
    return out.select(*page, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in REQUEST.fields]).distinct()


def logged_requests(raw: DataFrame) -> DataFrame:
    return raw.select(*K).distinct()


def unattempted(candidates: DataFrame, raw: DataFrame) -> DataFrame:
    """Candidates with no row at all in the log (NULL key parts equal)."""
    logged = logged_requests(raw).alias("logged")
    c = candidates.alias("cand")
    return c.join(logged, null_safe_on(c, logged), "left_anti").select([F.col(f"cand.{x}") for x in K])


def frontier_fixpoint(seeds: DataFrame, raw: DataFrame, implied: DataFrame) -> DataFrame:
    """Follow requests from the seeds until no new request appears.

    `implied` maps a settled page (`seq`) to the requests it implies; pages
    are parsed once, before the loop, so the rounds join integers and request
    keys only.  Each round expands the requests first reached in the previous
    round whose outcome is ok; a request keeps its smallest depth.  Rounds
    are checkpointed so the lineage stays one round long.
    """
    outcomes = materialize(outcome_summary(raw).select(*K, "outcome", "seq"))
    edges = materialize(implied.select("seq", *K).distinct())
    frontier = materialize(_requests_only(seeds).distinct().withColumn("depth", F.lit(0)))
    reached = frontier
    for depth in count(1):
        f = frontier.alias("f")
        o = outcomes.alias("o")
        pages = f.join(o, null_safe_on(f, o), "inner").where(F.col("o.outcome") == "ok").select(F.col("o.seq"))
        found = pages.join(edges, "seq").select(*K).distinct().alias("n")
        r = reached.alias("r")
        new = found.join(r, null_safe_on(found, r), "left_anti").withColumn("depth", F.lit(depth))
        frontier = materialize(new)
        if frontier.limit(1).count() == 0:
            break
        reached = materialize(reached.unionByName(frontier))
    rr = reached.alias("r")
    o = outcomes.alias("o")
    return rr.join(o, null_safe_on(rr, o), "left").select(
        *[F.col(f"r.{c}") for c in K],
        F.col("r.depth").cast("int").alias("depth"),
        F.coalesce(F.col("o.outcome"), F.lit("unfetched")).alias("outcome"),
    )


SEED_REQUESTS_SQL = """
SELECT 'subject_list' AS kind, d.code AS degree_code, y.year, t.type,
       CAST(NULL AS VARCHAR) AS subject_code, CAST(NULL AS VARCHAR) AS semester, CAST(NULL AS VARCHAR) AS professor_ref
FROM degree d CROSS JOIN (VALUES (2017), (2018), (2019), (2020)) y(year)
CROSS JOIN (VALUES ('FB'), ('OB'), ('OT'), ('TR'), ('PR')) t(type)
"""
