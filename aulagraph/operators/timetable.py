"""Double bookings in the stored timetables.

A class group's timetable is a small HTML table of weekdays and hours.  Its slots
book the group's room and its professors.  `double_bookings` tells, for every room
and professor and every weekday of a term, how long they are busy and how long with
several groups at once.

The sweep over a day works on changes: each group adds one where it begins and takes
one away where it ends, and changes of the same minute are summed before anything is
sorted.  A holder's day is then at most 1,440 rows, however many groups it has, so
the placeholder professor of a quarter of all groups is no heavier than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulagraph.functions import html
from aulagraph.operators.extract import map_pages
from aulagraph.schemas import I, L, S, struct

GROUP_KEY = ["subject_code", "year", "semester", "group"]
SLOTS = struct(id=L, group_id=L, room=S, year=I, semester=S, weekday=S, hours=S)
HOURS = r"^([01]\d|2[0-3]):([0-5]\d) - ([01]\d|2[0-3]):([0-5]\d)$"
HOLDER_DAY = ["kind", "holder", "year", "semester", "weekday"]


def with_group_id(class_group: DataFrame) -> DataFrame:
    """Add `group_id`, the smallest id among the rows with the same subject, year, semester and group."""
    return class_group.withColumn("group_id", F.min("id").over(Window.partitionBy(*GROUP_KEY)))


def _slot_records(row):
    base = {c: row[c] for c in ("id", "group_id", "room", "year", "semester")}
    return [{**base, "weekday": day, "hours": hours} for day, hours in html.read_timetable(row["schedule"])]


def read_slots(class_group: DataFrame) -> DataFrame:
    """One row per timetable slot, with `start` and `end` in minutes after midnight.

    Both are NULL where the hours can't be read: another text than 'HH:MM - HH:MM', or an end that isn't after the start.
    """
    pages = with_group_id(class_group).where("schedule is not null").select(
        "id", "group_id", "room", "year", "semester", "schedule"
    )
    hour, minute, to_hour, to_minute = (F.regexp_extract("hours", HOURS, k).try_cast("int") for k in range(1, 5))
    start, end = 60 * hour + minute, 60 * to_hour + to_minute
    return map_pages(pages, _slot_records, SLOTS).select(
        "*", F.when(end > start, start).alias("start"), F.when(end > start, end).alias("end")
    )


def unreadable_slots(slots: DataFrame) -> DataFrame:
    """Slots whose hours can't be read, with the id of their class-group row."""
    return slots.where("start is null").select("id", "weekday", "hours")


def bookings(slots: DataFrame, class_group: DataFrame, class_group_professor: DataFrame) -> DataFrame:
    """Readable slots by what they book: the room of their row, and every professor of their group."""
    slots = slots.where("start is not null")
    times = ["year", "semester", "weekday", "group_id", "start", "end"]
    rooms = slots.where("room != ''").select(F.lit("room").alias("kind"), F.col("room").alias("holder"), *times)
    teachers = (
        with_group_id(class_group.select("id", *GROUP_KEY))
        .join(class_group_professor, F.col("id") == F.col("class_group_id"))
        .select("group_id", F.col("professor_code").cast("string").alias("holder"))
        .distinct()
    )
    taught = slots.select(*times).join(teachers, "group_id").select(F.lit("professor").alias("kind"), "holder", *times)
    return rooms.unionByName(taught)


def double_bookings(booked: DataFrame) -> DataFrame:
    """Per holder and weekday: groups, busy minutes, minutes with two or more groups, and the most groups at once."""
    # what each slot adds to the earlier slots of its own group, so that a group never clashes with itself
    own = Window.partitionBy(*HOLDER_DAY, "group_id").orderBy("start", "end")
    reached = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    pieces = booked.withColumn("reached", reached).select(
        *HOLDER_DAY, F.greatest("start", "reached").alias("start"), "end",
        F.col("reached").isNull().cast("long").alias("groups"),
    ).where("end > start")
    changes = F.inline(F.array(
        F.struct(F.col("start").alias("minute"), F.lit(1).alias("change"), "groups"),
        F.struct(F.col("end").alias("minute"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("groups")),
    ))
    by_minute = pieces.select(*HOLDER_DAY, changes).groupBy(*HOLDER_DAY, "minute").agg(
        F.sum("change").alias("change"), F.sum("groups").alias("groups")
    )
    day = Window.partitionBy(*HOLDER_DAY).orderBy("minute")
    spells = by_minute.select(
        *HOLDER_DAY, "groups", F.sum("change").over(day).alias("active"),
        (F.lead("minute").over(day) - F.col("minute")).cast("long").alias("minutes"),
    )
    return spells.groupBy(*HOLDER_DAY).agg(
        F.sum("groups").alias("groups"),
        F.sum(F.when(F.col("active") >= 1, F.col("minutes")).otherwise(0)).alias("busy_minutes"),
        F.sum(F.when(F.col("active") >= 2, F.col("minutes")).otherwise(0)).alias("clash_minutes"),
        F.max("active").alias("peak"),
    )


# Minute by minute, for timetables written as plain rows of the two cells.
TIMETABLE_CLASHES_SQL = """
WITH g AS (SELECT *, min(id) OVER (PARTITION BY subject_code, year, semester, "group") AS group_id FROM class_group),
cells AS (
  SELECT group_id, room, year, semester,
         unnest(regexp_extract_all(schedule, '<td class="dia">([^<]*)</td><td class="hora">([^<]*)</td>', 1)) AS weekday,
         unnest(regexp_extract_all(schedule, '<td class="dia">([^<]*)</td><td class="hora">([^<]*)</td>', 2)) AS hours
  FROM g),
slot AS (
  SELECT *, CAST(hours[1:2] AS INT) * 60 + CAST(hours[4:5] AS INT) AS first,
         CAST(hours[9:10] AS INT) * 60 + CAST(hours[12:13] AS INT) AS last
  FROM cells WHERE regexp_full_match(hours, '[0-9]{2}:[0-9]{2} - [0-9]{2}:[0-9]{2}')),
minutes AS (SELECT group_id, room, year, semester, weekday, unnest(range(first, last)) AS minute FROM slot),
taught AS (SELECT DISTINCT g.group_id, p.professor_code FROM g JOIN class_group_professor p ON p.class_group_id = g.id),
booked AS (
  SELECT 'room' AS kind, room AS holder, year, semester, weekday, minute, group_id FROM minutes WHERE room <> ''
  UNION ALL
  SELECT 'professor', CAST(professor_code AS VARCHAR), year, semester, weekday, minute, group_id FROM minutes JOIN taught USING (group_id)),
busy AS (
  SELECT kind, holder, year, semester, weekday, minute, count(DISTINCT group_id) AS n
  FROM booked GROUP BY ALL),
held AS (SELECT kind, holder, year, semester, weekday, count(DISTINCT group_id) AS groups FROM booked GROUP BY ALL)
SELECT held.*, count(*) AS busy_minutes, count(*) FILTER (n > 1) AS clash_minutes, max(n) AS peak
FROM held JOIN busy USING (kind, holder, year, semester, weekday) GROUP BY ALL
"""
