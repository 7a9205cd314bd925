"""Declared schemas of the catalogue tables and of the crawl log.

The catalogue is fixed DDL: columns, types and order never come from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()


def _schema(*cols: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


def struct(**cols: T.DataType) -> T.StructType:
    """A struct of nullable fields, in the order given."""
    return T.StructType([T.StructField(n, t, True) for n, t in cols.items()])


ARRAY_S = T.ArrayType(S)
BOOL = T.BooleanType()


DEGREE = _schema(("code", S, False), ("name", S, True))
SUBJECT = _schema(("code", S, False), ("name", S, False), ("credits", S, True))
SUBJECT_YEAR = _schema(
    ("subject_code", S, False), ("year", I, False), ("year_alias", S, True), ("pla_docent", S, True)
)
DEGREE_SUBJECT = _schema(
    ("degree_code", S, False), ("subject_code", S, False), ("type", S, True), ("mention", S, True)
)
COMPETENCE = _schema(("id", S, False), ("description", S, True))
SUBJECT_COMPETENCE = _schema(("subject_code", S, False), ("competence_id", S, False))
PROFESSOR = _schema(("code", L, False), ("name", S, False), ("department", S, True), ("email", S, True))
CLASS_GROUP = _schema(
    ("id", L, False),
    ("subject_code", S, False),
    ("year", I, False),
    ("semester", S, False),
    ("group", S, False),
    ("schedule", S, True),
    ("room", S, True),
    ("language", S, True),
)
CLASS_GROUP_PROFESSOR = _schema(("class_group_id", L, False), ("professor_code", L, False))

# Parents come before children: the load order of the catalogue.
CATALOG: dict[str, T.StructType] = {
    "degree": DEGREE,
    "subject": SUBJECT,
    "degree_subject": DEGREE_SUBJECT,
    "subject_year": SUBJECT_YEAR,
    "competence": COMPETENCE,
    "subject_competence": SUBJECT_COMPETENCE,
    "professor": PROFESSOR,
    "class_group": CLASS_GROUP,
    "class_group_professor": CLASS_GROUP_PROFESSOR,
}

# The crawl log: one row per fetch attempt, in order of completion (seq).
RAW_PAGES = _schema(
    ("seq", L, False),
    ("fetched_at", T.TimestampType(), False),
    ("kind", S, False),
    ("degree_code", S, True),
    ("year", I, False),
    ("type", S, True),
    ("subject_code", S, True),
    ("semester", S, True),
    ("professor_ref", S, True),
    ("status", I, True),
    ("body", S, True),
)

# A crawl request: the seven key parts; unused parts are NULL.
REQUEST_KEY = ["kind", "degree_code", "year", "type", "subject_code", "semester", "professor_ref"]
REQUEST = _schema(
    ("kind", S, True),
    ("degree_code", S, True),
    ("year", I, True),
    ("type", S, True),
    ("subject_code", S, True),
    ("semester", S, True),
    ("professor_ref", S, True),
)


def relaxed(schema: T.StructType) -> T.StructType:
    """The same columns, all nullable: file readers never enforce NOT NULL."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def simple_string(schema: T.StructType) -> str:
    """`name:type` pairs joined by ',' in declared order, with Spark's simple type names."""
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.fields)
