"""Typed scans of the catalogue tables and the crawl log (Parquet).

A table is read with its declared schema.  The schema of every file, read from
Parquet footers only, is checked first: a missing column or a type that does
not fit the declared one is an error, never a column of NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulagraph import schemas

# Lossless widenings the Parquet reader performs on its own.
_WIDENS = {(T.IntegerType(), T.LongType()), (T.ShortType(), T.IntegerType()), (T.ByteType(), T.IntegerType())}


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_file_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{name}: column {field.name!r} is missing")
        got = have[field.name]
        if got != field.dataType and (got, field.dataType) not in _WIDENS:
            raise SchemaMismatch(
                f"{name}: column {field.name!r} is {got.simpleString()}, declared {field.dataType.simpleString()}"
            )


def differing_files(spark: SparkSession, path: str) -> list[str]:
    """One file of each kind, if the files of a Parquet table don't all have the same columns.

    The footers, a few KB each, are read in parallel by the Parquet library itself, with the session's file systems.
    """
    root, conf = spark._jvm.org.apache.hadoop.fs.Path(path), spark._jsc.hadoopConfiguration()
    system, files = root.getFileSystem(conf), spark._jvm.java.util.ArrayList()
    depth, found = len(system.makeQualified(root).toString().rstrip("/")), system.listFiles(root, True)
    while found.hasNext():
        file = found.next()
        parts = file.getPath().toString()[depth:].split("/")
        if not any(part.startswith((".", "_")) for part in parts):
            files.add(file)
    if files.size() < 2:
        return []
    footers = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(conf, files, True)
    kinds = {f.getParquetMetadata().getFileMetaData().getSchema().toString(): f.getFile().toString() for f in footers}
    return list(kinds.values()) if len(kinds) > 1 else []


def read_table(spark: SparkSession, path: str, schema: T.StructType, name: str = "") -> DataFrame:
    """Read one Parquet table with its declared schema, failing if any file doesn't match it."""
    check_file_schema(spark.read.parquet(path).schema, schema, name or path)
    for file in differing_files(spark, path):
        check_file_schema(spark.read.option("basePath", path).parquet(file).schema, schema, f"{name or path} ({file})")
    return spark.read.schema(schemas.relaxed(schema)).parquet(path)


def read_raw_pages(spark: SparkSession, location: str) -> DataFrame:
    """The crawl log at `location/raw_pages.parquet`, typed."""
    return read_table(spark, table_path(location, "raw_pages"), schemas.RAW_PAGES, "raw_pages")


@dataclass(frozen=True)
class Catalog:
    """The nine catalogue tables as DataFrames."""

    degree: DataFrame
    subject: DataFrame
    degree_subject: DataFrame
    subject_year: DataFrame
    competence: DataFrame
    subject_competence: DataFrame
    professor: DataFrame
    class_group: DataFrame
    class_group_professor: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.CATALOG}


def read_catalog(spark: SparkSession, location: str) -> Catalog:
    """Typed scan of the nine catalogue tables stored as `<location>/<table>.parquet`."""
    return Catalog(
        **{name: read_table(spark, table_path(location, name), s, name) for name, s in schemas.CATALOG.items()}
    )


def read_catalog_jdbc(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> Catalog:
    """The nine tables from an existing relational database, checked against the declared schemas.

    Each table is read over JDBC in its declared column order; numeric columns
    are cast to the declared widths (a database `serial` arrives as int).
    Partition large tables with the usual JDBC options in `properties`
    (`partitionColumn`, `lowerBound`, `upperBound`, `numPartitions`).
    """
    out = {}
    for name, s in schemas.CATALOG.items():
        df = spark.read.jdbc(url, name, properties=properties or {})
        have = {c.lower(): c for c in df.columns}
        missing = [f.name for f in s.fields if f.name.lower() not in have]
        if missing:
            raise SchemaMismatch(f"{name}: columns {missing} are missing")
        out[name] = df.select([F.col(f"`{have[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in s.fields])
    return Catalog(**out)


def catalog_from(frames: dict[str, DataFrame]) -> Catalog:
    """A Catalog over DataFrames already in hand, cast to the declared column order."""
    out = {}
    for name, s in schemas.CATALOG.items():
        df = frames[name]
        out[name] = df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in s.fields])
    return Catalog(**out)


def catalogue_scan(cat: Catalog) -> DataFrame:
    """One row per table: its row count and declared schema string.

    The nine counts run as one job: each table contributes a one-row aggregate
    and the rows are unioned, so no table is scanned more than once.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            F.col("rows"),
            F.lit(schemas.simple_string(schemas.CATALOG[name])).alias("schema"),
        )
        for name, df in cat.tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CATALOGUE_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, '{schemas.simple_string(s)}' AS schema FROM {name}"
    for name, s in schemas.CATALOG.items()
)
