"""Typed scans fail on a missing column or a type that does not fit; widening is allowed."""

import pytest

from aulagraph import schemas
from aulagraph.sources.catalog import SchemaMismatch, read_table


def test_schema_checks(spark, scratch):
    good = f"{scratch}/good"
    spark.createDataFrame([("TG1", "A")], "code string, name string").write.parquet(good)
    assert read_table(spark, good, schemas.DEGREE, "degree").count() == 1

    missing = f"{scratch}/missing"
    spark.createDataFrame([("TG1",)], "code string").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="name"):
        read_table(spark, missing, schemas.DEGREE, "degree")

    wrong = f"{scratch}/wrong"
    spark.createDataFrame([(1, "A")], "code int, name string").write.parquet(wrong)
    with pytest.raises(SchemaMismatch, match="code"):
        read_table(spark, wrong, schemas.DEGREE, "degree")

    narrow = f"{scratch}/narrow"
    spark.createDataFrame([(1, 7)], "class_group_id int, professor_code int").write.parquet(narrow)
    row = read_table(spark, narrow, schemas.CLASS_GROUP_PROFESSOR, "class_group_professor").first()
    assert (row.class_group_id, row.professor_code) == (1, 7)


def test_every_file_is_checked(spark, scratch):
    table = f"{scratch}/table"
    spark.createDataFrame([("10", 2019, "a", "b")], "subject_code string, year int, year_alias string, pla_docent string").write.partitionBy("year").parquet(table)
    spark.createDataFrame([("20", 2020, "a", "b")], "subject_code string, year int, pla_docent string, year_alias string").write.mode("append").partitionBy("year").parquet(table)
    assert read_table(spark, table, schemas.SUBJECT_YEAR, "subject_year").count() == 2
    spark.createDataFrame([("30", 2020, "a")], "subject_code string, year int, year_alias string").write.mode("append").partitionBy("year").parquet(table)
    with pytest.raises(SchemaMismatch, match="pla_docent"):
        read_table(spark, table, schemas.SUBJECT_YEAR, "subject_year")
