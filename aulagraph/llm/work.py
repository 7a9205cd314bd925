"""Tables that a job writes between its steps, in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulagraph.session import new_work_dir


class Tables:
    """Intermediate tables of one run; `drop` removes one as soon as nothing reads it any more."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_work_dir(spark, label)
        self.made: set[str] = set()

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        self.made.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
