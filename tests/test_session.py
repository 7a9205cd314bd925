"""Work folders live under the shared checkpoint folder; large-run settings apply with overrides."""

from pyspark.sql import SparkSession

from aulagraph.session import SCALE_SETTINGS, checkpoint_root, new_work_dir, with_scale_settings


def test_work_dirs_are_fresh_and_shared(spark):
    root = checkpoint_root(spark).replace("file:", "")
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root.split("/checkpoints")[0])


def test_scale_settings_with_overrides():
    builder = with_scale_settings(SparkSession.Builder(), **{"spark.sql.shuffle.partitions": "8"})
    options = builder._options
    assert options["spark.sql.shuffle.partitions"] == "8"
    assert all(options[k] == v for k, v in SCALE_SETTINGS.items() if k != "spark.sql.shuffle.partitions")
