from pyspark.sql import functions as F

from storelens.plans.storage import checkpoint_dir, materialize, replace_table, scratch_folder


def test_stage_tables_live_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    folder = scratch_folder(spark, "unit")
    assert folder.startswith(base.rstrip("/")) and folder != scratch_folder(spark, "unit")
    staged = materialize(spark.range(10).withColumn("pid", F.spark_partition_id()))
    assert staged.count() == 10
    assert any(base.rstrip("/").replace("file:", "") in f for f in staged.inputFiles())


def test_replace_table_replaces_on_rerun(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.range(5), path)
    again = replace_table(spark.range(3), path)
    assert sorted(r.id for r in again.collect()) == [0, 1, 2]
