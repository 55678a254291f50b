"""Intermediate tables: written once, and removed on request."""

from stockflow.plans import storage
from stockflow.session import checkpoint_root, remove_staged, scratch_dir, stage


def test_only_staged_tables_are_removed(spark):
    remove_staged(spark)
    before = set(storage.list_names(spark, checkpoint_root(spark)))
    kept = scratch_dir(spark, "published")
    spark.range(3).write.parquet(kept)
    assert stage(spark.range(5), "numbers").count() == 5
    assert remove_staged(spark) == 1 and remove_staged(spark) == 0
    left = set(storage.list_names(spark, checkpoint_root(spark))) - before
    assert left == {kept.rsplit("/", 1)[1]} and spark.read.parquet(kept).count() == 3
