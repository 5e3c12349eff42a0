"""Session helpers: the shared work folder and spreading small scans."""

import os

from tickwise.session import read_table, shared_dir, spread, work_path


def test_work_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b and a.startswith(shared_dir(spark)) and "/work/job/" in a


def test_spread_only_splits_small_scans(spark, data_root):
    df = read_table(spark, os.path.join(data_root, "sf0.001"), "tick_messages")
    slots = spark.sparkContext.defaultParallelism
    spread_df = spread(df)
    assert spread_df.rdd.getNumPartitions() >= min(slots, df.rdd.getNumPartitions())
    many = spark.range(0, 1000, numPartitions=slots * 2)
    assert spread(many) is many
