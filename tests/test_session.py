"""Session helpers: checkpoint folders and settings for large inputs."""

from __future__ import annotations

from ordercraft.session import checkpoint_root, scratch_folder, shuffle_partitions_for


def test_shuffle_partitions_grow_with_the_input():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 2**40) == 819200
    assert shuffle_partitions_for(10 * 2**30) == 80


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_folder(spark, "x"), scratch_folder(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_large_input_settings_apply_to_the_session(spark):
    from ordercraft.session import apply_large_input_settings

    isolated = spark.newSession()
    apply_large_input_settings(isolated, 50 * 2**30)
    assert isolated.conf.get("spark.sql.shuffle.partitions") == "400"
    assert isolated.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert spark.conf.get("spark.sql.shuffle.partitions") != "400"
