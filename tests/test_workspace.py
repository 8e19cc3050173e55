"""Where outputs go: the configured output folder, else under the checkpoint folder."""

from claimlens import workspace


def test_output_dir_setting_wins(spark, scratch):
    previous = spark.conf.get(workspace.OUTPUT_DIR_KEY, None)
    spark.conf.set(workspace.OUTPUT_DIR_KEY, scratch)
    try:
        assert workspace.output_path(spark, "a", "b") == f"{scratch}/a/b"
    finally:
        if previous:
            spark.conf.set(workspace.OUTPUT_DIR_KEY, previous)
        else:
            spark.conf.unset(workspace.OUTPUT_DIR_KEY)


def test_falls_back_to_checkpoint_folder(spark):
    previous = spark.conf.get(workspace.OUTPUT_DIR_KEY, None)
    spark.conf.unset(workspace.OUTPUT_DIR_KEY)
    try:
        root = workspace.output_root(spark)
        assert root.endswith("/claimlens-output")
        assert workspace.ensure_checkpoint_dir(spark)
    finally:
        if previous:
            spark.conf.set(workspace.OUTPUT_DIR_KEY, previous)


def test_guard_refuses_unrelated_folders_and_inputs(spark, scratch):
    import os

    import pytest

    unrelated = os.path.join(scratch, "notes")
    os.makedirs(unrelated)
    with open(os.path.join(unrelated, "keep.txt"), "w") as fh:
        fh.write("not an output")
    with pytest.raises(workspace.UnsafeOutputError):
        workspace.guard_output(spark, unrelated)
    with pytest.raises(workspace.UnsafeOutputError):
        workspace.guard_output(spark, os.path.join(scratch, "in", "out"), os.path.join(scratch, "in"))
    earlier = os.path.join(scratch, "earlier")
    spark.range(3).write.parquet(earlier)
    assert workspace.guard_output(spark, earlier) == earlier
    assert workspace.guard_output(spark, os.path.join(scratch, "new")) == os.path.join(scratch, "new")
