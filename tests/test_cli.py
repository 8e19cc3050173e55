"""The command line runs a job and writes its result."""

import os

from claimlens.__main__ import main


def test_job_writes_output(spark, data_root, scratch):
    out = os.path.join(scratch, "bands")
    assert main(["job", "age_band_counts", "--data-dir", os.path.join(data_root, "sf0.001"),
                 "--output", out]) == 0
    assert spark.read.parquet(out).count() == 5
