"""Where jobs write their outputs and lineage-cutting tables.

Outputs go under a shared folder that every executor can reach: the
``spark.claimlens.outputDir`` setting when given, else the cluster's
``spark.checkpoint.dir``. Only a local-mode session with neither setting
gets a fresh folder of its own (as in tests); on a cluster that is an error,
because a machine-local folder would not be seen by the other executors.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.claimlens.outputDir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh one only for an unset local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, CHECKPOINT_DIR_KEY)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a shared folder; no machine-local default is used on a cluster")
    folder = tempfile.mkdtemp(prefix="claimlens-")
    sc.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs."""
    configured = _conf(spark, OUTPUT_DIR_KEY)
    if configured:
        return configured.rstrip("/")
    base = _conf(spark, CHECKPOINT_DIR_KEY) or ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/claimlens-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A folder under the output root, e.g. ``output_path(spark, 'report', 'summary')``."""
    return "/".join([output_root(spark), *parts])


class UnsafeOutputError(ValueError):
    """Raised when writing would replace something that is not an earlier output."""


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path is the other or lies inside it, however either is spelled."""
    a, b = (fs.makeQualified(path).toString().rstrip("/") + "/" for fs, path in
            (file_system(spark, a), file_system(spark, b)))
    return a.startswith(b) or b.startswith(a)


def guard_output(spark: SparkSession, target: str, *inputs: str,
                 partition_column: str | None = None) -> str:
    """Check that writing ``target`` in overwrite mode only replaces an earlier output.

    The target must not overlap any input path, and if it already exists it
    must be empty or hold a completed Spark write: a ``_SUCCESS`` marker, or,
    for an output partitioned by ``partition_column``, only that column's
    partition folders. So an overwrite never deletes unrelated data.
    Returns ``target``.
    """
    for source in inputs:
        if overlaps(spark, target, source):
            raise UnsafeOutputError(f"output {target} overlaps the input {source}")
    fs, path = file_system(spark, target)
    if not fs.exists(path):
        return target
    if not fs.getFileStatus(path).isDirectory():
        raise UnsafeOutputError(f"output {target} is a file; not replacing it")
    names = {status.getPath().getName() for status in fs.listStatus(path)}
    if not names or "_SUCCESS" in names:
        return target
    if partition_column and all(
            n.startswith(f"{partition_column}=") or n.startswith(("_", ".")) for n in names):
        return target
    raise UnsafeOutputError(f"output {target} exists and is not an earlier output; not replacing it")
