"""Tables written once to the shared folder, so later steps read files, not lineage."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from claimlens.workspace import ensure_checkpoint_dir


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path for new files under the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written copy.

    A lost executor then costs a reread of files instead of the work behind
    them. The copy stays until the shared folder is cleared.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it, for tasks that write binary files."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
