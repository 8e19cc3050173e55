"""Access to the input tables by name.

Tables are Parquet datasets named ``<name>.parquet`` inside a data folder,
which may be any Hadoop-compatible URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLAIMS = "insurance_claims"
MEMBERS = "member_charges"
EXTRACT_FILES = "extract_files"
EXTRACT_LINES = "claim_extract_lines"
SEND_LOG = "extract_send_log"


def table_path(data_dir: str, name: str) -> str:
    return data_dir.rstrip("/") + "/" + name + ".parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
