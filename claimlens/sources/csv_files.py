"""CSV files on any Hadoop-compatible path: locate, read, profile, stage, verify, save.

These work on real files (local, HDFS, object stores) through Spark's own
CSV reader and writer. Staging is lossless: values keep their white space
and quotes, because the writer is told not to trim and both sides escape
quotes by doubling them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.expressions import qcol
from claimlens.sources.extracts import split_fields
from claimlens.sources.landing import NoSourceError
from claimlens.sources.publishing import new_copy, publish, published
from claimlens.sources.quoted_csv import MissingColumnsError
from claimlens.workspace import guard_output, overlaps

# Reader and writer options that keep every value unchanged through a round trip.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Only a value that is not quoted can be null, so an empty text stays one; no text
# is a lone NUL character, which stands for null within the reader.
LOSSLESS_READ = {"nullValue": "\0", "header": "true", "escape": '"', "mode": "PERMISSIVE", "timestampNTZFormat": MICROSECONDS}
LOSSLESS_WRITE = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                  "ignoreTrailingWhiteSpace": "false", "emptyValue": '""',
                  "timestampNTZFormat": MICROSECONDS}


class IncompleteCopyError(RuntimeError):
    """Raised when a copy lacks records of its source; readers keep the copy they had."""


@dataclass
class LocatedSource:
    """The chosen path and, for every candidate tried before it, why it failed."""

    path: str
    rejected: dict[str, str] = field(default_factory=dict)


def locate_csv(spark: SparkSession, candidates: Sequence[str]) -> LocatedSource:
    """The first candidate path that is readable as CSV with a header and holds a data row.

    Raises ``NoSourceError`` listing every candidate's failure when none qualifies.
    """
    rejected: dict[str, str] = {}
    for path in candidates:
        try:
            probe = spark.read.options(header="true", multiLine="true", escape='"').csv(path)
            if not probe.isEmpty():
                return LocatedSource(path, rejected)
            rejected[path] = "no data row"
        except Exception as exc:
            rejected[path] = f"unreadable: {str(exc).splitlines()[0][:200]}"
    raise NoSourceError("no candidate qualifies: " + "; ".join(f"{p}: {r}" for p, r in rejected.items()))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             **options: str) -> DataFrame:
    """Read CSV with a header; types are inferred unless a schema is given.

    The columns of a given schema are found by name, in whatever order the
    files have them, and others are left out; a missing one raises
    ``MissingColumnsError``, and Spark an error if the files' headers differ.
    Permissive parsing pads short rows with nulls and drops extra fields. For
    values that hold line breaks, use ``quoted_csv.read_quoted_csv``.
    """
    reader = spark.read.options(**{"header": "true", "mode": "PERMISSIVE", **options})
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    wanted = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = reader.csv(path).columns
    if missing := [f.name for f in wanted.fields if f.name not in names]:
        raise MissingColumnsError(f"{path}: no column {', '.join(missing)}")
    types = {f.name: f.dataType for f in wanted.fields}
    in_file = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in names])
    return reader.option("enforceSchema", "false").schema(in_file).csv(path).select(*(qcol(f.name) for f in wanted.fields))


def profile_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Per file under ``path``: file_name, size_bytes, line_count, column_count, record_count.

    Sizes come from file metadata, lines from the text reader and records from
    the CSV reader, so quoted commas and (with ``multi_line``) quoted newlines
    are counted as CSV rules say. Columns are the fields of each file's own
    first non-blank line. Empty files give zeros.
    """
    name = F.regexp_replace("_metadata.file_path", "^file:/+", "file:///").alias("file_name")
    size = F.col("_metadata.file_size").alias("size_bytes")
    text = spark.read.text(path)
    listed = spark.createDataFrame([(re.sub("^file:/+", "file:///", file),) for file in text.inputFiles()],
                                   "file_name string")
    at = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"),
                  "value")
    lines = text.select(name, size, F.when(F.trim("value") != "", at).alias("line"))
    per_file = lines.groupBy("file_name", "size_bytes").agg(F.count(F.lit(1)).alias("line_count"), F.min("line").alias("first"))
    reader = spark.read.option("header", "true").option("escape", '"')
    if multi_line:
        reader = reader.option("multiLine", "true")
    counts = reader.csv(path).select(name).groupBy("file_name").agg(F.count(F.lit(1)).alias("record_count"))
    return listed.join(per_file, "file_name", "left").join(counts, "file_name", "left").select(
        "file_name", F.coalesce("size_bytes", F.lit(0)).cast("bigint").alias("size_bytes"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.when(F.col("first").isNull(), 0).otherwise(F.size(split_fields(F.col("first.value")))).cast("int").alias("column_count"),
        F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"))


def stage_csv(spark: SparkSession, source: str, target: str, multi_line: bool = False) -> str:
    """Publish a copy of the CSV data at ``source`` at ``target``, every record and value unchanged.

    Values are read as text (no inference) and written with a header. The copy
    replaces an earlier one for readers once it is complete and has all
    records. Returns the copy's folder. A target overlapping the source is refused.
    """
    if overlaps(spark, source, target):
        raise ValueError(f"staging target {target} overlaps the source {source}")
    reader = spark.read.options(**LOSSLESS_READ).option("multiLine", str(multi_line))
    copy = new_copy(target)
    reader.csv(source).write.options(**LOSSLESS_WRITE).csv(copy)
    sent, copied = (reader.csv(path).count() for path in (source, copy))
    if sent != copied:
        raise IncompleteCopyError(f"{copy} has {copied} of {sent} records")
    publish(spark, target, copy)
    return copy


def staged_folder(spark: SparkSession, target: str) -> str:
    """The folder of the copy that readers of ``target`` should see."""
    found = published(spark, target)
    if found is None:
        raise NoSourceError(f"nothing is staged at {target}")
    return found["copy"]


def verify_staged(spark: SparkSession, target: str, multi_line: bool = False) -> DataFrame:
    """One row about the staged copy: size_bytes, row_count, column_count, column_names."""
    target = staged_folder(spark, target)
    staged = spark.read.options(**LOSSLESS_READ).option("multiLine", str(multi_line)).csv(target)
    names = staged.columns
    files = spark.read.text(target).select(F.col("_metadata.file_path").alias("f"),
                                           F.col("_metadata.file_size").alias("s")).distinct()
    size = files.agg(F.sum("s")).scalar()
    return staged.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.coalesce(size, F.lit(0)).cast("bigint").alias("size_bytes"),
        "row_count",
        F.lit(len(names)).cast("int").alias("column_count"),
        F.array(*[F.lit(n) for n in names]).alias("column_names"))


def write_summary(summary: DataFrame, path: str) -> str:
    """Save a result as CSV with a header, replacing earlier output; errors are raised."""
    guard_output(summary.sparkSession, path)
    summary.coalesce(1).write.mode("overwrite").options(**LOSSLESS_WRITE).csv(path)
    return path


def read_summary(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A saved result with its text unchanged, spaces and line breaks included."""
    reader = spark.read.options(**LOSSLESS_READ).option("multiLine", "true")
    return (reader.schema(schema) if schema is not None else reader).csv(path)


def register_view(df: DataFrame, name: str = "insurance_data") -> DataFrame:
    """Make ``df`` available to SQL under ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df
