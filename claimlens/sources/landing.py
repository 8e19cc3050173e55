"""Landing batches: pick each batch's claims file, load it typed, stage it.

A landing batch lists one to five alternative files. The report loads the
first candidate location that exists and holds a data row; the upload step
stages the batch's local extract. Both decisions are a grouped minimum over
the batch's few files, so no window or driver loop is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.sources.extracts import (
    CSV_FORMAT,
    DEFAULT_CHUNK_LINES,
    headers,
    line_text,
    records_of,
)
from claimlens.workspace import overlaps

# Where the report looks for a batch's claims file, in order of preference:
# (rank, file name, folder prefix).
SOURCE_CANDIDATES = (
    (1, "car_insurance_claims.csv", "hdfs://"),
    (2, "insurance_claims.csv", "file:"),
    (3, "car_insurance_claims.csv", "file:"),
)

# Local extract names the upload step stages, in order of preference.
LOCAL_EXTRACT_NAMES = ("insurance_claims.csv", "car_insurance_claims.csv", "insurance.csv")
LOCAL_PREFIX = "file:"

# Text shapes a field must have to be read as each type.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\z"


STAGED_SCHEMA = "file_id bigint, line_number int, line string, batch_id bigint"


class NoSourceError(LookupError):
    """Raised when a batch has no file that qualifies."""


def candidate_rank(file_name: Column, folder: Column) -> Column:
    """Rank (1-3) of a listed file among the report's source candidates, else null."""
    expr = None
    for rank, name, prefix in SOURCE_CANDIDATES:
        cond = (file_name == F.lit(name)) & folder.startswith(prefix)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr


def line_counts(lines: DataFrame) -> DataFrame:
    """Per file: n_lines, and has_data when a non-blank line follows its first line."""
    data = (F.col("line_number") > 1) & (line_text(F.col("line"), F.col("line_number")) != F.lit(""))
    return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"), F.bool_or(data).alias("has_data"))


def source_candidates(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every listed file with its candidate rank and why it qualifies or not.

    Columns: batch_id, file_id, candidate_rank, qualifies, reason.
    """
    ranked = files.select("batch_id", "file_id", "source_format",
                          candidate_rank(F.col("file_name"), F.col("folder")).alias("candidate_rank"))
    joined = ranked.join(line_counts(lines), "file_id", "left")
    is_csv = F.col("source_format") == F.lit(CSV_FORMAT)
    has_data = F.coalesce(F.col("has_data"), F.lit(False))
    qualifies = F.col("candidate_rank").isNotNull() & is_csv & has_data
    reason = (F.when(F.col("candidate_rank").isNull(), F.lit("not a candidate name or location"))
              .when(~is_csv, F.lit("not a csv file"))
              .when(F.coalesce(F.col("n_lines"), F.lit(0)) == 0, F.lit("empty file"))
              .when(~has_data, F.lit("no data record after the header"))
              .otherwise(F.lit("qualifies")))
    return joined.select("batch_id", "file_id", F.col("candidate_rank").cast("int").alias("candidate_rank"),
                         qualifies.alias("qualifies"), reason.alias("reason"))


def locate_sources(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per batch: the file_id and candidate_rank of the first qualifying candidate (nulls if none)."""
    best = (source_candidates(files, lines).filter("qualifies")
            .groupBy("batch_id").agg(F.min(F.struct("candidate_rank", "file_id")).alias("best")))
    batches = files.select("batch_id").distinct()
    return batches.join(best, "batch_id", "left").select(
        "batch_id", F.col("best.file_id").alias("file_id"),
        F.col("best.candidate_rank").cast("int").alias("candidate_rank"))


def rejected_candidates(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Why each candidate that was not chosen failed: batch_id, file_id, candidate_rank, reason."""
    chosen = locate_sources(files, lines).select("batch_id", F.col("file_id").alias("chosen"),
                                                 F.col("candidate_rank").alias("chosen_rank"))
    cands = source_candidates(files, lines).filter(F.col("candidate_rank").isNotNull())
    joined = cands.join(chosen, "batch_id", "left")
    reason = F.when(F.col("qualifies"), F.lit("a better candidate qualified")).otherwise(F.col("reason"))
    return (joined.filter(F.col("chosen").isNull() | (F.col("file_id") != F.col("chosen")))
            .select("batch_id", "file_id", "candidate_rank", reason.alias("reason")))


def require_source(located: DataFrame, batch_id: int) -> int:
    """The chosen file of one batch; raises ``NoSourceError`` when none qualifies."""
    row = located.filter(F.col("batch_id") == F.lit(batch_id)).select("file_id").first()
    if row is None or row[0] is None:
        raise NoSourceError(f"batch {batch_id}: no candidate file qualifies")
    return row[0]


def read_as(text: Column, data_type: T.DataType) -> Column:
    """Typed value of a text field; null when the text does not read fully as the type."""
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(text.rlike(DECIMAL_PATTERN) | (text == F.lit("NaN")), text.try_cast(data_type))
    if isinstance(data_type, T.DateType):
        return F.when(text.rlike(DATE_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, T.StringType):
        return text
    return text.try_cast(data_type)


def header_positions(heads: DataFrame, schema: T.StructType) -> DataFrame:
    """Per file: the 1-based header position of each schema column (0 when absent).

    Resolved once per file, so records only index into their fields.
    """
    return heads.select("file_id", *[
        F.array_position(F.col("header"), F.lit(f.name)).cast("int").alias(f"__pos_{i}")
        for i, f in enumerate(schema.fields)
    ])


def typed_records(records: DataFrame, heads: DataFrame, schema: T.StructType) -> DataFrame:
    """Map header-named text fields onto ``schema``.

    ``records`` has a ``fields`` array per record and ``heads`` one header per
    file. Each target column takes the field under the header name equal to
    its own; a column missing from the header or the record is null, and
    fields beyond the header are not looked at. The headers are broadcast, so
    that the records of a large file stay spread over tasks.
    """
    positioned = records.join(F.broadcast(header_positions(heads, schema)), "file_id")
    cols = []
    for i, f in enumerate(schema.fields):
        pos = F.col(f"__pos_{i}")
        text = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
        cols.append(read_as(text, f.dataType).alias(f.name))
    keep = [c for c in records.columns if c not in ("fields", "header", "width")]
    return positioned.select(*keep, *cols)


def located_records(files: DataFrame, lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """The rebuilt records, headers included, of each batch's located file, with its ``batch_id``.

    The located files, one row per batch, are broadcast, so that the lines of a
    large file stay spread over tasks.
    """
    located = F.broadcast(locate_sources(files, lines).filter(F.col("file_id").isNotNull()).select("file_id", "batch_id"))
    return records_of(lines.join(located, "file_id", "left_semi"), chunk_lines).join(located, "file_id")


def typed_located(records: DataFrame, schema: T.StructType) -> DataFrame:
    """The data records among ``located_records``, typed: batch_id, file_id, record_number, schema columns."""
    data = records.filter(F.col("record_index") >= 2).select(
        "batch_id", "file_id", (F.col("record_index") - 1).cast("bigint").alias("record_number"), "fields")
    return typed_records(data, headers(records), schema)


def local_extracts(files: DataFrame) -> DataFrame:
    """Per batch with a local CSV extract: batch_id, file_id of the preferred one."""
    pref = None
    for rank, name in enumerate(LOCAL_EXTRACT_NAMES, start=1):
        cond = F.col("file_name") == F.lit(name)
        pref = F.when(cond, F.lit(rank)) if pref is None else pref.when(cond, F.lit(rank))
    local = files.filter(F.col("folder").startswith(LOCAL_PREFIX)
                         & (F.col("source_format") == F.lit(CSV_FORMAT)))
    best = (local.select("batch_id", "file_id", pref.alias("pref")).filter(F.col("pref").isNotNull())
            .groupBy("batch_id").agg(F.min(F.struct("pref", "file_id")).alias("best")))
    return best.select("batch_id", F.col("best.file_id").alias("file_id"))


def require_local_extract(chosen: DataFrame, batch_id: int) -> int:
    """The local extract chosen for one batch; raises ``NoSourceError`` when it has none."""
    row = chosen.filter(F.col("batch_id") == F.lit(batch_id)).select("file_id").first()
    if row is None or row[0] is None:
        raise NoSourceError(f"batch {batch_id}: no local claims extract to stage")
    return row[0]


def stage_lines(files: DataFrame, lines: DataFrame, chosen: DataFrame, target: str,
                source: str | None = None) -> None:
    """Write the chosen files' lines, unchanged, to ``target`` partitioned by batch.

    Earlier copies of the chosen batches are replaced (dynamic partition
    overwrite); other batches' copies stay. Each of them also gets a row
    without a file, so one that has no lines any more replaces its old copy
    too (its ``file_id`` in ``chosen`` may be null). A target that overlaps the source path is refused.
    """
    if source is not None and overlaps(lines.sparkSession, source, target):
        raise ValueError(f"staging target {target} overlaps the source {source}")
    staged = lines.join(chosen.select("file_id", "batch_id"), "file_id").select(
        "batch_id", "file_id", "line_number", "line").unionByName(
        chosen.select("batch_id").distinct(), allowMissingColumns=True)
    (staged
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(target))


def staged_copy(spark, target: str) -> DataFrame:
    """The staged lines read back: batch_id, file_id, line_number, line."""
    return spark.read.schema(STAGED_SCHEMA).parquet(target).filter(F.col("file_id").isNotNull()).select(
        "batch_id", "file_id", "line_number", "line")
