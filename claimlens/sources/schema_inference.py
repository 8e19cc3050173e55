"""Infer each landed CSV file's column types from its values.

Like Spark's CSV schema inference, every non-empty value is classified
(int, bigint, decimal, double, boolean, date, timestamp, string) and the
classes of a column are merged: integers widen to bigint, decimal and
double; dates widen to timestamps; anything mixed with text, or numbers
mixed with dates or booleans, is a string; a column with no values is a
string. Classification is one pass over (file, position, value) triples with
map-side aggregation of per-class flags, so only one small row per file and
column is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.expressions import NUMBER_PATTERN
from claimlens.sources.extracts import DEFAULT_CHUNK_LINES, file_headers, file_records, pad_fields
from claimlens.sources.landing import DATE_PATTERN, INTEGER_PATTERN, TIMESTAMP_PATTERN

SPECIAL_DOUBLES = ("NaN", "Infinity", "-Infinity", "+Infinity")


def value_kind(text: Column) -> Column:
    """The narrowest type class a text value reads as; null for a missing value."""
    trimmed = F.trim(text)
    is_int = trimmed.rlike(INTEGER_PATTERN)
    return (
        F.when(text.isNull() | (trimmed == F.lit("")), F.lit(None).cast("string"))
        .when(is_int & trimmed.try_cast("int").isNotNull(), F.lit("int"))
        .when(is_int & trimmed.try_cast("bigint").isNotNull(), F.lit("bigint"))
        .when(is_int, F.lit("decimal"))
        .when(trimmed.rlike(NUMBER_PATTERN) | trimmed.isin(*SPECIAL_DOUBLES), F.lit("double"))
        .when(F.lower(trimmed).isin("true", "false"), F.lit("boolean"))
        .when(trimmed.rlike(DATE_PATTERN) & trimmed.try_cast("date").isNotNull(), F.lit("date"))
        .when(trimmed.rlike(TIMESTAMP_PATTERN) & trimmed.try_cast("timestamp_ntz").isNotNull(),
              F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )


def merged_type(has: dict[str, Column]) -> Column:
    """Merge the classes seen in one column into one Spark SQL type name."""
    numeric = has["int"] | has["bigint"] | has["decimal"] | has["double"]
    temporal = has["date"] | has["timestamp"]
    mixed = ((numeric & (temporal | has["boolean"])) | (temporal & has["boolean"]))
    return (
        F.when(has["string"] | mixed, F.lit("string"))
        .when(has["double"], F.lit("double"))
        .when(has["decimal"], F.lit("decimal"))
        .when(has["bigint"], F.lit("bigint"))
        .when(has["int"], F.lit("int"))
        .when(has["timestamp"], F.lit("timestamp"))
        .when(has["date"], F.lit("date"))
        .when(has["boolean"], F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def infer_file_schemas(files: DataFrame, lines: DataFrame,
                       chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per CSV file and header column: file_id, position (1-based), column_name, data_type."""
    records = file_records(files, lines, chunk_lines)
    heads = file_headers(files, lines)
    data = records.filter(F.col("record_index") >= 2).join(F.broadcast(heads.select("file_id", "width")), "file_id")
    cells = data.select("file_id", F.posexplode(pad_fields(F.col("fields"), F.col("width"))).alias("pos", "value"))
    kinds = ("int", "bigint", "decimal", "double", "boolean", "date", "timestamp", "string")
    kind = value_kind(F.col("value"))
    flags = cells.select("file_id", (F.col("pos") + 1).alias("position"), kind.alias("kind")).groupBy(
        "file_id", "position").agg(*[F.max(F.col("kind") == F.lit(k)).alias(f"has_{k}") for k in kinds])
    has = {k: F.coalesce(F.col(f"has_{k}"), F.lit(False)) for k in kinds}
    columns = heads.select("file_id", F.posexplode("header").alias("pos", "column_name")).select(
        "file_id", (F.col("pos") + 1).alias("position"), "column_name")
    return columns.join(flags, ["file_id", "position"], "left").select(
        "file_id", F.col("position").cast("int").alias("position"), "column_name",
        merged_type(has).alias("data_type"))
