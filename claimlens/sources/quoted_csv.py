"""Reading CSV files whose values hold line breaks with many tasks per file.

A task that starts in the middle of a file cannot tell whether it is inside
quotes. So a first pass counts the quotes of every byte range of every file;
the parity of those before a range says how it starts. The second pass then
joins lines to records range by range, and the few records that cross from one
range to the next are put together from their pieces.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE, BEGINS, GOES_ON = 0, 1, 2
RECORDS = "file string, layout int, block bigint, piece int, text string"
BATCH_LINES = 10_000


class MissingColumnsError(ValueError):
    """Raised for a CSV file whose header lacks columns that were asked for."""


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def _ranges(spark: SparkSession, path: str) -> tuple[
        dict[tuple[str, int], tuple[bool, bool, int]], list[list[str]], set[int]]:
    """How each byte range starts, the different headers of the files, and where ranges with pieces of records start.

    By file and range: whether it starts inside quotes, whether the file's
    lines end in a carriage return, and which header the file has. The driver
    gets a row per range, as many as the tasks it starts.
    """
    text = F.regexp_replace("value", "^\\uFEFF", "")
    found = _lines(spark, path).withColumn("row", F.monotonically_increasing_id()).groupBy("file", "block").agg(
        (F.sum(F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1).alias("odd"),
        F.min(F.when((F.col("block") == 0) & (F.btrim(text, F.lit("\r")) != ""), F.struct("row", text.alias("text")))).alias("head"))
    starts, headers, shared, file, inside = {}, {}, set(), None, False
    for row in sorted(found.collect(), key=lambda r: (r["file"], r["block"])):
        if row["file"] != file:
            file, inside, head = row["file"], False, row["head"]["text"] if row["head"] else ""
            layout = headers.setdefault(head.removesuffix("\r"), len(headers))
        starts[file, row["block"]] = inside, head.endswith("\r"), layout
        if inside or row["odd"]:
            shared.add(row["block"])
        inside ^= row["odd"]
    return starts, [next(csv.reader([head]), []) for head in headers], shared


def _joined_lines(starts: dict[tuple[str, int], tuple[bool, bool, int]]):
    """Puts the lines of each byte range together to records and pieces of records, headers and blank lines left out."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        at, open_lines, inside, returns, layout, piece, header = None, [], False, False, 0, WHOLE, False
        for batch in batches:
            for file, block, line in zip(*(column.to_pylist() for column in batch.columns)):
                if (file, block) != at:
                    if open_lines:
                        found.append((at[0], layout, at[1], piece or BEGINS, "\n".join(open_lines)))
                    at, open_lines, header = (file, block), [], block == 0
                    inside, returns, layout = starts[at]
                    piece = GOES_ON if inside else WHOLE
                if returns:
                    line = line.removesuffix("\r")
                open_lines.append(line)
                inside ^= line.count('"') % 2 == 1
                if not inside:
                    text = "\n".join(open_lines)
                    if piece == WHOLE and (header or not text.strip("\r")):
                        header = header and not text.strip("\r\ufeff")
                    else:
                        found.append((file, layout, block, piece, text))
                    open_lines, piece = [], WHOLE
            if len(found) >= BATCH_LINES:
                yield _batch(found)
                found = []
        if open_lines:
            found.append((at[0], layout, at[1], piece or BEGINS, "\n".join(open_lines)))
        yield _batch(found)

    return join


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)],
                                      ["file", "layout", "block", "piece", "text"])


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """The records of the CSV files at ``path``, whose values may hold line breaks, typed by ``schema``.

    Equal to Spark's reader with ``multiLine``, but files are read in ranges
    like any text. Columns are found by their name in each file's own header,
    in any order; a file that lacks one raises ``MissingColumnsError``, and
    other columns are left out. ``options`` are those of Spark's CSV reader;
    quotes inside quoted values must be doubled, unquoted values hold none, and a
    header is one line.
    """
    starts, headers, shared = _ranges(spark, path)
    for header in headers:
        missing = [f.name for f in schema.fields if f.name not in header]
        if header and missing:
            raise MissingColumnsError(f"{path}: no column {', '.join(missing)}")
    lines, join = _lines(spark, path), _joined_lines(starts)
    in_file = Window.partitionBy("file").orderBy("block", F.desc("piece")).rowsBetween(Window.unboundedPreceding, 0)
    parts = F.array_sort(F.collect_list(F.struct("block", F.col("piece") == BEGINS, "text")))
    crossing = lines.where(F.col("block").isin(shared)).mapInArrow(join, RECORDS).where(F.col("piece") != WHOLE).withColumn(
        "record", F.count_if(F.col("piece") == BEGINS).over(in_file)).groupBy("file", "layout", "record").agg(
        F.array_join(F.transform(parts, lambda part: part["text"]), "\n").alias("text"))
    records = lines.mapInArrow(join, RECORDS).where(F.col("piece") == WHOLE).select("layout", "text")
    if shared:
        records = records.unionByName(crossing.select("layout", "text"))
    # Each record is parsed once, to a column of its layout; the values are then taken from there.
    parsed = []
    for layout, header in enumerate(headers):
        if header:
            types = {header.index(f.name): f.dataType.simpleString() for f in schema.fields}
            fields = F.from_csv("text", ", ".join(f"c{i} {types.get(i, 'string')}" for i in range(len(header))), options)
            parsed.append(F.when(F.col("layout") == layout, fields).alias(f"layout_{layout}"))
    if not any(headers):
        return spark.createDataFrame([], schema)
    return records.select(*parsed).select(*(
        F.coalesce(*(F.col(f"layout_{layout}.c{header.index(f.name)}") for layout, header in enumerate(headers) if header))
        .alias(f.name) for f in schema.fields))
