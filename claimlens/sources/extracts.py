"""Landed CSV extracts stored as line tables.

A landed file arrives as rows ``(file_id, line_number, line)``: its content is
the lines in order, each followed by a newline. This module rebuilds the
file's CSV records from those rows, on Spark, without moving a file into one
task:

* A carriage return ending a line belongs to the line break; a byte-order
  mark before the header is ignored.
* A record may span lines when a quoted field holds a newline. Whether a line
  starts inside quotes depends on the parity of all quote characters before
  it in the file, so every line needs a prefix sum. That is computed in two
  levels: a window over chunks of ``chunk_lines`` consecutive lines, then a
  window over the per-chunk summaries of each file (one row per chunk).
  Memory per task is bounded by the chunk size, however large a file is.
* A quote that its file never closes opens nothing: its line and those after
  it are records of their own, so no record grows to the rest of a file.
* Blank lines outside quotes are not records. The first record is the header.

Fields are split by a JVM regular expression: comma separated, a field in
double quotes may hold commas, newlines and doubled quotes; quoted values
lose their quotes, doubled quotes become one, an unquoted empty field is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CSV_FORMAT = "csv"

# Lines per chunk of the two-level prefix scan; one chunk is one window partition,
# held by one task, so it is kept to some 20 MB of claim lines.
DEFAULT_CHUNK_LINES = 1 << 16

# One CSV field, preceded by the start of the record or a comma: either a
# quoted field (doubled quotes inside) or a run of non-comma characters. The
# quoted form is an unrolled loop that never goes back, so the regex engine
# neither recurses nor keeps a way back for each character of a long field. A
# quote that is never closed falls to the second form.
FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def csv_files(files: DataFrame) -> DataFrame:
    """The listed files whose source format is CSV."""
    return files.filter(F.col("source_format") == F.lit(CSV_FORMAT))


def csv_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the CSV files only (a semi join on the file listing)."""
    return lines.join(csv_files(files).select("file_id"), "file_id", "left_semi")


def line_text(line: Column, line_number: Column) -> Column:
    """The line without a final carriage return, and without a byte-order mark on line 1."""
    text = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_number == 1, F.regexp_replace(text, "^\\uFEFF", "")).otherwise(text)


def quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, '"', ""))


def line_states(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per line: where it stands in the file's CSV records.

    Columns: file_id, line_number, text, odd (the line holds an odd number of
    quotes), blank, in_quote (the line starts inside a quoted field),
    record_index (1-based record the line belongs to; the header is 1).
    """
    # Shuffle the raw lines once by (file, chunk). Both the per-line states
    # and the chunk summaries are computed from this one exchange, which
    # Spark reuses, so the line table is read and shuffled once.
    chunk = F.coalesce(F.floor((F.col("line_number") - 1) / F.lit(chunk_lines)).cast("bigint"),
                       F.lit(0).cast("bigint"))
    shuffled = lines.select("file_id", "line_number", "line", chunk.alias("chunk")).repartition(
        "file_id", "chunk")
    base = shuffled.select(
        "file_id", "line_number", "chunk",
        line_text(F.col("line"), F.col("line_number")).alias("text"),
    ).select(
        "*",
        (quote_count(F.col("text")) % 2).cast("int").alias("odd"),
        (F.col("text") == F.lit("")).alias("blank"),
    )
    unclosed = base.groupBy("file_id").agg(
        F.max(F.when(F.col("odd") == 1, F.struct("line_number", "chunk"))).alias("last"), F.sum("odd").alias("odds")
    ).filter(F.col("odds") % 2 == 1).select("file_id", "last.chunk", F.col("last.line_number").alias("unclosed"))
    base = base.join(unclosed, ["file_id", "chunk"], "left").withColumn(
        "odd", F.when(F.col("line_number") == F.col("unclosed"), 0).otherwise(F.col("odd"))).drop("unclosed")
    in_chunk = Window.partitionBy("file_id", "chunk").orderBy("line_number")
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.withColumn("local_in", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
    # Whether each line would start a record, for either quote state at the chunk's start.
    local = local.select(
        "*",
        (~F.col("blank") & (F.col("local_in") == 0)).cast("int").alias("start_if_even"),
        (~F.col("blank") & (F.col("local_in") == 1)).cast("int").alias("start_if_odd"),
    )
    local = local.select(
        "*",
        F.sum("start_if_even").over(upto).alias("starts_even_upto"),
        F.sum("start_if_odd").over(upto).alias("starts_odd_upto"),
    )
    chunks = local.groupBy("file_id", "chunk").agg(
        (F.sum("odd") % 2).alias("parity"),
        F.sum("start_if_even").alias("n_even"),
        F.sum("start_if_odd").alias("n_odd"),
    )
    earlier = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("in_parity", F.coalesce(F.sum("parity").over(earlier), F.lit(0)) % 2)
    chunks = chunks.withColumn(
        "starts", F.when(F.col("in_parity") == 0, F.col("n_even")).otherwise(F.col("n_odd")))
    chunks = chunks.select(
        "file_id", "chunk", "in_parity",
        F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("starts_before"),
    )
    joined = local.join(chunks, ["file_id", "chunk"])
    even_in = F.col("in_parity") == 0
    return joined.select(
        "file_id", "line_number", "text", "odd", "blank",
        ((F.col("in_parity") + F.col("local_in")) % 2 == 1).alias("in_quote"),
        (F.col("starts_before")
         + F.when(even_in, F.col("starts_even_upto")).otherwise(F.col("starts_odd_upto")))
        .cast("bigint").alias("record_index"),
    )


def assemble_records(states: DataFrame) -> DataFrame:
    """CSV records from line states: file_id, record_index, first_line, text.

    A record that starts outside quotes and has balanced quotes is its own
    line and needs no shuffle; only the lines of multi-line records are
    grouped, one small group per record.
    """
    kept = states.filter(~(F.col("blank") & ~F.col("in_quote")))
    whole = ~F.col("in_quote") & (F.col("odd") == 0)
    single = kept.filter(whole).select(
        "file_id", "record_index", F.col("line_number").alias("first_line"), "text")
    parts = F.array_sort(F.collect_list(F.struct("line_number", "text")))
    multi = kept.filter(~whole).groupBy("file_id", "record_index").agg(
        F.min("line_number").alias("first_line"),
        F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text"),
    )
    return single.unionByName(multi)


def split_fields(text: Column) -> Column:
    """The record's fields as an array of text, as CSV rules read them."""
    raw = F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)

    def unquote(token: Column) -> Column:
        quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2)
        inner = F.substring(token, F.lit(2), F.length(token) - 2)
        return (F.when(token == F.lit(""), F.lit(None).cast("string"))
                .when(quoted, F.regexp_replace(inner, '""', '"'))
                .otherwise(token))

    return F.transform(raw, unquote)


def file_records(files: DataFrame, lines: DataFrame,
                 chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Records of every CSV file with their raw fields: file_id, record_index, first_line, text, fields."""
    return records_of(csv_lines(files, lines), chunk_lines)


def records_of(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """``file_records`` for lines that are all of CSV files."""
    return with_fields(assemble_records(line_states(lines, chunk_lines)))


def with_fields(records: DataFrame) -> DataFrame:
    return records.withColumn("fields", split_fields(F.col("text")))


def headers(records: DataFrame) -> DataFrame:
    """One row per file: its header fields and width, from already rebuilt records."""
    return records.filter(F.col("record_index") == 1).select(
        "file_id", F.col("fields").alias("header"), F.size("fields").alias("width"))


def file_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per CSV file with a header: file_id, header, width.

    The header is the file's first record, however many blank lines stand
    before it: its first non-blank line, found with one aggregate per file.
    Only if that line leaves a quote open are the file's next lines read, up
    to the one that closes it.
    """
    texts = csv_lines(files, lines).select(
        "file_id", "line_number", line_text(F.col("line"), F.col("line_number")).alias("text"))
    odd = quote_count(F.col("text")) % 2 == 1
    first = texts.filter(F.col("text") != "").groupBy("file_id").agg(
        F.min(F.struct("line_number", "text")).alias("first")).select("file_id", "first.*")
    opened = texts.join(first.filter(odd).select("file_id", F.col("line_number").alias("begin")), "file_id").filter(
        F.col("line_number") >= F.col("begin"))
    closed = opened.filter(odd & (F.col("line_number") > F.col("begin"))).groupBy("file_id").agg(
        F.min("line_number").alias("end"))
    parts = F.array_sort(F.collect_list(F.struct("line_number", "text")))
    spanning = opened.join(closed, "file_id").filter(F.col("line_number") <= F.col("end")).groupBy("file_id").agg(
        F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text"))
    unclosed = first.filter(odd).join(closed, "file_id", "left_anti")
    found = first.filter(~odd).select("file_id", "text").unionByName(spanning).unionByName(
        unclosed.select("file_id", "text"))
    return found.select("file_id", split_fields(F.col("text")).alias("header")).withColumn("width", F.size("header"))


def pad_fields(fields: Column, width: Column) -> Column:
    """``fields`` cut or padded with nulls to ``width`` entries."""
    return F.transform(F.sequence(F.lit(1), width), lambda i: F.try_element_at(fields, i))


def profile_files(files: DataFrame, lines: DataFrame,
                  chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per CSV file: size_bytes, line_count, column_count (header fields), record_count.

    The size counts UTF-8 bytes of every line plus its newline; records
    follow CSV rules, so quoted newlines do not start records and blank lines
    are not records. Empty files give zeros.
    """
    listed = csv_files(files).select("file_id")
    in_csv = csv_lines(files, lines)
    sizes = in_csv.groupBy("file_id").agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("size_bytes"),
        F.count(F.lit(1)).alias("line_count"),
    )
    records = line_states(in_csv, chunk_lines).groupBy("file_id").agg(F.max("record_index").alias("records"))
    widths = file_headers(files, lines).select("file_id", "width")
    return listed.join(sizes, "file_id", "left").join(records, "file_id", "left").join(widths, "file_id", "left").select(
        "file_id",
        F.coalesce("size_bytes", F.lit(0)).cast("bigint").alias("size_bytes"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("width", F.lit(0)).cast("int").alias("column_count"),
        F.greatest(F.coalesce("records", F.lit(0)) - 1, F.lit(0)).cast("bigint").alias("record_count"),
    )


def parse_records(files: DataFrame, lines: DataFrame,
                  chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Every data record as all-text fields shaped by its file's header.

    Columns: file_id, record_number (1-based among data records), fields
    (as long as the header: short records padded with nulls, extra fields
    dropped). A repeated header line inside a file is an ordinary record.
    """
    records = file_records(files, lines, chunk_lines)
    data = records.filter(F.col("record_index") >= 2).join(
        F.broadcast(file_headers(files, lines)), "file_id")
    return data.select(
        "file_id",
        (F.col("record_index") - 1).cast("bigint").alias("record_number"),
        pad_fields(F.col("fields"), F.col("width")).alias("fields"),
    )


def record_shapes(files: DataFrame, lines: DataFrame,
                  chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Each data record with its shape flags against the header.

    Columns: file_id, record_number, text, field_count, width, short, long,
    header_repeat.
    """
    return shapes_of(file_records(files, lines, chunk_lines), file_headers(files, lines))


def shapes_of(records: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Shape flags of the data records in ``records`` (as ``file_records`` returns them).

    ``heads`` are the files' headers; by default they are taken from ``records``.
    """
    heads = heads if heads is not None else headers(records)
    data = records.filter(F.col("record_index") >= 2).join(F.broadcast(heads), "file_id")
    n = F.size("fields")
    return data.select(
        "file_id",
        (F.col("record_index") - 1).cast("bigint").alias("record_number"),
        "text",
        n.alias("field_count"),
        "width",
        (n < F.col("width")).alias("short"),
        (n > F.col("width")).alias("long"),
        (F.col("fields") == F.col("header")).alias("header_repeat"),
    )


def _zero_if_null(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint")


def validate_records(files: DataFrame, lines: DataFrame,
                     chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per CSV file: records, short_records, long_records, header_repeats, blank_lines, well_formed."""
    return validation_counts(files, record_shapes(files, lines, chunk_lines),
                             line_states(csv_lines(files, lines), chunk_lines))


def validation_counts(files: DataFrame, shapes: DataFrame, states: DataFrame) -> DataFrame:
    """``validate_records`` from known record shapes and line states."""
    listed = csv_files(files).select("file_id")
    shapes = shapes.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("short").alias("short_records"),
        F.count_if("long").alias("long_records"),
        F.count_if("header_repeat").alias("header_repeats"),
    )
    blanks = states.groupBy("file_id").agg(
        F.count_if(F.col("blank") & ~F.col("in_quote")).alias("blank_lines"))
    out = listed.join(shapes, "file_id", "left").join(blanks, "file_id", "left")
    z = _zero_if_null
    return out.select(
        "file_id", z("records").alias("records"), z("short_records").alias("short_records"),
        z("long_records").alias("long_records"), z("header_repeats").alias("header_repeats"),
        z("blank_lines").alias("blank_lines"),
        (z("records") - z("short_records") - z("long_records") - z("header_repeats"))
        .alias("well_formed"),
    )


def quarantined_records(shapes: DataFrame) -> DataFrame:
    """Short, long and repeated-header records: file_id, record_number, reason, text."""
    reason = (F.when(F.col("short"), F.lit("short"))
              .when(F.col("long"), F.lit("long"))
              .when(F.col("header_repeat"), F.lit("header_repeat")))
    return shapes.select("file_id", "record_number", reason.alias("reason"), "text").filter(
        F.col("reason").isNotNull())
