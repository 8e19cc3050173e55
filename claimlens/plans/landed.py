"""Jobs over landed CSV extracts (``extract_files`` and ``claim_extract_lines``).

They check the landed files before loading (profile, validate, infer
types), pick each batch's claims file, load it typed by the claims schema,
stage a batch's local extract to a shared folder, and report per batch how
many rows survive cleaning and how many are marked as fraud.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.expressions import is_positive
from claimlens.operators import cleaning, drift, profile
from claimlens.operators.roles import resolve_roles
from claimlens.plans.claims import claim_schema, load_claims
from claimlens.sources import extracts, landing, schema_inference
from claimlens.sources.csv_files import LOSSLESS_WRITE
from claimlens.tables import EXTRACT_FILES, EXTRACT_LINES, SEND_LOG, load_table, table_path
from claimlens.workspace import guard_output, output_path

BATCH_REPORT_COLUMNS = ("batch_id", "file_id", "rows_loaded", "rows_after_cleaning", "fraud_positive")


def load_listing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The file listing and the line table."""
    return load_table(spark, data_dir, EXTRACT_FILES), load_table(spark, data_dir, EXTRACT_LINES)


def with_failures(result: DataFrame, failed: Column, reason: str, job: str, data_dir: str) -> DataFrame:
    """Save a job's batches, and those that ``failed`` with the ``reason`` in a table of their own.

    ``<output>/<job>/failed_batches`` replaces that of the run before. The
    saved batches are returned.
    """
    spark = result.sparkSession
    batches, failures = (guard_output(spark, output_path(spark, job, name), data_dir) for name in ("batches", "failed_batches"))
    result.write.mode("overwrite").parquet(batches)
    saved = spark.read.parquet(batches)
    saved.where(failed).select("batch_id", F.lit(reason).alias("reason")).write.mode("overwrite").parquet(failures)
    return saved


def locate_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the claims file the report should load and its candidate rank; batches without one have failed."""
    files, lines = load_listing(spark, data_dir)
    return with_failures(landing.locate_sources(files, lines), F.col("file_id").isNull(), "no candidate file qualifies",
                         "located_sources", data_dir)


def source_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each candidate file that was not chosen failed."""
    files, lines = load_listing(spark, data_dir)
    return landing.rejected_candidates(files, lines)


def profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte size, lines, header columns and data records of each landed CSV file."""
    files, lines = load_listing(spark, data_dir)
    return extracts.profile_files(files, lines)


def parse_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data record of every landed CSV file as header-shaped text fields."""
    files, lines = load_listing(spark, data_dir)
    return extracts.parse_records(files, lines)


VALIDATION_COUNTS = ("records", "short_records", "long_records", "header_repeats", "blank_lines",
                     "well_formed")


def validate_extract_records(spark: SparkSession, data_dir: str,
                             quarantine: str | None = None) -> DataFrame:
    """Malformed-shape counts per landed CSV file; bad records go to a quarantine table.

    One job writes both results under the output folder, partitioned by kind:
    ``kind=record`` holds the quarantined records (file_id, record_number,
    reason, text) and ``kind=file`` the per-file counts. The state of every
    line is kept for the length of the job, so records are rebuilt once; a lost
    part of it is computed again. The returned DataFrame reads the written
    counts.
    """
    files, lines = load_listing(spark, data_dir)
    target = guard_output(spark, quarantine or output_path(spark, "quarantine"), data_dir,
                          partition_column="kind")
    states = extracts.line_states(extracts.csv_lines(files, lines)).persist()
    shapes = extracts.shapes_of(extracts.with_fields(extracts.assemble_records(states)))
    bad = extracts.quarantined_records(shapes).select(
        F.lit("record").alias("kind"), "file_id", "record_number", "reason", "text",
        *[F.lit(None).cast("bigint").alias(c) for c in VALIDATION_COUNTS])
    counts = extracts.validation_counts(files, shapes, states).select(
        F.lit("file").alias("kind"), "file_id", F.lit(None).cast("bigint").alias("record_number"),
        F.lit(None).cast("string").alias("reason"), F.lit(None).cast("string").alias("text"),
        *VALIDATION_COUNTS)
    try:
        bad.unionByName(counts).write.mode("overwrite").partitionBy("kind").parquet(target)
    finally:
        states.unpersist()
    return spark.read.parquet(f"{target}/kind=file").select("file_id", *VALIDATION_COUNTS)


def quarantine_table(spark: SparkSession, quarantine: str) -> DataFrame:
    """The quarantined records written by ``validate_extract_records``."""
    return spark.read.parquet(f"{quarantine}/kind=record").select("file_id", "record_number", "reason", "text")


def infer_extract_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types inferred from the values of each landed CSV file."""
    files, lines = load_listing(spark, data_dir)
    return schema_inference.infer_file_schemas(files, lines)


def landed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's located file typed by the claims schema (not written)."""
    files, lines = load_listing(spark, data_dir)
    return landing.typed_located(landing.located_records(files, lines), claim_schema())


def load_landed_claims(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write each batch's typed claims, replacing earlier output for the same batches.

    The table is partitioned by batch so a rerun replaces only its batches.
    Each listed batch also gets a row without a file, so a batch that has no
    rows any more replaces its old ones too; these rows are never returned.
    The returned DataFrame reads what was written (restricted to the batches
    listed now), so later work starts from the written table rather than
    parsing the landed lines again. The rebuilt records are kept for the length
    of the job; a lost part of them is computed again. A batch is written by one
    task for each chunk of its records, so a large one takes several and a small
    one is one file.
    """
    target = guard_output(spark, output or output_path(spark, "landed_claims"), data_dir,
                          partition_column="batch_id")
    files, lines = load_listing(spark, data_dir)
    records = landing.located_records(files, lines).persist()
    typed = landing.typed_located(records, claim_schema())
    listed = files.select(F.col("batch_id").cast("bigint").alias("batch_id")).distinct()
    columns = typed.columns
    chunk = F.coalesce(F.floor(F.col("record_number") / extracts.DEFAULT_CHUNK_LINES), F.lit(0))
    try:
        (typed.unionByName(listed, allowMissingColumns=True).repartition("batch_id", chunk).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))
    finally:
        records.unpersist()
    written = spark.read.schema(typed.schema).parquet(target).filter(F.col("file_id").isNotNull())
    return written.join(listed, "batch_id", "left_semi").select(*columns)


def batch_report(files: DataFrame, typed: DataFrame) -> DataFrame:
    """Per listed batch: file_id, rows_loaded, rows_after_cleaning, fraud_positive (zeros when no file)."""
    roles = resolve_roles(typed.schema)
    complete = cleaning.complete_predicate(roles.critical)
    positive = is_positive(F.col(roles.fraud)) if roles.fraud else F.lit(False)
    counts = typed.groupBy("batch_id", "file_id").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(complete).alias("rows_after_cleaning"),
        F.count_if(complete & positive).alias("fraud_positive"),
    )
    batches = files.select("batch_id").distinct()
    out = batches.join(counts, "batch_id", "left")
    return out.select(
        "batch_id", "file_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows_loaded", "rows_after_cleaning", "fraud_positive")])


def landed_batch_report(spark: SparkSession, data_dir: str, output: str | None = None,
                        typed_output: str | None = None) -> DataFrame:
    """Per batch: load the located file, clean it, count survivors and fraud labels.

    The typed claims are written once (``load_landed_claims``) and both the
    counts and each batch's summary statistics of its cleaned rows are read
    from that copy. The statistics are written as CSV under
    ``<output>/batch_id=<id>``, replacing earlier output of the same batches.
    Batches whose loaded table is empty have failed (``with_failures``).
    """
    files, lines = load_listing(spark, data_dir)
    typed = load_landed_claims(spark, data_dir, typed_output)
    located = landing.locate_sources(files, lines)
    report = batch_report(files, typed).drop("file_id").join(
        located.select("batch_id", "file_id"), "batch_id", "left").select(*BATCH_REPORT_COLUMNS)
    target = guard_output(spark, output or output_path(spark, "landed_batch_summary"), data_dir,
                          partition_column="batch_id")
    cleaned = cleaning.drop_incomplete(typed.drop("file_id", "record_number"),
                                       resolve_roles(typed.schema).critical)
    stats = profile.summary_stats(cleaned, group="batch_id").withColumnRenamed("group_value", "batch_id")
    names = [f.name for f in profile.summarised_fields(cleaned) if f.name != "batch_id"]
    columns = stats.columns
    every = files.select("batch_id").distinct().select(
        "batch_id", F.explode(F.array(*map(F.lit, names))).alias("column_name"))
    stats = every.join(stats, ["batch_id", "column_name"], "left").fillna(0, "count").select(*columns)
    (stats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").options(**LOSSLESS_WRITE).csv(target))
    return with_failures(report, F.col("rows_loaded") == 0, "no rows were loaded", "loaded_batches", data_dir)


def landed_batch_drift(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per batch and text or number column: how far its loaded rows have moved from the known claims.

    A changed export shows before it distorts reports: a column that is missing
    from the file, or comes in another unit or spelling, gets a high ``shift``
    (``operators.drift``). ``<output>/columns`` holds the result, which is
    returned, and ``<output>/values`` the counted values behind it; both
    replace earlier output.
    """
    output = output or output_path(spark, "landed_drift")
    values, columns = (guard_output(spark, f"{output}/{name}", data_dir) for name in ("values", "columns"))
    typed = load_landed_claims(spark, data_dir, f"{output}/claims")
    drift.column_drift(load_claims(spark, data_dir), typed, "batch_id", values).write.mode("overwrite").parquet(columns)
    return spark.read.parquet(columns)


def landed_batch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches whose load would stop: no qualifying file, or an empty loaded table.

    A batch loads one row per data record of its located file, so the record
    counts of the located files suffice; nothing is typed.
    """
    files, lines = load_listing(spark, data_dir)
    located = landing.locate_sources(files, lines)
    chosen = files.join(located.filter(F.col("file_id").isNotNull()).select("file_id"), "file_id", "left_semi")
    counts = extracts.profile_files(chosen, lines).select(
        "file_id", F.col("record_count").alias("rows_loaded"))
    report = located.join(counts, "file_id", "left").select(
        "batch_id", "file_id", F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"))
    return empty_batches(report)


def staged_extract_preview(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stage each batch's local extract, then show the first three records of every copy."""
    target = target or output_path(spark, "staged_extracts")
    upload_claims_extract(spark, data_dir, target)  # writes the staged copies
    return staged_preview(spark, target)


class EmptyBatchError(ValueError):
    """Raised for a batch whose loaded claims table is empty."""


def empty_batches(report: DataFrame) -> DataFrame:
    """Batches that loaded no rows, with the reason."""
    reason = F.when(F.col("file_id").isNull(), F.lit("no candidate file qualifies")).otherwise(
        F.lit("the loaded table is empty"))
    return report.filter(F.col("rows_loaded") == 0).select("batch_id", "file_id", reason.alias("error"))


def require_loaded(report: DataFrame, batch_id: int) -> None:
    """Stop one batch with an error when its loaded table is empty."""
    row = report.filter(F.col("batch_id") == F.lit(batch_id)).select("rows_loaded").first()
    if row is None or row[0] == 0:
        raise EmptyBatchError(f"batch {batch_id}: the loaded claims table is empty")


def upload_claims_extract(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stage each batch's local claims extract to a shared folder and verify the copy.

    Per batch: the profile of the chosen local file (size, lines, columns,
    records), then staged_rows and staged_columns read back from the staged
    copy, which keeps every line unchanged. The copy replaces earlier copies
    of the same batches; a target overlapping the source is refused. Batches
    without a local extract have failed (``with_failures``).
    """
    files, lines = load_listing(spark, data_dir)
    chosen = landing.local_extracts(files)
    target = guard_output(spark, target or output_path(spark, "staged_extracts"), data_dir,
                          partition_column="batch_id")
    every = files.select("batch_id").distinct().join(chosen, "batch_id", "left")
    landing.stage_lines(files, lines, every, target, source=table_path(data_dir, EXTRACT_LINES))
    staged = landing.staged_copy(spark, target).join(chosen.select("batch_id", "file_id"),
                                                     ["batch_id", "file_id"], "left_semi")
    staged_listing = chosen.select("file_id", F.lit("csv").alias("source_format"))
    read_back = extracts.profile_files(staged_listing, staged.select("file_id", "line_number", "line"))
    profiled = extracts.profile_files(files.join(chosen.select("file_id"), "file_id", "left_semi"), lines)
    batches = files.select("batch_id").distinct()
    result = (batches.join(chosen, "batch_id", "left")
              .join(profiled, "file_id", "left")
              .join(read_back.select("file_id", F.col("record_count").alias("staged_rows"),
                                     F.col("column_count").alias("staged_columns")), "file_id", "left"))
    return with_failures(result.select("batch_id", "file_id", "size_bytes", "line_count", "column_count",
                                       "record_count", "staged_rows", "staged_columns"),
                         F.col("file_id").isNull(), "no local claims extract", "uploaded_extracts", data_dir)


def staged_header(spark: SparkSession, target: str) -> DataFrame:
    """Column names of each staged copy: batch_id, file_id, header."""
    staged = landing.staged_copy(spark, target)
    listing = staged.select("batch_id", "file_id", F.lit("csv").alias("source_format")).distinct()
    heads = extracts.file_headers(listing, staged.select("file_id", "line_number", "line"))
    return heads.join(listing.select("batch_id", "file_id"), "file_id")


def staged_column_names(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stage each batch's local extract, then list the column names of every copy by position."""
    target = target or output_path(spark, "staged_extracts")
    upload_claims_extract(spark, data_dir, target)
    names = staged_header(spark, target).select("batch_id", "file_id", F.posexplode("header").alias("at", "name"))
    return names.select("batch_id", "file_id", (F.col("at") + 1).alias("position"),
                        F.coalesce("name", F.lit("")).alias("column_name"))


def staged_preview(spark: SparkSession, target: str, n: int = 3) -> DataFrame:
    """The first ``n`` data records of each staged copy, as text fields."""
    staged = landing.staged_copy(spark, target)
    listing = staged.select("file_id", F.lit("csv").alias("source_format")).distinct()
    parsed = extracts.parse_records(listing, staged.select("file_id", "line_number", "line"))
    return parsed.filter(F.col("record_number") <= n)


def sent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """file_id and sent_records, the sender's own count of a file's records."""
    return load_table(spark, data_dir, SEND_LOG).groupBy("file_id").agg(F.sum("records_sent").alias("sent_records"))


def reconcile_landed_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Compare each landed CSV file's records with its sender's count.

    ``<output>/files`` holds the comparison, which is returned, and
    ``<output>/send_again`` the truncated and missing files; both replace
    earlier output.
    """
    output = output or output_path(spark, "reconciled_files")
    compared, again = (guard_output(spark, f"{output}/{name}", data_dir) for name in ("files", "send_again"))
    files, lines = load_listing(spark, data_dir)
    sent = sent_records(spark, data_dir)
    landed = extracts.profile_files(files, lines).select("file_id", F.col("record_count").alias("landed_records"))
    known = files.select("file_id", "batch_id", "source_format").join(landed, "file_id", "left")
    gap = F.col("landed_records") - F.col("sent_records")
    status = (F.when(F.col("source_format").isNull(), "not landed").when(F.col("sent_records").isNull(), "not logged")
              .when(gap == 0, "complete").when(gap < 0, "truncated").otherwise("surplus"))
    known.join(sent, "file_id", "full").where(
        F.coalesce("source_format", F.lit(extracts.CSV_FORMAT)) == extracts.CSV_FORMAT).select(
        "file_id", "batch_id", "sent_records", "landed_records", status.alias("status")
    ).write.mode("overwrite").parquet(compared)
    result = spark.read.parquet(compared)
    result.where(F.col("status").isin("truncated", "not landed")).write.mode("overwrite").parquet(again)
    return result


# ---------------------------------------------------------------- reference SQL

# The batch's first qualifying candidate: a csv file of a candidate name and
# location with a non-blank line after its first line.
LOCATE_SOURCE_SQL = """
WITH cand AS (
  SELECT batch_id, file_id, source_format,
         CASE WHEN file_name = 'car_insurance_claims.csv' AND starts_with(folder, 'hdfs://') THEN 1
              WHEN file_name = 'insurance_claims.csv' AND starts_with(folder, 'file:') THEN 2
              WHEN file_name = 'car_insurance_claims.csv' AND starts_with(folder, 'file:') THEN 3
         END AS candidate_rank
  FROM extract_files),
data AS (
  SELECT DISTINCT file_id FROM claim_extract_lines
  WHERE line_number > 1 AND regexp_replace(line, '\\r$', '') <> ''),
ranked AS (
  SELECT batch_id, file_id, candidate_rank,
         row_number() OVER (PARTITION BY batch_id ORDER BY candidate_rank, file_id) AS rn
  FROM cand
  WHERE candidate_rank IS NOT NULL AND source_format = 'csv' AND file_id IN (SELECT file_id FROM data))
SELECT b.batch_id, r.file_id, CAST(r.candidate_rank AS INTEGER) AS candidate_rank
FROM (SELECT DISTINCT batch_id FROM extract_files) AS b
LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) AS r ON r.batch_id = b.batch_id
"""

# Per csv file: bytes and lines of its content, the header's field count
# (commas outside quoted sections, plus one) and the records after it. A
# line starts a record when it is non-blank and the quotes before it in the
# file are balanced.
PROFILE_FILES_SQL = """
WITH csv AS (SELECT file_id FROM extract_files WHERE source_format = 'csv'),
l AS (
  SELECT file_id, line_number, line,
         CASE WHEN line_number = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '')
              ELSE regexp_replace(line, '\\r$', '') END AS text
  FROM claim_extract_lines WHERE file_id IN (SELECT file_id FROM csv)),
q AS (
  SELECT *, (length(text) - length(replace(text, '"', ''))) % 2 AS odd FROM l),
s AS (
  SELECT *, COALESCE(SUM(odd) OVER (PARTITION BY file_id ORDER BY line_number
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 AS in_quote
  FROM q),
starts AS (
  SELECT file_id, line_number, text,
         row_number() OVER (PARTITION BY file_id ORDER BY line_number) AS record_index
  FROM s WHERE text <> '' AND in_quote = 0),
per_file AS (
  SELECT file_id, SUM(octet_length(encode(line)) + 1) AS size_bytes, COUNT(*) AS line_count
  FROM l GROUP BY file_id),
shape AS (
  SELECT file_id, COUNT(*) AS records,
         MAX(CASE WHEN record_index = 1 THEN
             length(regexp_replace(text, '"[^"]*"', '', 'g'))
             - length(replace(regexp_replace(text, '"[^"]*"', '', 'g'), ',', '')) + 1 END) AS width
  FROM starts GROUP BY file_id)
SELECT c.file_id,
       CAST(COALESCE(p.size_bytes, 0) AS BIGINT) AS size_bytes,
       CAST(COALESCE(p.line_count, 0) AS BIGINT) AS line_count,
       CAST(COALESCE(h.width, 0) AS INTEGER) AS column_count,
       CAST(GREATEST(COALESCE(h.records, 0) - 1, 0) AS BIGINT) AS record_count
FROM csv AS c LEFT JOIN per_file AS p ON p.file_id = c.file_id LEFT JOIN shape AS h ON h.file_id = c.file_id
"""

# Records of every csv file, and of logged files that never landed, against the sender's count.
RECONCILE_LANDED_FILES_SQL = f"""
WITH sent AS (SELECT file_id, CAST(SUM(records_sent) AS BIGINT) AS sent_records FROM extract_send_log GROUP BY file_id)
SELECT f.file_id, f.batch_id, s.sent_records, p.record_count AS landed_records,
       CASE WHEN s.sent_records IS NULL THEN 'not logged' WHEN p.record_count = s.sent_records THEN 'complete'
            WHEN p.record_count < s.sent_records THEN 'truncated' ELSE 'surplus' END AS status
FROM extract_files AS f JOIN ({PROFILE_FILES_SQL}) AS p ON p.file_id = f.file_id LEFT JOIN sent AS s ON s.file_id = f.file_id
UNION ALL
SELECT file_id, NULL, sent_records, NULL, 'not landed'
FROM sent WHERE file_id NOT IN (SELECT file_id FROM extract_files)
"""

# Per csv file: data records, records with fewer or more fields than the
# header (fields counted as commas outside quoted sections, plus one),
# records repeating the header's text, blank lines outside quotes, and the
# well-formed rest. Multi-line records are joined in line order first.
VALIDATE_EXTRACT_RECORDS_SQL = """
WITH csv AS (SELECT file_id FROM extract_files WHERE source_format = 'csv'),
l AS (
  SELECT file_id, line_number,
         CASE WHEN line_number = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '')
              ELSE regexp_replace(line, '\\r$', '') END AS text
  FROM claim_extract_lines WHERE file_id IN (SELECT file_id FROM csv)),
q AS (SELECT *, (length(text) - length(replace(text, '"', ''))) % 2 AS odd FROM l),
s AS (
  SELECT *, COALESCE(SUM(odd) OVER (PARTITION BY file_id ORDER BY line_number
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 AS in_quote
  FROM q),
t AS (
  SELECT *, CASE WHEN text <> '' AND in_quote = 0 THEN 1 ELSE 0 END AS is_start,
         CASE WHEN text = '' AND in_quote = 0 THEN 1 ELSE 0 END AS is_blank
  FROM s),
r AS (
  SELECT *, SUM(is_start) OVER (PARTITION BY file_id ORDER BY line_number
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_index
  FROM t),
recs AS (
  SELECT file_id, record_index, string_agg(text, chr(10) ORDER BY line_number) AS text
  FROM r WHERE is_blank = 0 AND record_index > 0 GROUP BY file_id, record_index),
shaped AS (
  SELECT file_id, record_index, text,
         length(regexp_replace(text, '"[^"]*"', '', 'g'))
         - length(replace(regexp_replace(text, '"[^"]*"', '', 'g'), ',', '')) + 1 AS fields
  FROM recs),
hdr AS (SELECT file_id, text AS header, fields AS width FROM shaped WHERE record_index = 1),
data AS (
  SELECT d.file_id, d.fields < h.width AS short, d.fields > h.width AS long,
         d.text = h.header AS repeat
  FROM shaped AS d JOIN hdr AS h ON h.file_id = d.file_id WHERE d.record_index >= 2),
counts AS (
  SELECT file_id, COUNT(*) AS records, COUNT(*) FILTER (WHERE short) AS short_records,
         COUNT(*) FILTER (WHERE long) AS long_records, COUNT(*) FILTER (WHERE repeat) AS header_repeats
  FROM data GROUP BY file_id),
blanks AS (SELECT file_id, SUM(is_blank) AS blank_lines FROM t GROUP BY file_id)
SELECT c.file_id,
       CAST(COALESCE(k.records, 0) AS BIGINT) AS records,
       CAST(COALESCE(k.short_records, 0) AS BIGINT) AS short_records,
       CAST(COALESCE(k.long_records, 0) AS BIGINT) AS long_records,
       CAST(COALESCE(k.header_repeats, 0) AS BIGINT) AS header_repeats,
       CAST(COALESCE(b.blank_lines, 0) AS BIGINT) AS blank_lines,
       CAST(COALESCE(k.records, 0) - COALESCE(k.short_records, 0) - COALESCE(k.long_records, 0)
            - COALESCE(k.header_repeats, 0) AS BIGINT) AS well_formed
FROM csv AS c LEFT JOIN counts AS k ON k.file_id = c.file_id LEFT JOIN blanks AS b ON b.file_id = c.file_id
"""

# Per batch: the preferred local csv extract and its profile; staging keeps
# every record and value, so the staged counts equal the source's.
UPLOAD_CLAIMS_EXTRACT_SQL = f"""
WITH prof AS ({PROFILE_FILES_SQL}),
loc AS (
  SELECT batch_id, file_id,
         CASE file_name WHEN 'insurance_claims.csv' THEN 1 WHEN 'car_insurance_claims.csv' THEN 2
                        WHEN 'insurance.csv' THEN 3 END AS pref
  FROM extract_files WHERE starts_with(folder, 'file:') AND source_format = 'csv'),
best AS (
  SELECT batch_id, file_id FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY pref, file_id) AS rn
    FROM loc WHERE pref IS NOT NULL) WHERE rn = 1)
SELECT b.batch_id, best.file_id, p.size_bytes, p.line_count, p.column_count, p.record_count,
       p.record_count AS staged_rows, p.column_count AS staged_columns
FROM (SELECT DISTINCT batch_id FROM extract_files) AS b
LEFT JOIN best ON best.batch_id = b.batch_id
LEFT JOIN prof AS p ON p.file_id = best.file_id
"""

# Batches whose load stops: no located file, or a located file with no records.
LANDED_BATCH_FAILURES_SQL = f"""
WITH loc AS ({LOCATE_SOURCE_SQL}), prof AS ({PROFILE_FILES_SQL})
SELECT loc.batch_id, loc.file_id,
       CASE WHEN loc.file_id IS NULL THEN 'no candidate file qualifies'
            ELSE 'the loaded table is empty' END AS error
FROM loc LEFT JOIN prof ON prof.file_id = loc.file_id
WHERE COALESCE(prof.record_count, 0) = 0
"""

# Every candidate file not chosen for its batch, with the first reason it
# failed (or that a better candidate qualified).
SOURCE_REJECTIONS_SQL = f"""
WITH cand AS (
  SELECT batch_id, file_id, source_format,
         CASE WHEN file_name = 'car_insurance_claims.csv' AND starts_with(folder, 'hdfs://') THEN 1
              WHEN file_name = 'insurance_claims.csv' AND starts_with(folder, 'file:') THEN 2
              WHEN file_name = 'car_insurance_claims.csv' AND starts_with(folder, 'file:') THEN 3
         END AS candidate_rank
  FROM extract_files),
data AS (
  SELECT DISTINCT file_id FROM claim_extract_lines
  WHERE line_number > 1 AND regexp_replace(line, '\\r$', '') <> ''),
seen AS (SELECT file_id, COUNT(*) AS n FROM claim_extract_lines GROUP BY file_id),
loc AS ({LOCATE_SOURCE_SQL})
SELECT c.batch_id, c.file_id, CAST(c.candidate_rank AS INTEGER) AS candidate_rank,
       CASE WHEN c.source_format <> 'csv' THEN 'not a csv file'
            WHEN COALESCE(s.n, 0) = 0 THEN 'empty file'
            WHEN d.file_id IS NULL THEN 'no data record after the header'
            ELSE 'a better candidate qualified' END AS reason
FROM cand AS c
LEFT JOIN data AS d ON d.file_id = c.file_id
LEFT JOIN seen AS s ON s.file_id = c.file_id
LEFT JOIN loc AS l ON l.batch_id = c.batch_id
WHERE c.candidate_rank IS NOT NULL AND (l.file_id IS NULL OR c.file_id <> l.file_id)
"""
