"""Publishing the batches' claims extracts to the one place that reports read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.plans.landed import PROFILE_FILES_SQL, UPLOAD_CLAIMS_EXTRACT_SQL, load_listing, sent_records
from claimlens.sources import extracts, landing
from claimlens.sources.csv_files import IncompleteCopyError
from claimlens.sources.publishing import new_copy, publish, published
from claimlens.workspace import guard_output, output_path


def publish_claims_extracts(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Publish each batch's local claims extract at ``place`` (default: a new one), in order of arrival.

    Extracts that are missing, empty or shorter than their sender's log says
    are not published; ``<place>/failed_batches`` lists their batches with the
    reason. All others are copied, compared with what landed, and then made
    current one after the other, so readers have a complete copy at any time
    (``published_extract``). Per batch: its file, its status, and the file and
    the number of records that readers have once the batch is done.
    """
    place = place or output_path(spark, "published_extracts", uuid.uuid4().hex)
    failed = guard_output(spark, f"{place}/failed_batches", data_dir)
    earlier = published(spark, place) or {"file_id": None, "records": 0}
    files, lines = load_listing(spark, data_dir)
    chosen = landing.local_extracts(files)
    landed = extracts.profile_files(files.join(chosen, "file_id", "left_semi"), lines).select(
        "file_id", F.col("record_count").alias("records"))
    status = (F.when(F.col("file_id").isNull(), "no file").when(F.col("records") == 0, "empty")
              .when(F.col("records") < F.col("sent_records"), "truncated").otherwise("published"))
    copies = new_copy(place)
    files.groupBy("batch_id").agg(F.max("landed_at").alias("landed_at")).join(chosen, "batch_id", "left").join(
        landed, "file_id", "left").join(sent_records(spark, data_dir), "file_id", "left").select(
        "batch_id", "landed_at", "file_id", "records", status.alias("status")).write.parquet(f"{copies}/batches")
    batches = spark.read.parquet(f"{copies}/batches")
    batches.where("status != 'published'").select("batch_id", "file_id", F.col("status").alias("reason")).write.mode(
        "overwrite").parquet(failed)

    sound = batches.where("status = 'published'")
    copy_extracts(lines, sound.select("batch_id", "file_id"), f"{copies}/lines")
    for row in sound.orderBy("landed_at", "batch_id").toLocalIterator():
        publish(spark, place, f"{copies}/lines/batch_id={row['batch_id']}", file_id=row["file_id"], records=row["records"])

    live = F.last(F.when(F.col("status") == "published", F.struct("file_id", "records")), ignorenulls=True).over(
        Window.orderBy("landed_at", "batch_id"))
    return batches.withColumn("live", live).select(
        "batch_id", "file_id", "status",
        F.coalesce("live.file_id", F.lit(earlier["file_id"])).cast("bigint").alias("live_file_id"),
        F.coalesce("live.records", F.lit(earlier["records"])).cast("bigint").alias("live_records"))


def copy_extracts(lines: DataFrame, chosen: DataFrame, folder: str) -> None:
    """Copy the lines of the ``chosen`` files (``batch_id, file_id``) to ``folder`` by batch, and compare both."""
    sent = lines.join(chosen, "file_id").select("batch_id", "file_id", "line_number", "line")
    sent.write.partitionBy("batch_id").parquet(folder)
    content = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("line_number", "line")).alias("lines")]
    copied = lines.sparkSession.read.schema(landing.STAGED_SCHEMA).parquet(folder)
    if not sent.groupBy("file_id").agg(*content).exceptAll(copied.groupBy("file_id").agg(*content)).isEmpty():
        raise IncompleteCopyError(f"{folder} differs from the landed extracts")


def published_extract(spark: SparkSession, place: str) -> DataFrame:
    """The extract that is current at ``place``: file_id, line_number, line."""
    return spark.read.parquet(published(spark, place)["copy"]).select("file_id", "line_number", "line")


# What readers have after each batch, from the batches' extracts in order of arrival.
PUBLISH_CLAIMS_EXTRACTS_SQL = f"""
WITH sent AS (SELECT file_id, SUM(records_sent) AS sent FROM extract_send_log GROUP BY file_id),
batches AS (
  SELECT b.batch_id, b.landed_at, c.file_id, r.record_count AS records,
    CASE WHEN c.file_id IS NULL THEN 'no file' WHEN r.record_count = 0 THEN 'empty'
         WHEN r.record_count < s.sent THEN 'truncated' ELSE 'published' END AS status
  FROM (SELECT batch_id, MAX(landed_at) AS landed_at FROM extract_files GROUP BY batch_id) AS b
  LEFT JOIN ({UPLOAD_CLAIMS_EXTRACT_SQL}) AS c ON c.batch_id = b.batch_id
  LEFT JOIN ({PROFILE_FILES_SQL}) AS r ON r.file_id = c.file_id
  LEFT JOIN sent AS s ON s.file_id = c.file_id)
SELECT batch_id, file_id, status,
  LAST_VALUE(CASE WHEN status = 'published' THEN file_id END IGNORE NULLS) OVER w AS live_file_id,
  COALESCE(LAST_VALUE(CASE WHEN status = 'published' THEN records END IGNORE NULLS) OVER w, 0) AS live_records
FROM batches WINDOW w AS (ORDER BY landed_at, batch_id ROWS UNBOUNDED PRECEDING)
"""
