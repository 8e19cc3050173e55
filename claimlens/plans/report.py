"""The whole report: profile the raw table, clean it, profile the cleaned rows,
save every result, and account for each one.

The table is read three times: once for the counts and sums that most results
share, once for the summary of its text columns, and once for the sampled
points. Results whose role columns are missing are skipped and recorded with
the missing role. The results are independent, so they are submitted from a few
threads and Spark runs them side by side. Every produced result is written under
the output folder (the summary statistics as CSV with a header, as the
report saves them); the returned status table counts the written rows.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import cleaning, profile, sampling
from claimlens.operators.profile import EmptyTableError
from claimlens.operators.roles import ColumnRoles, resolve_roles
from claimlens.operators.shared import SharedResults, shared_sums
from claimlens.plans.claims import SAMPLE_FRACTION, SAMPLE_SEED, claim_schema
from claimlens.sources.csv_files import LOSSLESS_READ, locate_csv, read_summary, write_summary
from claimlens.sources.quoted_csv import read_quoted_csv
from claimlens.tables import CLAIMS, MEMBERS, load_table, table_path
from claimlens.workspace import guard_output, output_path

# The report's results, in the order it produces them.
RESULT_NAMES = (
    "dataset_shape", "schema_overview", "age_summary", "age_histogram", "age_band_counts",
    "gender_share", "cleaning_audit", "numeric_profile", "scatter_pairs", "top_categories",
    "fraud_share", "category_amounts", "claims_summary_stats",
)
SUMMARY_RESULT = "claims_summary_stats"
TABLE_RESULTS = (SUMMARY_RESULT, "scatter_pairs")
DEFAULT_VIEW = "insurance_data"
REPORT_THREADS = 4


@dataclass
class ReportRun:
    """What one run produced: per-result status, where it wrote, and run facts."""

    status: DataFrame
    output: str
    skipped: dict[str, str] = field(default_factory=dict)
    source: str | None = None
    columns_analysed: int = 0
    elapsed_seconds: float = 0.0


def _missing_roles(roles: ColumnRoles) -> dict[str, str | None]:
    """For each result, the role it lacks on this table (None when it can run)."""
    def need(ok: bool, role: str) -> str | None:
        return None if ok else role

    return {
        "dataset_shape": None,
        "schema_overview": None,
        "age_summary": need(roles.age is not None, "age"),
        "age_histogram": need(roles.age is not None, "age"),
        "age_band_counts": need(roles.age is not None, "age"),
        "gender_share": need(roles.gender is not None, "gender"),
        "cleaning_audit": None,
        "numeric_profile": need(bool(roles.numeric), "numeric"),
        "scatter_pairs": need(len(roles.scatter) >= 2, "scatter"),
        "top_categories": need(bool(roles.categorical), "categorical"),
        "fraud_share": need(roles.fraud is not None, "fraud"),
        "category_amounts": need(roles.group is not None and roles.amount is not None,
                                 "group" if roles.group is None else "amount"),
        "claims_summary_stats": None,
    }


def _builders(spark: SparkSession, raw: DataFrame, cleaned: DataFrame, shared: SharedResults,
              sample_key: str) -> dict[str, Callable[[], DataFrame]]:
    return {
        "dataset_shape": shared.dataset_shape,
        "schema_overview": lambda: profile.schema_overview(spark, raw),
        "age_summary": shared.age_summary,
        "age_histogram": shared.age_histogram,
        "age_band_counts": shared.age_band_counts,
        "gender_share": shared.gender_share,
        "cleaning_audit": shared.cleaning_audit,
        "numeric_profile": shared.numeric_profile,
        "scatter_pairs": lambda: sampling.scatter_pairs(
            sampling.keyed_sample(cleaned, sample_key, SAMPLE_FRACTION, SAMPLE_SEED)),
        "top_categories": shared.top_categories,
        "fraud_share": shared.fraud_share,
        "category_amounts": shared.category_amounts,
        "claims_summary_stats": lambda: shared.claims_summary_stats(cleaned),
    }


def _write(df: DataFrame, path: str, as_csv: bool) -> None:
    if as_csv:
        write_summary(df, path)
    else:
        df.write.mode("overwrite").parquet(path)


def _written_count(spark: SparkSession, name: str, path: str, as_csv: bool) -> DataFrame:
    reader = read_summary(spark, path) if as_csv else spark.read.parquet(path)
    return reader.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("result_name"), F.lit("produced").alias("status"), "row_count")


def _write_results(spark: SparkSession, shared: SharedResults, output: str, source: str | None, view_name: str,
                   threads: int) -> tuple[DataFrame, dict[str, str]]:
    """Write every result whose roles exist; its status rows, and the missing role of the others."""
    raw, roles = shared.raw, shared.roles
    cleaned = cleaning.drop_incomplete(raw, roles.critical)
    cleaned.createOrReplaceTempView(view_name)
    missing = _missing_roles(roles)
    builders = _builders(spark, raw, cleaned, shared, raw.columns[0])
    produced = [n for n in RESULT_NAMES if missing[n] is None]

    for name in [*produced, "_run"]:
        guard_output(spark, f"{output}/{name}", *([source] if source else []))

    def produce(name: str) -> None:
        _write(builders[name](), f"{output}/{name}", name == SUMMARY_RESULT)

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        # The results that read the table start first; the others only read the shared sums.
        for future in [pool.submit(produce, n) for n in sorted(produced, key=lambda n: n not in TABLE_RESULTS)]:
            future.result()

    counts = [_written_count(spark, n, f"{output}/{n}", n == SUMMARY_RESULT) for n in produced]
    skipped = {n: role for n, role in missing.items() if role is not None}
    skipped_rows = spark.createDataFrame(
        [(n, "skipped", None) for n in RESULT_NAMES if n in skipped],
        "result_name string, status string, row_count bigint")
    return reduce(DataFrame.unionByName, counts, skipped_rows), skipped


def run_report(spark: SparkSession, raw: DataFrame, output: str, source: str | None = None,
               view_name: str = DEFAULT_VIEW, threads: int = REPORT_THREADS,
               cache_input: bool = False, rejected: dict[str, str] | None = None) -> ReportRun:
    """Run every result of the report over ``raw`` and write them under ``output``.

    Stops with ``EmptyTableError`` before writing anything when ``raw`` has no
    rows. Errors from cleaning or saving are raised, not swallowed. The
    cleaned table is registered as the temporary view ``view_name``.

    With ``cache_input`` the raw table is kept (memory, spilling to disk)
    for the report's three passes and released at the end; worth it when the
    table is slow to read and fits the cluster's storage. ``rejected`` names sources tried before ``source``
    and why they failed; it is recorded with the run's facts.
    """
    started = time.perf_counter()
    if cache_input:
        raw = raw.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return run_report(spark, raw, output, source, view_name, threads, cache_input=False, rejected=rejected)
        finally:
            raw.unpersist()
    roles = resolve_roles(raw.schema)
    sums = shared_sums(raw, roles).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        shared = SharedResults(raw, roles, sums)
        if shared.dataset_shape().isEmpty():
            raise EmptyTableError("the input table has no rows")
        status, skipped = _write_results(spark, shared, output, source, view_name, threads)
    finally:
        sums.unpersist()
    elapsed = time.perf_counter() - started
    facts = {"source": source, "columns_analysed": len(raw.columns),
             "elapsed_seconds": round(elapsed, 3), "skipped": skipped, "rejected_sources": rejected or {}}
    spark.createDataFrame([(json.dumps(facts),)], "value string").coalesce(1).write.mode(
        "overwrite").text(f"{output}/_run")
    return ReportRun(status=status, output=output, skipped=skipped, source=source,
                     columns_analysed=len(raw.columns), elapsed_seconds=elapsed)


def claims_report(spark: SparkSession, data_dir: str, output: str | None = None,
                  cache_input: bool = False) -> DataFrame:
    """The whole report on the claims extract: one status row per result."""
    target = output or output_path(spark, "claims_report")
    raw = load_table(spark, data_dir, CLAIMS)
    return run_report(spark, raw, target, source=table_path(data_dir, CLAIMS),
                      cache_input=cache_input).status


def claims_report_from_csv(spark: SparkSession, candidates: Sequence[str], output: str | None = None) -> DataFrame:
    """The whole report on the first of the ``candidates`` that is readable as CSV and holds a data row.

    The file is parsed once, its columns found by name; the report reads the
    typed copy in ``<output>/loaded_claims``. Why earlier candidates failed is
    recorded with the run's facts. If none qualifies, ``NoSourceError`` says why
    for each.
    """
    target = output or output_path(spark, "claims_report_from_csv")
    found = locate_csv(spark, candidates)
    loaded = guard_output(spark, f"{target}/loaded_claims", *candidates)
    read_quoted_csv(spark, found.path, claim_schema(), **LOSSLESS_READ).write.mode("overwrite").parquet(loaded)
    return run_report(spark, spark.read.parquet(loaded), target, source=found.path, rejected=found.rejected).status


def member_report(spark: SparkSession, data_dir: str, output: str | None = None,
                  cache_input: bool = False) -> DataFrame:
    """The whole report on the member table, where fraud, amount and group roles are missing."""
    target = output or output_path(spark, "member_report")
    raw = load_table(spark, data_dir, MEMBERS)
    return run_report(spark, raw, target, source=table_path(data_dir, MEMBERS),
                      cache_input=cache_input).status


# ---------------------------------------------------------------- reference SQL

def _report_sql() -> str:
    from claimlens.plans import claims as c

    per_result = {
        "dataset_shape": c.DATASET_SHAPE_SQL, "schema_overview": c.SCHEMA_OVERVIEW_SQL,
        "age_summary": c.AGE_SUMMARY_SQL, "age_histogram": c.AGE_HISTOGRAM_SQL,
        "age_band_counts": c.AGE_BAND_COUNTS_SQL, "gender_share": c.GENDER_SHARE_SQL,
        "cleaning_audit": c.CLEANING_AUDIT_SQL, "numeric_profile": c.NUMERIC_PROFILE_SQL,
        "scatter_pairs": c.SCATTER_PAIRS_SQL, "top_categories": c.TOP_CATEGORIES_SQL,
        "fraud_share": c.FRAUD_SHARE_SQL, "category_amounts": c.CATEGORY_AMOUNTS_SQL,
        "claims_summary_stats": c.CLAIMS_SUMMARY_STATS_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS result_name, 'produced' AS status, "
        f"(SELECT COUNT(*) FROM ({per_result[name]}) AS r) AS row_count"
        for name in RESULT_NAMES)


# Row count of every result of the claims report, from each result's own SQL.
CLAIMS_REPORT_SQL = _report_sql()


def _member_report_sql() -> str:
    from claimlens.plans import members as m

    sample = ("('0x' || substr(md5('42:' || CAST(member_id AS VARCHAR)), 1, 8))::BIGINT "
              "< 0.1 * 4294967296")
    pairs = [("member_id", "age"), ("member_id", "bmi"), ("age", "bmi"), ("bmi", "children")]
    scatter = " + ".join(f"COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)" for a, b in pairs)
    numeric = " + ".join(f"CAST(COUNT({c}) > 0 AS INTEGER)" for c in m.MEMBER_NUMERIC_COLUMNS)
    counts = {
        "dataset_shape": "SELECT 1",
        "schema_overview": "SELECT 8",
        "age_summary": "SELECT 1",
        "age_histogram": "SELECT 30",
        "age_band_counts": "SELECT 5",
        "gender_share": "SELECT COUNT(*) FROM (SELECT DISTINCT sex FROM member_charges) AS g",
        "cleaning_audit": "SELECT 1",
        "numeric_profile": f"SELECT {numeric} FROM member_charges",
        "scatter_pairs": f"SELECT {scatter} FROM member_charges WHERE {sample}",
        "top_categories": f"SELECT COUNT(*) FROM ({m.MEMBER_TOP_CATEGORIES_SQL}) AS t",
        "claims_summary_stats": "SELECT 8",
    }
    rows = []
    for name in RESULT_NAMES:
        if name in counts:
            rows.append(f"SELECT '{name}' AS result_name, 'produced' AS status, "
                        f"CAST(({counts[name]}) AS BIGINT) AS row_count")
        else:
            rows.append(f"SELECT '{name}' AS result_name, 'skipped' AS status, "
                        f"CAST(NULL AS BIGINT) AS row_count")
    return "\nUNION ALL\n".join(rows)


# Status rows of the member report: the member table has no fraud, amount or
# group column, so those two results are skipped; the others count their rows.
MEMBER_REPORT_SQL = _member_report_sql()
