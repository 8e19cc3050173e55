"""Jobs over the versions of a claim.

A case is sent again when it was corrected, and sometimes without a change.
These jobs keep one row per case, follow how the known claims developed month
by month, and look up what else happened under a claim's policy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.expressions import is_positive, money, qcol
from claimlens.plans.claims import CLAIM_COLUMNS, load_claims
from claimlens.workspace import guard_output, output_path

DAYS_BEFORE = 365


def _whole_row(columns: list[str]) -> Column:
    """The row as one value: later reports are greater, then column by column."""
    return F.struct(F.col("report_ts").alias("newest"), *map(qcol, columns))


def newest_versions(claims: DataFrame, *keys: Column) -> DataFrame:
    """The newest row per case (and ``keys``), taken whole, with its number of different ``versions``.

    Exact copies are removed before rows are gathered by case, so a case sent
    very often costs no more than its versions.
    """
    columns = claims.columns
    newest = claims.distinct().groupBy("case_number", *keys).agg(
        F.max(_whole_row(columns)).alias("row"), F.count("*").alias("versions"))
    return newest.select(*(F.col("row")[c].alias(c) for c in columns), "versions")


def current_claims(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the newest version of every claim, and the superseded ones to a history table.

    Both replace earlier output: ``<output>/current`` holds one row per case
    and ``<output>/history`` each older version once. The first is returned.
    The few cases that were sent again are compared in full, the others only
    gathered once.
    """
    output = output or output_path(spark, "claim_versions")
    current, history = (guard_output(spark, f"{output}/{name}", data_dir) for name in ("current", "history"))
    claims = load_claims(spark, data_dir)
    row = _whole_row(claims.columns)
    newest_first = F.row_number().over(Window.partitionBy("case_number").orderBy(row.desc()))
    claims.join(_repeated_cases(claims), "case_number").select(*claims.columns).distinct().withColumn(
        "place", newest_first).where("place > 1").drop("place").write.mode("overwrite").parquet(history)
    older = spark.read.parquet(history).groupBy("case_number").agg(F.count("*").alias("older"))
    claims.groupBy("case_number").agg(F.max(row).alias("row")).join(older, "case_number", "left").select(
        *(F.col("row")[c].alias(c) for c in claims.columns), (F.coalesce("older", F.lit(0)) + 1).cast("bigint").alias("versions")
    ).write.mode("overwrite").parquet(current)
    return spark.read.parquet(current)


def _repeated_cases(claims: DataFrame) -> DataFrame:
    """The cases that were sent more than once."""
    return claims.groupBy("case_number").agg(F.count("*").alias("rows")).where("rows > 1").select("case_number")


def claim_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every correction of a claim: a row per version and column whose value differs from the version before.

    ``version`` is 2 for a case's first correction. Numbers are in
    ``old_number`` and ``new_number``, text and dates in ``old_text`` and
    ``new_text``. The time of the report is no change in itself, but a version
    that differs in nothing else is counted. Only cases that were sent more than
    once are read in full.
    """
    claims = load_claims(spark, data_dir)
    row = _whole_row(claims.columns)
    in_order = Window.partitionBy("case_number").orderBy("row")
    versions = claims.join(_repeated_cases(claims), "case_number").select(*claims.columns).distinct().select(
        "case_number", row.alias("row")).select(
        "case_number", "row", F.row_number().over(in_order).alias("version"), F.lag("row").over(in_order).alias("before"))

    def change(field: T.StructField) -> Column:
        old, new = F.col("before")[field.name], F.col("row")[field.name]
        number, none = isinstance(field.dataType, T.NumericType), F.lit(None)
        return F.when(~old.eqNullSafe(new), F.struct(
            F.lit(field.name).alias("column_name"),
            *((value if number else none).cast("double").alias(name) for value, name in ((old, "old_number"), (new, "new_number"))),
            *((none if number else value).cast("string").alias(name) for value, name in ((old, "old_text"), (new, "new_text")))))

    changes = [change(f) for f in claims.schema.fields if f.name not in ("case_number", "report_ts")]
    return versions.where("version > 1").select(
        "case_number", "version", F.col("row")["report_ts"].alias("changed_at"),
        F.inline(F.array_compact(F.array(*changes)))).select(
        "case_number", "version", "changed_at", "column_name", "old_number", "new_number", "old_text", "new_text")


def policy_claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every claim, the other claims of its policy on the same day and in the year before.

    Claims are first counted per policy and day, so a policy has at most one
    row per calendar day in its window, however many claims it holds.
    """
    claims = newest_versions(load_claims(spark, data_dir)).select(
        "case_number", "policy_number", "incident_date", "fraud_reported", "total_claim_amount")
    day = F.datediff("incident_date", F.lit("1970-01-01").cast("date"))
    daily = claims.groupBy("policy_number", "incident_date").agg(
        F.count("*").alias("claims"), F.count_if(is_positive(F.col("fraud_reported"))).alias("positives"),
        F.sum(money(F.col("total_claim_amount"))).alias("amount"))
    before = Window.partitionBy("policy_number").orderBy("day").rangeBetween(-DAYS_BEFORE, -1)
    known = daily.withColumn("day", day).select(
        "policy_number", "incident_date", (F.col("claims") - 1).alias("same_day_claims"),
        F.coalesce(F.sum("claims").over(before), F.lit(0)).alias("prior_claims"),
        F.coalesce(F.sum("positives").over(before), F.lit(0)).alias("prior_positives"),
        F.sum("amount").over(before).cast("decimal(38,2)").alias("prior_amount"),
        (F.col("day") - F.max("day").over(before)).alias("days_since_prior"))
    return claims.select("case_number", "policy_number", "incident_date").join(
        known, ["policy_number", "incident_date"]).select("case_number", *known.columns)


def claims_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and amounts known per incident month, as the months of reporting went by.

    A case's newest version of one month stands until the month of its next
    one. Each version is therefore added in its own month and taken out in the
    next version's; the running totals of these changes, of which there is one
    row per incident month and month of reporting, are the triangle.
    """
    month = F.trunc("report_ts", "month")
    versions = newest_versions(load_claims(spark, data_dir), month).select(
        "case_number", month.alias("month"), F.trunc("incident_date", "month").alias("incident_month"),
        money(F.col("total_claim_amount")).alias("amount"))
    replaced = F.lead("month").over(Window.partitionBy("case_number").orderBy("month"))
    changes = versions.withColumn("replaced", replaced).select("incident_month", F.inline(F.array(
        F.struct("month", F.lit(1).alias("sign"), "amount"),
        F.struct(F.col("replaced").alias("month"), F.lit(-1).alias("sign"), (-F.col("amount")).alias("amount")),
    ))).where("month is not null").groupBy("incident_month", "month").agg(
        F.sum("sign").alias("claims"), F.sum("amount").alias("amount"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("amounts"))
    so_far = Window.partitionBy("incident_month").orderBy("month")
    known = changes.select(
        "incident_month", "month", F.sum("claims").over(so_far).alias("claims"),
        F.sum("amount").over(so_far).alias("amount"), F.sum("amounts").over(so_far).alias("amounts"),
        F.lead("month").over(so_far).alias("next"), F.max("month").over(Window.partitionBy()).alias("last"))
    begin = F.greatest("month", "incident_month")
    end = F.coalesce(F.add_months("next", -1), "last")
    return known.where((F.col("claims") > 0) & (begin <= end)).select(
        "incident_month", "claims",
        F.when(F.col("amounts") > 0, F.col("amount")).cast("decimal(38,2)").alias("total_amount"),
        F.explode(F.sequence(begin, end, F.expr("interval 1 month"))).alias("month"),
    ).select("incident_month", F.months_between("month", "incident_month").cast("int").alias("lag_months"),
             "claims", "total_amount")


# ---------------------------------------------------------------- reference SQL

_ORDER = ", ".join(f"{name} DESC NULLS LAST" for name, _ in CLAIM_COLUMNS)

# The newest row of every case; exact copies count as one version.
CURRENT_CLAIMS_SQL = f"""
SELECT * EXCLUDE (place) FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY case_number) AS versions,
         row_number() OVER (PARTITION BY case_number ORDER BY report_ts DESC NULLS LAST, {_ORDER}) AS place
  FROM (SELECT DISTINCT * FROM insurance_claims))
WHERE place = 1
"""

_NUMBERS = ("bigint", "int", "double")

# Each version of a case beside the one before it, column by column.
CLAIM_CHANGE_LOG_SQL = f"""
WITH versions AS (
  SELECT *, row_number() OVER w AS version, LAG(v) OVER w AS old
  FROM (SELECT *, v FROM (SELECT DISTINCT * FROM insurance_claims) AS v)
  WINDOW w AS (PARTITION BY case_number ORDER BY report_ts NULLS FIRST, {', '.join(f'{c} NULLS FIRST' for c, _ in CLAIM_COLUMNS)}))
""" + "\nUNION ALL\n".join(
    f"SELECT case_number, CAST(version AS INTEGER) AS version, report_ts AS changed_at, '{c}' AS column_name, "
    + (f"CAST(old.{c} AS DOUBLE) AS old_number, CAST({c} AS DOUBLE) AS new_number, NULL::VARCHAR AS old_text, NULL::VARCHAR AS new_text "
       if kind in _NUMBERS else
       f"NULL::DOUBLE AS old_number, NULL::DOUBLE AS new_number, CAST(old.{c} AS VARCHAR) AS old_text, CAST({c} AS VARCHAR) AS new_text ")
    + f"FROM versions WHERE version > 1 AND {c} IS DISTINCT FROM old.{c}"
    for c, kind in CLAIM_COLUMNS if c not in ("case_number", "report_ts"))

_MONEY = "CASE WHEN isfinite({0}) THEN CAST({0} AS DECIMAL(28,2)) END"
_POSITIVE = "COALESCE(contains({0}, 'Y') OR contains(lower({0}), 'yes'), FALSE)"

# Every claim against the other claims of its policy.
POLICY_CLAIM_HISTORY_SQL = f"""
WITH c AS (
  SELECT case_number, policy_number, incident_date, {_POSITIVE.format('fraud_reported')} AS positive,
         {_MONEY.format('total_claim_amount')} AS amount
  FROM ({CURRENT_CLAIMS_SQL}))
SELECT c.case_number, c.policy_number, c.incident_date,
       COUNT(*) FILTER (WHERE o.incident_date = c.incident_date) - 1 AS same_day_claims,
       COUNT(*) FILTER (WHERE o.incident_date < c.incident_date) AS prior_claims,
       COUNT(*) FILTER (WHERE o.incident_date < c.incident_date AND o.positive) AS prior_positives,
       SUM(o.amount) FILTER (WHERE o.incident_date < c.incident_date) AS prior_amount,
       CAST(MIN(c.incident_date - o.incident_date) FILTER (WHERE o.incident_date < c.incident_date) AS INTEGER)
         AS days_since_prior
FROM c JOIN c AS o ON o.policy_number = c.policy_number
                  AND o.incident_date BETWEEN c.incident_date - {DAYS_BEFORE} AND c.incident_date
GROUP BY ALL
"""

# For every month, the newest version of each case among the rows reported by its end.
CLAIMS_DEVELOPMENT_SQL = f"""
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', MIN(report_ts)), date_trunc('month', MAX(report_ts)),
                                     INTERVAL 1 MONTH)) AS DATE) AS m
  FROM insurance_claims),
known AS (
  SELECT m, date_trunc('month', incident_date) AS incident_month, {_MONEY.format('total_claim_amount')} AS amount,
         row_number() OVER (PARTITION BY m, case_number ORDER BY report_ts DESC, {_ORDER}) AS place
  FROM months JOIN insurance_claims ON report_ts < m + INTERVAL 1 MONTH)
SELECT CAST(incident_month AS DATE) AS incident_month,
       CAST(datediff('month', incident_month, m) AS INTEGER) AS lag_months,
       COUNT(*) AS claims, SUM(amount) AS total_amount
FROM known WHERE place = 1 AND incident_month <= m
GROUP BY ALL
"""
