"""Jobs over the raw claims extract (``insurance_claims``).

Each job takes ``(spark, data_dir)``, reads the table from ``data_dir`` and
returns a DataFrame. Results on the raw table (shape, schema, age, gender)
come before cleaning; the others run on the cleaned table, which keeps the
rows whose five critical columns are all non-null.

Beside each job is reference SQL stating the same result over the same
tables (DuckDB dialect, tables as views under their names), used by the
tests to check the Spark plans.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimlens.operators import approx, categories, cleaning, distributions, profile, roles, sampling
from claimlens.operators.roles import (
    CATEGORICAL_LIMIT,
    CRITICAL_KEYWORDS,
    CRITICAL_LIMIT,
    NUMERIC_LIMIT,
    column_roles as roles_table,
    resolve_roles,
)
from claimlens.sources.csv_files import read_summary, write_summary
from claimlens.tables import CLAIMS, load_table
from claimlens.workspace import guard_output, output_path

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def load_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, CLAIMS)


def load_cleaned_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(load_claims(spark, data_dir))


def _sample_key(df: DataFrame) -> str:
    """The sampling key: the first column, the claim's case number."""
    return df.columns[0]


# ---------------------------------------------------------------- raw table

def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw extract; fails when it has no rows."""
    return profile.dataset_shape(load_claims(spark, data_dir))


def schema_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first fifteen columns of the raw extract with their Spark SQL types."""
    return profile.schema_overview(spark, load_claims(spark, data_dir))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns play each report role, resolved from names and types."""
    return roles_table(spark, load_claims(spark, data_dir))


def age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median, min and max of customer age on the raw extract."""
    return distributions.age_summary(load_claims(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of raw customer ages."""
    return distributions.histogram(load_claims(spark, data_dir))


def age_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per customer age band and each band's share."""
    return distributions.band_counts(load_claims(spark, data_dir))


def gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of raw rows per insured_sex value as keyed in."""
    return distributions.gender_share(load_claims(spark, data_dir))


def column_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: nulls, '?' placeholders and NaN values."""
    return cleaning.column_null_audit(load_claims(spark, data_dir))


def preview_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three raw rows in a fixed order (case number, then every column)."""
    df = load_claims(spark, data_dir)
    return sampling.preview(df, order_by=[_sample_key(df)])


def select_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract's critical columns, chosen by name as cleaning chooses them."""
    df = load_claims(spark, data_dir)
    return roles.select_by_name(df, CRITICAL_KEYWORDS, limit=CRITICAL_LIMIT)


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned claims' first eight numeric columns, chosen by type."""
    return roles.select_by_type(load_cleaned_claims(spark, data_dir), "numeric", NUMERIC_LIMIT)


def approx_age_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median age of the raw extract (rank error well under 1%)."""
    return approx.approx_median(load_claims(spark, data_dir))


# ---------------------------------------------------------------- cleaning

def cleaned_claims(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the cleaned claims (replacing earlier output) and return them.

    The returned DataFrame reads the written table, so later work starts
    from it rather than from the raw extract's lineage.
    """
    target = guard_output(spark, output or output_path(spark, "cleaned_claims"), data_dir)
    load_cleaned_claims(spark, data_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw rows cleaning removes, from one conditional aggregate."""
    return cleaning.cleaning_audit(load_claims(spark, data_dir))


# ---------------------------------------------------------------- cleaned table

def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, stddev, min, max of the first eight numeric cleaned columns."""
    return profile.numeric_profile(load_cleaned_claims(spark, data_dir))


def numeric_profile_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, stddev, min, max of every numeric cleaned column."""
    return profile.numeric_profile(load_cleaned_claims(spark, data_dir), limit=None)


def numeric_profile_by_fraud_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric profile of the cleaned claims per fraud label (null a label)."""
    df = load_cleaned_claims(spark, data_dir)
    fraud = resolve_roles(df.schema).fraud
    return profile.numeric_profile_by(df, fraud, group_alias="fraud_value")


def numeric_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each pair of the first eight numeric cleaned columns."""
    return profile.pair_correlations(load_cleaned_claims(spark, data_dir))


def claims_of_size(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """A repeatable sample of exactly ``n`` cleaned claims."""
    return sampling.sample_of_size(load_cleaned_claims(spark, data_dir), n, "case_number", SAMPLE_SEED)


def query_cleaned_claims(spark: SparkSession, data_dir: str, sql: str, parameters: dict[str, object]) -> DataFrame:
    """Run any SQL over the cleaned claims, which it knows as ``insurance_data``.

    ``:name`` in the SQL stands for the value of ``parameters`` with that name,
    never for SQL text; one without a value raises an error.
    """
    load_cleaned_claims(spark, data_dir).createOrReplaceTempView("insurance_data")
    return spark.sql(sql, args=parameters)


CITY_CLAIMS_QUERY = """SELECT auto_make, incident_severity, COUNT(*) AS claims, MAX(total_claim_amount) AS highest_amount
FROM insurance_data WHERE incident_city = :city AND incident_date >= :since GROUP BY auto_make, incident_severity"""


def city_claims(spark: SparkSession, data_dir: str, city: str = "Saint-Éloi-des-Prés",
                since: date = date(2024, 1, 1)) -> DataFrame:
    """The cleaned claims of one city since a day, by make and severity, as an analyst's query gives them."""
    return query_cleaned_claims(spark, data_dir, CITY_CLAIMS_QUERY, {"city": city, "since": since})


def claims_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of every numeric and text cleaned column."""
    return profile.summary_stats(load_cleaned_claims(spark, data_dir))


def describe_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Save Spark's describe() of the cleaned claims as CSV, one column per input column."""
    target = guard_output(spark, output or output_path(spark, "describe_table"), data_dir)
    described = profile.describe_table(load_cleaned_claims(spark, data_dir))
    write_summary(described, target)
    return read_summary(spark, target, described.schema)


def fraud_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned claims per fraud label, flagging labels that mean fraud."""
    return distributions.fraud_share(load_cleaned_claims(spark, data_dir))


def fraud_by_car_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per vehicle make of the cleaned claims."""
    return distributions.positive_rate_by(load_cleaned_claims(spark, data_dir), "auto_make")


def age_band_fraud_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per customer age band of the cleaned claims."""
    return distributions.band_positive_rate(load_cleaned_claims(spark, data_dir))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histograms of every numeric cleaned column."""
    df = load_cleaned_claims(spark, data_dir)
    return distributions.histograms(df, profile.numeric_columns(df, limit=None))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent values of the first four text cleaned columns."""
    return categories.top_categories(load_cleaned_claims(spark, data_dir))


def top_categories_all_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent values of every text cleaned column."""
    return categories.top_categories(load_cleaned_claims(spark, data_dir), limit=None)


def category_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy state: cleaned claims, average and total claim amount in cents."""
    return categories.category_amounts(load_cleaned_claims(spark, data_dir))


def claim_amounts_by_incident_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident type: cleaned claims, average and total claim amount in cents."""
    return categories.category_amounts(load_cleaned_claims(spark, data_dir), group="incident_type")


def sample_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable ten-percent sample of the cleaned claims keyed on the case number."""
    df = load_cleaned_claims(spark, data_dir)
    return sampling.keyed_sample(df, _sample_key(df), SAMPLE_FRACTION, SAMPLE_SEED)


def scatter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter-plot points of the first four numeric columns from the repeatable sample."""
    return sampling.scatter_pairs(sample_claims(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the first eight numeric cleaned columns."""
    return approx.approx_quantiles(load_cleaned_claims(spark, data_dir))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct non-null values of every cleaned column."""
    return approx.approx_distinct(load_cleaned_claims(spark, data_dir))


def approx_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values holding at least 1% of the cleaned rows in each text column, with counts."""
    return categories.approx_top_categories(load_cleaned_claims(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
#
# The claims schema, in order, as the reference SQL needs it written out.

CLAIM_COLUMNS: tuple[tuple[str, str], ...] = (
    ("case_number", "bigint"), ("months_as_customer", "int"), ("age", "int"),
    ("policy_number", "bigint"), ("policy_bind_date", "date"), ("policy_state", "string"),
    ("policy_csl", "string"), ("policy_deductable", "int"), ("policy_annual_premium", "double"),
    ("umbrella_limit", "bigint"), ("insured_zip", "int"), ("insured_sex", "string"),
    ("insured_education_level", "string"), ("insured_occupation", "string"),
    ("insured_hobbies", "string"), ("insured_relationship", "string"),
    ("capital_gains", "int"), ("capital_loss", "int"), ("incident_date", "date"),
    ("incident_type", "string"), ("collision_type", "string"), ("incident_severity", "string"),
    ("authorities_contacted", "string"), ("incident_state", "string"),
    ("incident_city", "string"), ("incident_location", "string"),
    ("incident_hour_of_the_day", "int"), ("number_of_vehicles_involved", "int"),
    ("property_damage", "string"), ("bodily_injuries", "int"), ("witnesses", "int"),
    ("police_report_available", "string"), ("total_claim_amount", "double"),
    ("injury_claim", "int"), ("property_claim", "int"), ("vehicle_claim", "int"),
    ("auto_make", "string"), ("auto_model", "string"), ("auto_year", "int"),
    ("fraud_reported", "string"), ("report_ts", "timestamp_ntz"),
)
_NUMERIC_TYPES = ("bigint", "int", "double")
NUMERIC_CLAIM_COLUMNS = [c for c, t in CLAIM_COLUMNS if t in _NUMERIC_TYPES]
STRING_CLAIM_COLUMNS = [c for c, t in CLAIM_COLUMNS if t == "string"]
CRITICAL_CLAIM_COLUMNS = ["policy_state", "incident_type", "collision_type", "incident_state",
                          "total_claim_amount"]

CLEANED_CTE = (
    "cleaned AS (SELECT * FROM insurance_claims WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in CRITICAL_CLAIM_COLUMNS) + ")"
)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in CRITICAL_CLAIM_COLUMNS)
_POSITIVE = "COALESCE(contains({0}, 'Y') OR contains(lower({0}), 'yes'), false)"
_BANDS = ("CASE WHEN age > 0 AND age <= 25 THEN '<25' WHEN age > 25 AND age <= 35 THEN '25-35' "
          "WHEN age > 35 AND age <= 45 THEN '35-45' WHEN age > 45 AND age <= 55 THEN '45-55' "
          "WHEN age > 55 AND age <= 100 THEN '55+' END")
_BAND_LABELS = "(VALUES ('<25', 0), ('25-35', 1), ('35-45', 2), ('45-55', 3), ('55+', 4)) AS b(band, ord)"


def _shift(c: str, source: str) -> str:
    """Average of a column's non-NaN values, subtracted before moments to keep them accurate."""
    return f"COALESCE((SELECT AVG({c}::DOUBLE) FROM {source} WHERE NOT isnan({c}::DOUBLE)), 0)"


def _profile_sql(columns, source: str, group: str | None = None) -> str:
    key = f"{group} AS fraud_value, " if group else ""
    tail = f" GROUP BY {group}" if group else ""
    n = "COUNT({c}) AS n, " if group else ""
    parts = []
    for c in columns:
        sh = _shift(c, source)
        parts.append(
            f"SELECT {key}'{c}' AS column_name, " + n.format(c=c)
            + f"AVG({c}::DOUBLE - {sh}) + {sh} AS mean, STDDEV_SAMP({c}::DOUBLE - {sh}) AS stddev, "
            f"MIN({c}::DOUBLE) AS min, MAX({c}::DOUBLE) AS max FROM {source}{tail} HAVING COUNT({c}) > 0")
    return "\nUNION ALL\n".join(parts)


def _top_sql(columns, k: int = 10) -> str:
    pairs = "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {c} AS value FROM cleaned" for c in columns)
    return (
        f"WITH {CLEANED_CTE}, pairs AS ({pairs}),\n"
        "counts AS (SELECT column_name, value, COUNT(*) AS n FROM pairs GROUP BY column_name, value),\n"
        "ranked AS (SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name "
        "ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank, value, n FROM counts)\n"
        f"SELECT column_name, rank, value, n FROM ranked WHERE rank <= {k}"
    )


def _amounts_sql(group: str) -> str:
    return (
        f"WITH {CLEANED_CTE}, g AS (SELECT {group} AS category, COUNT(*) AS n, "
        "SUM(TRY_CAST(total_claim_amount AS DECIMAL(18,2))) AS total, "
        "COUNT(TRY_CAST(total_claim_amount AS DECIMAL(18,2))) AS amounts "
        f"FROM cleaned WHERE {group} IS NOT NULL GROUP BY {group})\n"
        "SELECT category, n, CASE WHEN amounts > 0 THEN CAST(CAST(sign(total) * "
        "((2 * abs(CAST(total * 100 AS HUGEINT)) + amounts) // (2 * amounts)) AS DECIMAL(38,0)) "
        "* 0.01 AS DECIMAL(38,2)) END AS avg_amount, CAST(total AS DECIMAL(38,2)) AS total_amount FROM g"
    )


def _histogram_sql(columns, source: str, bins: int = 30) -> str:
    values = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS x "
        f"FROM {source}" for c in columns)
    names = ", ".join(f"('{c}')" for c in columns)
    return (
        f"vals AS ({values}),\n"
        f"cols AS (SELECT * FROM (VALUES {names}) AS t(column_name)),\n"
        "raw AS (SELECT c.column_name, MIN(v.x) AS lo0, MAX(v.x) AS hi0 FROM cols c "
        "LEFT JOIN vals v ON v.column_name = c.column_name AND v.x IS NOT NULL GROUP BY c.column_name),\n"
        "edges AS (SELECT column_name, CASE WHEN lo0 IS NULL THEN 0.0 WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, "
        "CASE WHEN hi0 IS NULL THEN 1.0 WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM raw),\n"
        f"g1 AS (SELECT v.column_name, v.x, e.lo, e.hi, (e.hi - e.lo) / {bins}.0 AS step, "
        f"LEAST(CAST(floor((v.x - e.lo) / (e.hi - e.lo) * {bins}.0) AS INTEGER), {bins - 1}) AS k "
        "FROM vals v JOIN edges e USING (column_name) WHERE v.x IS NOT NULL),\n"
        f"g2 AS (SELECT *, CASE WHEN x < (CASE WHEN k = {bins} THEN hi ELSE k * step + lo END) THEN k - 1 ELSE k END AS k2 FROM g1),\n"
        f"g3 AS (SELECT column_name, CASE WHEN k2 <> {bins - 1} AND x >= (CASE WHEN k2 + 1 = {bins} THEN hi "
        "ELSE (k2 + 1) * step + lo END) THEN k2 + 1 ELSE k2 END AS bin FROM g2),\n"
        "counts AS (SELECT column_name, bin, COUNT(*) AS n FROM g3 GROUP BY column_name, bin),\n"
        f"grid AS (SELECT column_name, lo, hi, (hi - lo) / {bins}.0 AS step, CAST(i AS INTEGER) AS bin "
        f"FROM edges, range(0, {bins}) AS r(i))\n"
        "SELECT grid.column_name, grid.bin, grid.bin * step + lo AS lower, "
        f"CASE WHEN grid.bin + 1 = {bins} THEN hi ELSE (grid.bin + 1) * step + lo END AS upper, "
        "CAST(COALESCE(counts.n, 0) AS BIGINT) AS n FROM grid LEFT JOIN counts USING (column_name, bin)"
    )


def _corr_sql(columns) -> str:
    parts = []
    for a, b in combinations(columns, 2):
        sa, sb = _shift(a, "cleaned"), _shift(b, "cleaned")
        pa = f"CASE WHEN {b} IS NOT NULL THEN {a}::DOUBLE - {sa} END"
        pb = f"CASE WHEN {a} IS NOT NULL THEN {b}::DOUBLE - {sb} END"
        parts.append(
            f"SELECT '{a}' AS x_column, '{b}' AS y_column, COUNT({pa}) AS n, "
            f"CASE WHEN COUNT({pa}) < 2 OR MIN({pa}) = MAX({pa}) OR MIN({pb}) = MAX({pb}) THEN NULL "
            f"ELSE CORR({pa}, {pb}) END AS correlation FROM cleaned")
    return f"WITH {CLEANED_CTE}\n" + "\nUNION ALL\n".join(parts)


CLEANED_CLAIMS_SQL = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

CLEANING_AUDIT_SQL = (
    "SELECT COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE " + _COMPLETE + ") AS rows_after, "
    "COUNT(*) - COUNT(*) FILTER (WHERE " + _COMPLETE + ") AS rows_removed, "
    "CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0::DOUBLE * (COUNT(*) - COUNT(*) FILTER (WHERE "
    + _COMPLETE + ")) / COUNT(*) END AS removed_pct FROM insurance_claims"
)

NUMERIC_PROFILE_SQL = f"WITH {CLEANED_CTE}\n" + _profile_sql(NUMERIC_CLAIM_COLUMNS[:NUMERIC_LIMIT], "cleaned")

NUMERIC_PROFILE_ALL_COLUMNS_SQL = f"WITH {CLEANED_CTE}\n" + _profile_sql(NUMERIC_CLAIM_COLUMNS, "cleaned")

NUMERIC_PROFILE_BY_FRAUD_LABEL_SQL = f"WITH {CLEANED_CTE}\n" + _profile_sql(
    NUMERIC_CLAIM_COLUMNS[:NUMERIC_LIMIT], "cleaned", group="fraud_reported")

FRAUD_SHARE_SQL = (
    f"WITH {CLEANED_CTE}, g AS (SELECT fraud_reported AS value, COUNT(*) AS n FROM cleaned "
    "GROUP BY fraud_reported)\n"
    "SELECT value, n, 100.0::DOUBLE * n / SUM(n) OVER () AS pct, "
    + _POSITIVE.format("value") + " AS is_positive, CAST(SUM(n) OVER () AS BIGINT) AS total FROM g"
)

CATEGORY_AMOUNTS_SQL = _amounts_sql("policy_state")

CLAIM_AMOUNTS_BY_INCIDENT_TYPE_SQL = _amounts_sql("incident_type")

TOP_CATEGORIES_SQL = _top_sql(STRING_CLAIM_COLUMNS[:CATEGORICAL_LIMIT])

TOP_CATEGORIES_ALL_STRINGS_SQL = _top_sql(STRING_CLAIM_COLUMNS)

CITY_CLAIMS_SQL = (
    f"WITH {CLEANED_CTE} SELECT auto_make, incident_severity, COUNT(*) AS claims, "
    "MAX(total_claim_amount) AS highest_amount FROM cleaned WHERE incident_city = 'Saint-Éloi-des-Prés' "
    "AND incident_date >= DATE '2024-01-01' GROUP BY auto_make, incident_severity"
)

CLAIMS_OF_SIZE_SQL = (
    f"WITH {CLEANED_CTE} SELECT * FROM cleaned ORDER BY "
    "('0x' || substr(md5('42:' || CAST(case_number AS VARCHAR)), 1, 8))::BIGINT, "
    "COLUMNS(*) NULLS FIRST LIMIT 1000"
)

SAMPLE_CLAIMS_SQL = (
    f"WITH {CLEANED_CTE} SELECT * FROM cleaned WHERE "
    "('0x' || substr(md5('42:' || CAST(case_number AS VARCHAR)), 1, 8))::BIGINT < 0.1 * 4294967296"
)

SCATTER_PAIRS_SQL = (
    f"WITH {CLEANED_CTE}, s AS (SELECT * FROM cleaned WHERE "
    "('0x' || substr(md5('42:' || CAST(case_number AS VARCHAR)), 1, 8))::BIGINT < 0.1 * 4294967296)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS x_column, '{b}' AS y_column, {a}::DOUBLE AS x, {b}::DOUBLE AS y FROM s "
        f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
        for a, b in [("case_number", "months_as_customer"), ("case_number", "age"),
                     ("months_as_customer", "age"), ("age", "policy_number")])
)

FRAUD_BY_CAR_TYPE_SQL = (
    f"WITH {CLEANED_CTE} SELECT auto_make, COUNT(*) AS n, "
    f"COUNT(*) FILTER (WHERE {_POSITIVE.format('fraud_reported')}) AS positives, "
    f"100.0::DOUBLE * COUNT(*) FILTER (WHERE {_POSITIVE.format('fraud_reported')}) / COUNT(*) AS positive_pct "
    "FROM cleaned GROUP BY auto_make"
)

AGE_BAND_FRAUD_SHARE_SQL = (
    f"WITH {CLEANED_CTE}, c AS (SELECT {_BANDS} AS band, {_POSITIVE.format('fraud_reported')} AS pos "
    "FROM cleaned), g AS (SELECT band, COUNT(*) AS n, COUNT(*) FILTER (WHERE pos) AS positives "
    "FROM c WHERE band IS NOT NULL GROUP BY band)\n"
    "SELECT b.band, CAST(COALESCE(n, 0) AS BIGINT) AS n, CAST(COALESCE(positives, 0) AS BIGINT) AS positives, "
    f"CASE WHEN COALESCE(n, 0) = 0 THEN NULL ELSE 100.0::DOUBLE * positives / n END AS positive_pct "
    f"FROM {_BAND_LABELS} LEFT JOIN g USING (band) ORDER BY ord"
)

NUMERIC_HISTOGRAMS_SQL = f"WITH {CLEANED_CTE},\n" + _histogram_sql(NUMERIC_CLAIM_COLUMNS, "cleaned")

AGE_HISTOGRAM_SQL = (
    "WITH h AS (WITH " + _histogram_sql(["age"], "insurance_claims") + ")\n"
    "SELECT bin, lower, upper, n FROM h"
)

NUMERIC_PAIR_CORRELATIONS_SQL = _corr_sql(NUMERIC_CLAIM_COLUMNS[:NUMERIC_LIMIT])

DATASET_SHAPE_SQL = f"SELECT COUNT(*) AS row_count, CAST({len(CLAIM_COLUMNS)} AS INTEGER) AS column_count FROM insurance_claims"

AGE_SUMMARY_SQL = (
    "SELECT AVG(age::DOUBLE) AS mean, MEDIAN(age)::DOUBLE AS median, MIN(age) AS min, MAX(age) AS max "
    "FROM insurance_claims"
)

AGE_BAND_COUNTS_SQL = (
    f"WITH g AS (SELECT {_BANDS} AS band, COUNT(*) AS n FROM insurance_claims GROUP BY 1)\n"
    "SELECT b.band, CAST(COALESCE(n, 0) AS BIGINT) AS n, "
    "CASE WHEN SUM(COALESCE(n, 0)) OVER () = 0 THEN NULL ELSE 100.0::DOUBLE * COALESCE(n, 0) / SUM(COALESCE(n, 0)) OVER () END AS pct "
    f"FROM {_BAND_LABELS} LEFT JOIN g ON g.band = b.band ORDER BY ord"
)

GENDER_SHARE_SQL = (
    "WITH g AS (SELECT insured_sex AS value, COUNT(*) AS n FROM insurance_claims GROUP BY insured_sex)\n"
    "SELECT value, n, 100.0::DOUBLE * n / SUM(n) OVER () AS pct FROM g"
)

COLUMN_NULL_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS null_count, "
    + (f"COUNT(*) FILTER (WHERE {c} = '?')" if t == "string" else "CAST(0 AS BIGINT)") + " AS question_marks, "
    + (f"COUNT(*) FILTER (WHERE isnan({c}))" if t == "double" else "CAST(0 AS BIGINT)") + " AS nan_count "
    "FROM insurance_claims"
    for c, t in CLAIM_COLUMNS
)

PREVIEW_CLAIMS_SQL = (
    "SELECT * FROM insurance_claims ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c, _ in CLAIM_COLUMNS) + " LIMIT 3"
)

SCHEMA_OVERVIEW_SQL = (
    "SELECT * FROM (VALUES "
    + ", ".join(f"({i + 1}, '{c}', '{t}')" for i, (c, t) in enumerate(CLAIM_COLUMNS[:15]))
    + ") AS t(position, column_name, data_type)"
)

_ROLE_ROWS = (
    [("age", 1, "age"), ("gender", 1, "insured_sex")]
    + [("critical", i + 1, c) for i, c in enumerate(CRITICAL_CLAIM_COLUMNS)]
    + [("numeric", i + 1, c) for i, c in enumerate(NUMERIC_CLAIM_COLUMNS[:NUMERIC_LIMIT])]
    + [("scatter", i + 1, c) for i, c in enumerate(NUMERIC_CLAIM_COLUMNS[:4])]
    + [("categorical", i + 1, c) for i, c in enumerate(STRING_CLAIM_COLUMNS[:CATEGORICAL_LIMIT])]
    + [("fraud", 1, "fraud_reported"), ("amount", 1, "total_claim_amount"), ("group", 1, "policy_state")]
)
SELECT_BY_NAME_SQL = "SELECT " + ", ".join(CRITICAL_CLAIM_COLUMNS) + " FROM insurance_claims"

SELECT_BY_TYPE_SQL = (f"WITH {CLEANED_CTE} SELECT " + ", ".join(NUMERIC_CLAIM_COLUMNS[:NUMERIC_LIMIT])
                      + " FROM cleaned")

COLUMN_ROLES_SQL = (
    "SELECT role, CAST(rank AS INTEGER) AS rank, column_name FROM (VALUES "
    + ", ".join(f"('{r}', {k}, '{c}')" for r, k, c in _ROLE_ROWS)
    + ") AS t(role, rank, column_name)"
)


def _summary_sql() -> str:
    parts = []
    for c, t in CLAIM_COLUMNS:
        if t in _NUMERIC_TYPES:
            sh = _shift(c, "cleaned")
            parts.append(
                f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}::DOUBLE - {sh}) + {sh} AS mean, "
                f"STDDEV_SAMP({c}::DOUBLE - {sh}) AS stddev, MIN({c}::DOUBLE) AS min_number, "
                f"MAX({c}::DOUBLE) AS max_number, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM cleaned")
        elif t == "string":
            num = f"TRY_CAST(trim({c}) AS DOUBLE)"
            parts.append(
                f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({num}) AS mean, "
                f"STDDEV_SAMP({num}) AS stddev, NULL::DOUBLE AS min_number, NULL::DOUBLE AS max_number, "
                f"MIN({c}) AS min_text, MAX({c}) AS max_text FROM cleaned")
    return f"WITH {CLEANED_CTE}\n" + "\nUNION ALL\n".join(parts)


CLAIMS_SUMMARY_STATS_SQL = _summary_sql()


def claim_schema() -> T.StructType:
    """The claims schema as a Spark struct, in table order."""
    names = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
             "string": T.StringType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType()}
    return T.StructType([T.StructField(c, names[t], True) for c, t in CLAIM_COLUMNS])
