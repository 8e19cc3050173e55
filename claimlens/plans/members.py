"""Jobs over the health-insurance member table (``member_charges``).

The table has a different layout from the claims extract: it has no fraud,
claim, amount, state or type column, so cleaning keeps every row and the
grouped-amount result needs its columns named explicitly (region, charges).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import categories, cleaning, distributions, profile
from claimlens.tables import MEMBERS, load_table

MEMBER_GROUP = "region"
MEMBER_AMOUNT = "charges"


def load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member table after cleaning (which keeps every row: no critical columns)."""
    return cleaning.drop_incomplete(load_table(spark, data_dir, MEMBERS))


def member_charges_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: members, average and total yearly charges in cents."""
    return categories.category_amounts(load_members(spark, data_dir), MEMBER_GROUP, MEMBER_AMOUNT)


def member_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, stddev, min and max of the member table's numeric columns."""
    return profile.numeric_profile(load_members(spark, data_dir))


def member_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of members per sex value as keyed in."""
    return distributions.gender_share(load_members(spark, data_dir))


def member_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent values of each text column of the member table."""
    return categories.top_categories(load_members(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

MEMBER_NUMERIC_COLUMNS = ("member_id", "age", "bmi", "children", "charges")
MEMBER_TEXT_COLUMNS = ("sex", "smoker", "region")


def _shift(c: str) -> str:
    return f"COALESCE((SELECT AVG({c}::DOUBLE) FROM member_charges WHERE NOT isnan({c}::DOUBLE)), 0)"


MEMBER_CHARGES_BY_REGION_SQL = (
    "WITH g AS (SELECT region AS category, COUNT(*) AS n, "
    "SUM(TRY_CAST(charges AS DECIMAL(18,2))) AS total, COUNT(TRY_CAST(charges AS DECIMAL(18,2))) AS amounts "
    "FROM member_charges WHERE region IS NOT NULL GROUP BY region)\n"
    "SELECT category, n, CASE WHEN amounts > 0 THEN CAST(CAST(sign(total) * "
    "((2 * abs(CAST(total * 100 AS HUGEINT)) + amounts) // (2 * amounts)) AS DECIMAL(38,0)) "
    "* 0.01 AS DECIMAL(38,2)) END AS avg_amount, CAST(total AS DECIMAL(38,2)) AS total_amount FROM g"
)

MEMBER_NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, AVG({c}::DOUBLE - {_shift(c)}) + {_shift(c)} AS mean, "
    f"STDDEV_SAMP({c}::DOUBLE - {_shift(c)}) AS stddev, MIN({c}::DOUBLE) AS min, MAX({c}::DOUBLE) AS max "
    f"FROM member_charges HAVING COUNT({c}) > 0"
    for c in MEMBER_NUMERIC_COLUMNS
)

MEMBER_GENDER_SHARE_SQL = (
    "WITH g AS (SELECT sex AS value, COUNT(*) AS n FROM member_charges GROUP BY sex)\n"
    "SELECT value, n, 100.0::DOUBLE * n / SUM(n) OVER () AS pct FROM g"
)

MEMBER_TOP_CATEGORIES_SQL = (
    "WITH pairs AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM member_charges"
                         for c in MEMBER_TEXT_COLUMNS)
    + "), counts AS (SELECT column_name, value, COUNT(*) AS n FROM pairs GROUP BY column_name, value), "
    "ranked AS (SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name "
    "ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank, value, n FROM counts)\n"
    "SELECT column_name, rank, value, n FROM ranked WHERE rank <= 10"
)
