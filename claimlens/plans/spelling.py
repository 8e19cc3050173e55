"""One spelling for every text value of the claims, so groups do not split over case and white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.functions.expressions import qcol
from claimlens.operators.roles import columns_by_type
from claimlens.plans.claims import CLAIM_COLUMNS, load_claims
from claimlens.workspace import guard_output, output_path

REPLACED = "value string, replacement string, row_count bigint"


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r\n"))


def replaced_spellings(table: DataFrame, columns: list[str]) -> DataFrame:
    """Every value that gets another spelling: ``column_name, value, replacement, row_count``.

    Values that are equal once trimmed and in lower case share the trimmed
    spelling that most rows have, or the first of them by code point.
    """
    values = table.select(F.inline(F.array(*(
        F.struct(F.lit(c).alias("column_name"), qcol(c).alias("value")) for c in columns)))).where("value is not null")
    counted = values.groupBy("column_name", "value").agg(F.count("*").alias("row_count")).select(
        "*", _trimmed(F.col("value")).alias("spelling")).withColumn("meaning", F.lower("spelling"))
    same = Window.partitionBy("column_name", "meaning")
    usual = F.first("spelling").over(same.orderBy(F.desc("rows_so_spelled"), "spelling"))
    return counted.repartition("column_name", "meaning").withColumn(
        "rows_so_spelled", F.sum("row_count").over(Window.partitionBy("column_name", "meaning", "spelling"))
    ).withColumn("replacement", usual).where("value != replacement").select(
        "column_name", "value", "replacement", "row_count")


def standardised_claims(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the claims with one spelling per text value, and a report of what was replaced.

    ``<output>/replaced`` lists every replaced spelling and ``<output>/claims``
    holds the table, which is returned; both replace earlier output. Each
    column is joined with its own part of the list, whose size Spark knows
    from its files: it is broadcast only if that is small.
    """
    output = output or output_path(spark, "standardised_claims")
    replaced, target = (guard_output(spark, f"{output}/{name}", data_dir) for name in ("replaced", "claims"))
    claims = load_claims(spark, data_dir)
    texts = columns_by_type(claims.schema, "string", None)
    replaced_spellings(claims, texts).write.mode("overwrite").partitionBy("column_name").parquet(replaced)
    listed = spark.read.schema(REPLACED + ", column_name string").parquet(replaced)
    affected = {row["column_name"] for row in listed.select("column_name").distinct().collect()}
    result = claims
    for name in texts:
        if name in affected:
            spellings = spark.read.schema(REPLACED).parquet(f"{replaced}/column_name={name}").select(
                F.col("value").alias("__value"), F.col("replacement").alias("__replacement"))
            result = result.join(spellings, qcol(name) == F.col("__value"), "left").withColumn(
                name, F.coalesce("__replacement", qcol(name))).drop("__value", "__replacement")
    result.write.mode("overwrite").parquet(target)
    return spark.read.schema(claims.schema).parquet(target)


# ---------------------------------------------------------------- reference SQL

def _spelled(name: str) -> str:
    """The usual spelling of one column: most rows first, then code point order."""
    text = f"trim({name}, ' ' || chr(9) || chr(10) || chr(13))"
    return f"""{name}_spelling AS (
  SELECT meaning, arg_min(spelling, (-n, spelling)) AS usual
  FROM (SELECT lower({text}) AS meaning, {text} AS spelling, COUNT(*) AS n
        FROM insurance_claims WHERE {name} IS NOT NULL GROUP BY ALL)
  GROUP BY meaning)"""


def _standardised_sql() -> str:
    texts = [name for name, kind in CLAIM_COLUMNS if kind == "string"]
    columns = [f"{name}_spelling.usual AS {name}" if name in texts else f"c.{name}" for name, _ in CLAIM_COLUMNS]
    joins = [f"LEFT JOIN {name}_spelling ON {name}_spelling.meaning = "
             f"lower(trim(c.{name}, ' ' || chr(9) || chr(10) || chr(13)))" for name in texts]
    return (f"WITH {', '.join(map(_spelled, texts))}\nSELECT {', '.join(columns)}\nFROM insurance_claims AS c\n"
            + "\n".join(joins))


# Every text value replaced by the usual spelling of its trimmed lower-case form.
STANDARDISED_CLAIMS_SQL = _standardised_sql()
