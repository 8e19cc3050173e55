"""One pass over a table that counts and sums for many results at once.

Every row adds to a few groups: to the value it has in each column whose
values are counted, and to each numeric column. The sums merge within tasks,
so only one row per value and per numeric column is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.expressions import money, pct, qcol
from claimlens.operators import categories, distributions, profile
from claimlens.operators.cleaning import complete_predicate
from claimlens.operators.roles import ColumnRoles, columns_by_type

WHOLE_TABLE, VALUE, NUMBER = "table", "value", "number"


def shared_sums(raw: DataFrame, roles: ColumnRoles) -> DataFrame:
    """``kind, column_name, value`` with ``rows``, ``kept`` (rows that cleaning keeps) and sums over kept rows.

    Values of the age, gender, group, fraud and categorical columns are counted
    as text; all numeric columns have the figures of ``profile.number_stats``;
    values of the group column also have the sum and the number of amounts.
    """
    counted = dict.fromkeys(c for c in (roles.age, roles.gender, roles.group, roles.fraud, *roles.categorical) if c)
    numbers = columns_by_type(raw.schema, "numeric")

    entries: list[tuple[str, str | None]] = []
    structs: list[Column] = []

    def add(kind: str, column: str | None = None, value: Column | None = None, x: Column | None = None,
            whole: Column | None = None, amount: Column | None = None) -> None:
        fields = {"value": (value, "string"), "x": (x, "double"), "whole": (whole, "bigint"), "amount": (amount, "decimal(28,2)")}
        structs.append(F.struct(F.lit(len(entries)).alias("entry"), *(
            (F.lit(None) if c is None else c).cast(data_type).alias(name) for name, (c, data_type) in fields.items())))
        entries.append((kind, column))

    add(WHOLE_TABLE)
    for c in counted:
        add(VALUE, c, qcol(c), amount=money(qcol(roles.amount)) if roles.amount and c == roles.group else None)
    first_number = len(entries)
    for c in numbers:
        add(NUMBER, c, x=qcol(c), whole=profile.whole_number(raw, c))
    rows = raw.select(complete_predicate(roles.critical).alias("keeps"), F.inline(F.array(*structs)))
    amount = F.when(F.col("keeps"), F.col("amount"))
    sums = rows.where(F.col("keeps") | (F.col("entry") < first_number)).groupBy("entry", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("keeps").alias("kept"),
        F.sum(amount).cast("decimal(38,2)").alias("total_amount"), F.count(amount).alias("amounts"),
        *profile.number_stats())
    names = [F.array(*(F.lit(names[i]) for names in entries))[F.col("entry")].alias(name)
             for i, name in enumerate(("kind", "column_name"))]
    return sums.select(*names, "*").drop("entry")


@dataclass
class SharedResults:
    """Results of a report, each computed from the ``sums`` of one pass over ``raw``."""

    raw: DataFrame
    roles: ColumnRoles
    sums: DataFrame

    def _values(self, column: str, rows: str = "rows") -> DataFrame:
        """The values of a column in its own type, with the number of rows that have each."""
        return self.sums.where((F.col("kind") == VALUE) & (F.col("column_name") == column) & (F.col(rows) > 0)).select(
            F.col("value").cast(self.raw.schema[column].dataType).alias(column), F.col(rows).alias("row_weight"))

    def dataset_shape(self) -> DataFrame:
        return self.sums.where(F.col("kind") == WHOLE_TABLE).select(
            F.col("rows").alias("row_count"), F.lit(len(self.raw.columns)).alias("column_count"))

    def age_summary(self) -> DataFrame:
        return distributions.age_summary(self._values(self.roles.age), self.roles.age, weight="row_weight")

    def age_histogram(self) -> DataFrame:
        return distributions.histogram(self._values(self.roles.age), self.roles.age, weight="row_weight")

    def age_band_counts(self) -> DataFrame:
        return distributions.band_counts(self._values(self.roles.age), self.roles.age, weight="row_weight")

    def gender_share(self) -> DataFrame:
        return distributions.gender_share(self._values(self.roles.gender), self.roles.gender, weight="row_weight")

    def cleaning_audit(self) -> DataFrame:
        removed = F.col("rows") - F.col("kept")
        return self.sums.where(F.col("kind") == WHOLE_TABLE).select(
            F.col("rows").alias("rows_before"), F.col("kept").alias("rows_after"), removed.alias("rows_removed"),
            pct(removed, F.col("rows")).alias("removed_pct"))

    def _numbers(self) -> DataFrame:
        return self.sums.where(F.col("kind") == NUMBER).select("column_name", "n", "mean", "stddev", "min", "max")

    def numeric_profile(self) -> DataFrame:
        found = self._numbers().where(F.col("column_name").isin(self.roles.numeric) & (F.col("n") > 0)).drop("n")
        return profile.in_schema_order(found, self.roles.numeric)

    def top_categories(self) -> DataFrame:
        return categories.most_frequent(self.sums.where(
            (F.col("kind") == VALUE) & F.col("column_name").isin(self.roles.categorical) & (F.col("kept") > 0)).select(
            "column_name", "value", F.col("kept").alias("n")))

    def fraud_share(self) -> DataFrame:
        return distributions.fraud_share(self._values(self.roles.fraud, "kept"), self.roles.fraud, weight="row_weight")

    def category_amounts(self) -> DataFrame:
        return categories.average_amounts(self.sums.where(
            (F.col("kind") == VALUE) & (F.col("column_name") == self.roles.group) & F.col("value").isNotNull() & (F.col("kept") > 0)
        ).select(F.col("value").alias("category"), F.col("kept").alias("n"), "total_amount", "amounts"))

    def claims_summary_stats(self, cleaned: DataFrame) -> DataFrame:
        """Text columns are summarised in a pass of their own; their smallest and largest values need one."""
        return profile.complete_summary(cleaned, self._numbers())
