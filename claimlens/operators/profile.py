"""Table-level profiles: shape, schema, numeric statistics, summary statistics
and pairwise correlations.

Numbers are unpivoted into one row per value and aggregated by column, text
columns are aggregated side by side; both with map-side partial aggregation.
Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.expressions import qcol, text_number
from claimlens.operators.roles import NUMERIC_LIMIT, columns_by_type, is_numeric

SCHEMA_OVERVIEW_LIMIT = 15


class EmptyTableError(ValueError):
    """Raised when a table that must hold rows is empty."""


def dataset_shape(df: DataFrame, fail_on_empty: bool = True) -> DataFrame:
    """One row: row_count and column_count.

    With ``fail_on_empty`` the query raises when it runs on a table with no
    rows; the check is part of the plan, so it costs no extra scan.
    """
    count = F.count(F.lit(1))
    row_count = F.col("row_count")
    checked = (
        F.when(row_count == 0, F.raise_error(F.lit("the table has no rows"))).otherwise(row_count)
        if fail_on_empty else row_count
    )
    return df.agg(count.alias("row_count")).select(
        checked.cast("bigint").alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def ensure_not_empty(df: DataFrame, what: str = "table") -> int:
    """Count the rows of ``df`` and raise ``EmptyTableError`` when there are none."""
    n = df.select(F.count(F.lit(1))).first()[0]
    if n == 0:
        raise EmptyTableError(f"the {what} has no rows")
    return n


def schema_overview(spark: SparkSession, df: DataFrame, limit: int = SCHEMA_OVERVIEW_LIMIT) -> DataFrame:
    """position, column_name, data_type of the first ``limit`` fields."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields[:limit])]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def numeric_columns(df: DataFrame, columns: Sequence[str] | None = None,
                    limit: int | None = NUMERIC_LIMIT) -> list[str]:
    return list(columns) if columns is not None else columns_by_type(df.schema, "numeric", limit)


#: Whole numbers are squared in two halves of 31 bits, and summed in limbs of 21 bits.
HALF, LIMB = 31, 21


def whole_number(df: DataFrame, column: str) -> Column:
    """The column's value as a whole number of up to 62 bits; null for others and for columns of other types."""
    if not isinstance(df.schema[column].dataType, T.IntegralType):
        return F.lit(None).cast("bigint")
    value = qcol(column).cast("bigint")
    return value if is_short(df, column) else F.when((value < 2 ** 62) & (value > -2 ** 62), value)


def is_short(df: DataFrame, column: str) -> bool:
    """Whether the column holds whole numbers of at most 32 bits, whose squares fit 64 bits."""
    return isinstance(df.schema[column].dataType, (T.IntegerType, T.ShortType, T.ByteType))


def _exact_sum(value: Column) -> Column:
    """The sum of a column of whole numbers, as a decimal, from three sums of small ones.

    No sum leaves 64 bits before a column has 2 ** 42 values, so tasks only add integers.
    """
    mask = F.lit(2 ** LIMB - 1)
    top, middle, low = (F.sum(limb).cast("decimal(20,0)") for limb in (
        F.shiftright(value, 2 * LIMB), F.shiftright(value, LIMB).bitwiseAND(mask), value.bitwiseAND(mask)))
    return (top * F.lit(2 ** (2 * LIMB)) + middle * F.lit(2 ** LIMB) + low).cast("decimal(38,0)")


def moments(x: Column, whole: Column, side_by_side: bool = False, short: bool = False) -> tuple[Column, Column]:
    """Aggregates for the mean and the sample standard deviation of ``x``.

    One-pass moments of large identifiers lose digits, so whole numbers are
    summed exactly, with their squares, and only the last division rounds.
    Columns with other values, and sums beyond 38 digits, use Spark's own aggregates.
    Sums of integers are quickest for a row per value; for many columns
    ``side_by_side`` there would be too many of them, and decimals are used.
    If all values are ``short`` (see ``is_short``), these never overflow and
    need no other aggregates beside them.
    """
    n = F.when((F.count(whole) == F.count(x)) & (F.count(whole) > 0), F.count(whole)).cast("decimal(19,0)")
    if side_by_side and short:
        total, squares = F.sum(whole.cast("decimal(19,0)")), F.sum((whole * whole).cast("decimal(28,0)"))
    elif side_by_side:
        decimal = whole.cast("decimal(19,0)")
        total, squares = F.try_sum(decimal), F.try_sum(decimal * decimal)
    else:
        high, low = F.shiftright(whole, HALF), whole.bitwiseAND(F.lit(2 ** HALF - 1))
        total = _exact_sum(whole)
        squares = F.try_add(F.try_multiply(_exact_sum(high * high), F.lit(2 ** (2 * HALF))), F.try_add(
            F.try_multiply(_exact_sum(high * low), F.lit(2 ** (HALF + 1))), _exact_sum(low * low)))
    rest = total % n
    centre = ((total - rest) / n).cast("decimal(20,0)")
    about = F.try_subtract(squares, F.try_multiply(centre, total + rest)).cast("double")
    count, part = n.cast("double"), rest.cast("double")
    deviation = F.when(n > 1, F.sqrt((about - part * part / count) / (count - 1)))
    mean = centre.cast("double") + part / count
    if side_by_side and short:
        return mean, deviation
    return F.coalesce(mean, F.avg(x)), F.coalesce(deviation, F.stddev_samp(x))


def number_rows(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """One struct per column: its position and name, its value ``x``, and the same as a ``whole`` number."""
    return [F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                     qcol(c).cast("double").alias("x"), whole_number(df, c).alias("whole"))
            for i, c in enumerate(columns)]


def number_stats() -> list[Column]:
    """The aggregates ``n, mean, stddev, min, max`` over the rows of ``number_rows``."""
    mean, stddev = moments(F.col("x"), F.col("whole"))
    return [F.count("x").alias("n"), mean.alias("mean"), stddev.alias("stddev"),
            F.min("x").alias("min"), F.max("x").alias("max")]


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None,
                    limit: int | None = NUMERIC_LIMIT) -> DataFrame:
    """column_name, mean, stddev (sample), min, max for the numeric columns.

    Columns with no non-null value are left out. NaN propagates to mean,
    stddev and max, and is ignored by min, as Spark orders NaN above every
    number.
    """
    return numeric_profile_by(df, None, columns, limit).drop("n")


def numeric_profile_by(df: DataFrame, group: str | None, columns: Sequence[str] | None = None,
                       limit: int | None = NUMERIC_LIMIT,
                       group_alias: str = "group_value") -> DataFrame:
    """Numeric profile per value of ``group`` (or overall when ``group`` is None).

    Columns: [``group_alias``,] column_name, n, mean, stddev, min, max. The
    group value is kept as text, exactly as stored; null is a group.

    Values are unpivoted to (column, value) rows and aggregated per column
    (and group): a few small aggregate buffers per task instead of one very
    wide one, which keeps Spark's generated code compact and fast.
    """
    cols = numeric_columns(df, columns, limit)
    out_cols = ["column_name", "n", "mean", "stddev", "min", "max"]
    if not cols:
        schema = "column_name string, n bigint, mean double, stddev double, min double, max double"
        empty = df.sparkSession.createDataFrame([], schema)
        if group is not None:
            return empty.select(F.lit(None).cast("string").alias(group_alias), "*")
        return empty
    keys = [] if group is None else [qcol(group).cast("string").alias(group_alias)]
    grouped = df.select(*keys, F.inline(F.array(*number_rows(df, cols)))).groupBy(
        *([group_alias] if group is not None else []), "position", "column_name").agg(*number_stats())
    ordered = grouped.filter(F.col("n") > 0).orderBy(
        *([group_alias] if group is not None else []), "position")
    return ordered.select(*([group_alias] if group is not None else []), *out_cols)


def summarised_fields(df: DataFrame) -> list[T.StructField]:
    """The numeric and text columns that summary statistics cover."""
    return [f for f in df.schema.fields if is_numeric(f.dataType) or isinstance(f.dataType, T.StringType)]


def summary_of(df: DataFrame, columns: Sequence[str], group: str | None = None) -> DataFrame:
    """The rows of ``summary_stats`` for some numeric and text columns, from one aggregate over all of them."""
    keys = [] if group is None else ["group_value"]
    values, aggs, rows, none = [], [], [], F.lit(None)
    for i, c in enumerate(columns):
        number = is_numeric(df.schema[c].dataType)
        values += [(qcol(c).cast("double") if number else text_number(qcol(c))).alias(f"number_{i}")]
        values += [(whole_number(df, c) if number else qcol(c)).alias(f"other_{i}")]
        shown, x = f"number_{i}" if number else f"other_{i}", F.col(f"number_{i}")
        mean, stddev = moments(x, F.col(f"other_{i}"), True, is_short(df, c)) if number else (F.avg(x), F.stddev_samp(x))
        aggs += [F.count(shown).alias(f"n_{i}"), mean.alias(f"mean_{i}"), stddev.alias(f"sd_{i}"),
                 F.min(shown).alias(f"lo_{i}"), F.max(shown).alias(f"hi_{i}")]
        low, high = F.col(f"lo_{i}"), F.col(f"hi_{i}")
        rows.append(F.struct(
            F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("count"), F.col(f"mean_{i}").alias("mean"),
            F.col(f"sd_{i}").alias("stddev"),
            *((value if number else none).cast("double").alias(name) for value, name in ((low, "min_number"), (high, "max_number"))),
            *((none if number else value).cast("string").alias(name) for value, name in ((low, "min_text"), (high, "max_text")))))
    if not columns:
        kind = "" if group is None else f"group_value {df.schema[group].dataType.simpleString()}, "
        return df.sparkSession.createDataFrame([], kind + "column_name string, count bigint, mean double, stddev double, "
                                               "min_number double, max_number double, min_text string, max_text string")
    return df.select(*(qcol(group).alias(key) for key in keys), *values).groupBy(*keys).agg(*aggs).select(
        *keys, F.inline(F.array(*rows)))


def summary_stats(df: DataFrame, group: str | None = None) -> DataFrame:
    """Summary statistics of every numeric and string column.

    Columns: column_name, count, mean, stddev, min_number, max_number,
    min_text, max_text. For a string column, mean and stddev cover the values
    that read fully as a number after trimming; min_text and max_text compare
    by code point. Dates, timestamps and other types are left out. With
    ``group`` the statistics are computed per value of that column, which is
    kept as ``group_value``.
    """
    return summary_of(df, [f.name for f in summarised_fields(df) if f.name != group], group)


def complete_summary(df: DataFrame, stats: DataFrame) -> DataFrame:
    """``summary_stats`` of ``df``, with the ``number_stats`` of its numeric columns at hand in ``stats``."""
    columns, none = [f.name for f in summarised_fields(df)], F.lit(None).cast("string")
    text = summary_of(df, [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)])
    numbers = stats.select("column_name", F.col("n").alias("count"), "mean", "stddev", F.col("min").alias("min_number"),
                           F.col("max").alias("max_number"), none.alias("min_text"), none.alias("max_text"))
    return in_schema_order(text.unionByName(numbers), columns)


def in_schema_order(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A small table of one row per column, in the order of ``columns``."""
    return summary.coalesce(1).sortWithinPartitions(F.array_position(F.array(*map(F.lit, columns)), F.col("column_name")))


def describe_table(df: DataFrame) -> DataFrame:
    """count, mean, stddev, min and max as text, one column per numeric or string input.

    The layout of Spark's ``describe``: a ``summary`` column naming the
    statistic, then one text column per input column. Mean and stddev of a
    text column cover the values that read as numbers; min and max of a
    numeric column keep its own type's text form. Means and deviations of
    numbers come from a subquery that sums whole numbers exactly.
    """
    keep = summarised_fields(df)
    if not keep:
        return df.sparkSession.createDataFrame([], "summary string")
    numbers = [f.name for f in keep if is_numeric(f.dataType)]
    found = None
    if numbers:
        stats = df.select(F.inline(F.array(*number_rows(df, numbers)))).groupBy("position").agg(*number_stats())
        found = stats.agg(F.map_from_entries(F.collect_list(F.struct("position", F.struct("mean", "stddev"))))).scalar()
    aggs, values = [], []
    for i, f in enumerate(keep):
        values.append(qcol(f.name).alias(f"value_{i}"))
        aggs += [F.count(f"value_{i}").alias(f"count_{i}"), F.min(f"value_{i}").alias(f"min_{i}"), F.max(f"value_{i}").alias(f"max_{i}")]
        if not is_numeric(f.dataType):
            values.append(text_number(qcol(f.name)).alias(f"number_{i}"))
            aggs += [F.avg(f"number_{i}").alias(f"mean_{i}"), F.stddev_samp(f"number_{i}").alias(f"stddev_{i}")]

    def value(stat: str, i: int) -> Column:
        if stat in ("mean", "stddev") and is_numeric(keep[i].dataType):
            return F.col("found")[numbers.index(keep[i].name)][stat]
        return F.col(f"{stat}_{i}")

    rows = F.array(*[
        F.struct(F.lit(stat).alias("summary"), *[value(stat, i).cast("string").alias(f"c{i}") for i in range(len(keep))])
        for stat in ("count", "mean", "stddev", "min", "max")])
    wide = df.select(*values).agg(*aggs)
    return (wide if found is None else wide.withColumn("found", found)).select(F.inline(rows)).select(
        "summary", *[F.col(f"c{i}").alias(f.name) for i, f in enumerate(keep)])


def pair_correlations(df: DataFrame, columns: Sequence[str] | None = None,
                      limit: int | None = NUMERIC_LIMIT) -> DataFrame:
    """Pearson correlation of each pair of numeric columns, over rows where both are non-null.

    Columns: x_column, y_column, n, correlation. The correlation is null when
    n < 2 or either side is constant over those rows, and NaN when a NaN
    value is present. All pairs come from a single aggregate, after one for
    the columns' means.
    """
    cols = numeric_columns(df, columns, limit)
    pairs = list(combinations(cols, 2))
    if not pairs:
        return df.sparkSession.createDataFrame(
            [], "x_column string, y_column string, n bigint, correlation double")
    # Large identifiers lose digits in one-pass moments, so each column is shifted
    # by its mean first: one subquery of this same plan.
    means = df.agg(F.struct(*[
        F.avg(F.when(F.abs(qcol(c).cast("double")) < float("inf"), qcol(c).cast("double"))).alias(f"m{i}")
        for i, c in enumerate(cols)])).scalar()
    shifts = {c: F.coalesce(means[f"m{i}"], F.lit(0.0)) for i, c in enumerate(cols)}
    # One row per input row and pair, then one small aggregate per pair.
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.lit(a).alias("x_column"), F.lit(b).alias("y_column"),
                 (qcol(a).cast("double") - shifts[a]).alias("x"),
                 (qcol(b).cast("double") - shifts[b]).alias("y"))
        for i, (a, b) in enumerate(pairs)
    ]))).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    # Pearson's r as covariance over both deviations. try_divide turns a
    # constant side (deviation 0) into null where Spark's corr would divide
    # by zero; fewer than two rows leave the covariance null.
    stats = long.groupBy("pair", "x_column", "y_column").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    names = df.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, x_column string, y_column string")
    r = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    return (names.join(stats.drop("x_column", "y_column"), "pair", "left").orderBy("pair").select(
        "x_column", "y_column", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        r.alias("correlation")))
