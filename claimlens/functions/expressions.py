"""Column expressions shared by the operators.

Everything here is built from ``pyspark.sql.functions`` so that it stays in
the JVM, inside whole-stage code generation, with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer age bands used by the report: right-closed intervals (lower, upper]
# and their labels. Ages of 0 or less, above 100, or null fall in no band.
AGE_BANDS: tuple[tuple[int, int, str], ...] = (
    (0, 25, "<25"),
    (25, 35, "25-35"),
    (35, 45, "35-45"),
    (45, 55, "45-55"),
    (55, 100, "55+"),
)

# Number of equal-width bins in the report's histograms.
HISTOGRAM_BINS = 30

# 2**32: the sample hash is the first 32 bits of an MD5 digest.
HASH_SPACE = 4294967296.0


def qcol(name: str) -> Column:
    """Reference a column by its exact name, even with dots or spaces in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def band(value: Column, bands: Sequence[tuple[float, float, str]] = AGE_BANDS) -> Column:
    """Label of the right-closed band ``(lower, upper]`` holding ``value``, else null."""
    expr = None
    for lower, upper, label in bands:
        cond = (value > F.lit(lower)) & (value <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def is_positive(label: Column, positive_values: Sequence[str] | None = None) -> Column:
    """True when a fraud label means fraud.

    A label is positive when its text contains a capital ``Y`` or contains
    ``yes`` in any case, so ``Y``, ``yes`` and ``MAYBE`` are positive while
    ``y``, ``N `` and null are not. ``positive_values`` adds exact labels
    (such as ``1`` or ``True``) that should also count.
    """
    cond = label.contains("Y") | F.lower(label).contains("yes")
    if positive_values:
        cond = cond | label.isin(list(positive_values))
    return F.coalesce(cond, F.lit(False))


def pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double; null when ``whole`` is 0 or null."""
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))


def sample_hash(key: Column, seed: int = 42) -> Column:
    """First 32 bits of ``md5('<seed>:<key>')`` as a non-negative bigint.

    It depends on the key only, so a sample drawn with it is the same under
    any partitioning, and all rows sharing a key are kept or dropped together.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def in_keyed_sample(key: Column, fraction: float, seed: int = 42) -> Column:
    """Predicate keeping a row when its key hash falls below ``fraction`` of the hash space."""
    return sample_hash(key, seed) < F.lit(fraction * HASH_SPACE)


# Text that reads fully as a decimal number: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def text_number(text: Column) -> Column:
    """The trimmed text as a double when it reads fully as a number, else null.

    The shape is checked first, so non-numbers never reach the cast; a failed
    cast is far slower than a pattern test. Digits, signs, points and white
    space all sort before a colon, which spares most text the pattern too.
    """
    trimmed = F.btrim(text, F.lit(" \t\n\r\f\v"))
    return F.when((text < ":") & trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def money(value: Column) -> Column:
    """A money amount read as a decimal with two places; NaN and infinities become null.

    An amount too large for 26 digits before the point raises an error.
    """
    amount = F.coalesce(value.try_cast("decimal(28,2)"), F.raise_error(F.concat(
        F.lit("amount out of range: "), value.cast("string"))).cast("decimal(28,2)"))
    return F.when(F.abs(value.cast("double")) < float("inf"), amount)


def money_sum(value: Column) -> Column:
    """Exact decimal sum of a money column, as ``decimal(38,2)``."""
    return F.sum(money(value)).cast("decimal(38,2)")


def money_average(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to cents, computed exactly.

    ``total`` is a ``decimal(38,2)`` sum and ``count`` a row count. Working in
    whole cents with integral division avoids the double rounding that an
    intermediate decimal scale would introduce. Null when ``count`` is 0.
    """
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    divisor = count.cast("decimal(20,0)")
    doubled = F.abs(cents) * F.lit(2) + divisor
    divisor = divisor * F.lit(2)
    quotient = ((doubled - doubled % divisor) / F.nullif(divisor, F.lit(0))).cast("decimal(38,0)")
    signed = F.when(cents < 0, -quotient).otherwise(quotient)
    result = (signed / F.lit(100)).cast("decimal(38,2)")
    return F.when(count > 0, result)


def edge(index: Column, lo: Column, hi: Column, bins: int = HISTOGRAM_BINS) -> Column:
    """Left edge of histogram bin ``index``; ``bins`` gives ``hi`` itself.

    Edges are ``lo + index * (hi - lo) / bins`` in double precision, the same
    operations NumPy's ``linspace`` performs, so they match it bit for bit.
    """
    step = (hi - lo) / F.lit(float(bins))
    return F.when(index == F.lit(bins), hi).otherwise(index.cast("double") * step + lo)


def assign_bins(df, x: str, lo: str, hi: str, out: str = "bin", bins: int = HISTOGRAM_BINS):
    """Add column ``out``: the zero-based equal-width bin of ``x`` between columns ``lo`` and ``hi``.

    Bins are ``[lower, upper)`` except the last, which also holds ``hi``. A
    first guess from the scaled offset is corrected against the computed
    edges (see ``edge``), so a value always lands in the bin whose edges
    enclose it, which is how NumPy's histogram places values. The guess and
    its correction are computed in separate projections so each is
    evaluated once per row.
    """
    xv, lov, hiv = F.col(x), F.col(lo), F.col(hi)
    n = F.lit(float(bins))
    step = (hiv - lov) / n
    guess = F.least(F.floor((xv - lov) / (hiv - lov) * n), F.lit(bins - 1)).cast("int")
    staged = df.withColumn("__guess", guess)
    g = F.col("__guess")
    staged = staged.withColumn(
        "__lowered", F.when(xv < g.cast("double") * step + lov, g - 1).otherwise(g))
    k = F.col("__lowered")
    upper = F.when(k + 1 == F.lit(bins), hiv).otherwise((k + 1).cast("double") * step + lov)
    return staged.withColumn(
        out, F.when((k != F.lit(bins - 1)) & (xv >= upper), k + 1).otherwise(k)
    ).drop("__guess", "__lowered")
