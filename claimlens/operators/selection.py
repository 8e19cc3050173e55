"""Exact medians and ranks in bounded memory, by narrowing the range of values that can hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 4096


def exact_median(values: DataFrame, lowest: float | None, highest: float | None, count: int) -> float | None:
    """The median of ``values`` (columns ``x`` double, without null or NaN, and ``n``, how often ``x`` counts).

    ``lowest`` and ``highest`` bound the values and ``count`` is the sum of
    ``n``; no values have no median. Every pass counts the values in
    ``RANGES`` equal ranges and goes on with the one that holds the median,
    so whole numbers of a small spread take one pass and money amounts two
    or three. If the two middle values lie in different ranges, they are the
    last of one and the first of the next.
    """
    return middle_of(values, lowest, highest, (count - 1) // 2, count // 2) if count else None


def middle_of(values: DataFrame, lowest: float, highest: float, left: int, right: int) -> float:
    """The mean of the values that ``left`` and ``right`` (the same or the next place) smaller ones stand before."""
    while lowest < highest:
        place = (F.col("x") / 2 - lowest / 2) / (F.lit(highest) / 2 - lowest / 2) * RANGES
        ranges = values.where(F.col("x").between(lowest, highest)).groupBy(
            F.when(F.col("x") == lowest, -1).when(F.col("x") == highest, RANGES).otherwise(
                F.least(F.floor(F.nanvl(place, F.lit(0.0))), F.lit(RANGES - 1))).alias("place")
        ).agg(F.sum("n").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).collect()
        ranges.sort(key=lambda found: found["place"])
        at = 0
        while left >= ranges[at]["n"]:
            left, right, at = left - ranges[at]["n"], right - ranges[at]["n"], at + 1
        if right >= ranges[at]["n"]:
            return ranges[at]["high"] / 2 + ranges[at + 1]["low"] / 2
        lowest, highest = ranges[at]["low"], ranges[at]["high"]
    return lowest
