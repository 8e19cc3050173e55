"""Connected components of a link table, as repeated joins over written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import written

SPREAD = 64


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node that links reach. Every round points a
    node's larger neighbours, then its smaller ones, at its smallest neighbour
    (large-star and small-star), until the edges no longer change: a few
    rounds even for long chains. Links with a null end and links from a node
    to itself are ignored; no links give no rows.
    """
    edges = written(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "links")
    state = _state(edges)
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        large = _with_least(both, "u", "v").where("v > u").select(F.col("v").alias("hi"), F.least("u", "m").alias("lo"))
        small = _with_least(large, "hi", "lo").select(
            F.explode(F.array(F.struct("hi", F.col("m").alias("lo")),
                              F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
        edges = written(small.select("e.hi", "e.lo").where("hi != lo").distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select("lo", "lo").distinct())


def _with_least(links: DataFrame, node: str, other: str) -> DataFrame:
    """``links`` with the smallest ``other`` of each ``node`` as ``m``.

    The links of a node are dealt to ``SPREAD`` parts, each of which learns the
    smallest of all, so the links of a much-linked node never meet in one task.
    """
    dealt = links.withColumn("part", F.pmod(F.xxhash64(other), F.lit(SPREAD)))
    parts = dealt.groupBy(node, "part").agg(F.min(other).alias("m"))
    least = parts.groupBy(node).agg(F.min("m").alias("m"))
    return dealt.join(parts.drop("m").join(least, node), [node, "part"])


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges: equal when nothing changed."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
