"""Mixing the sources of a corpus to target weights, to the word.

Every source gets a share of the mix by its weight, but no more than a set
number of passes over its texts. Documents get hash-random keys; they are
sorted by key within their source, and the running total of their words tells
which of them fit the source's last, partial pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.running_totals import running_totals
from claimlens.llm.storage import written
from claimlens.tables import load_table

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, passes: int) -> DataFrame:
    """``source, source_size, target`` for the rows of ``sizes`` (``source, source_size``).

    Sources take the ``weights`` in turn, by name, the null source last. The
    mix has ``share`` times the words of all sources, dealt by weight; what a
    source cannot give within its ``passes`` goes to the others. With the
    sources that reach their limit soonest first, the running totals of limits
    and weights give the rate per weight that is left for each source and those
    after it. The first source whose limit is above its rate sets the level.
    """
    name = [F.col("source").isNull(), F.col("source")]
    ranked = running_totals(sizes.withColumn("one", F.lit(1)), name, rank="one")
    weighted = ranked.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (F.col("rank_before") % len(weights) + 1).cast("int"))).withColumn(
        "limit", F.col("source_size") * passes).select("source", "source_size", "weight", "limit")
    dealt = written(running_totals(
        weighted, [F.col("limit") / F.col("weight"), *name], limit="limit", weight="weight"), "source-shares")
    total = dealt.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    rate = (F.lit(share * (total["size"] or 0)) - F.col("limit_before")) / (F.lit(total["weight"]) - F.col("weight_before"))
    dealt = dealt.withColumn("rate", rate)
    level = dealt.where(F.col("limit") > F.col("rate") * F.col("weight")).agg(F.min_by(
        "rate", F.struct(F.col("limit") / F.col("weight"), *name))).first()[0]
    level = F.lit(float("inf") if level is None else level)
    return dealt.select("source", "source_size", F.least(
        F.col("limit").cast("double"), level * F.col("weight")).alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, passes: int = 2,
                size: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """How much of every document the mix takes.

    ``doc_id, source, size, source_size, target, taken`` and the columns named
    in ``keep``. ``size`` (default: words of ``text``) is the document's size,
    ``target`` the size that the mix takes of its source, and ``taken`` that of
    the document, repeats counted. Per source the sum of ``taken`` is
    ``target``, rounded. Whole passes take every document once; in the last
    pass, the document at which the target is reached is cut. The order depends
    on ids and sizes only, so runs agree. Null texts have size 0; null ids and
    repeated rows count like any others, and the null source is one of its own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)) if size is None else size
    rows = documents.select("doc_id", "source", size.cast("bigint").alias("size"),
                            F.xxhash64("doc_id", "text").alias("mix_key"), *keep)
    dealt = written(running_totals(rows, [F.col("mix_key"), F.col("doc_id"), F.col("size")], ["source"], size="size"), "mix-order")
    targets = written(source_targets(dealt.groupBy("source").agg(F.sum("size").alias("source_size")),
                                     weights, share, passes), "source-targets")
    budget = F.round("target").cast("bigint")
    whole = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as bigint) div source_size")).otherwise(0)
    rest = budget - whole * F.col("source_size")
    return dealt.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (whole * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("size_before")))).alias("taken"), *keep)


def mixed_texts(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: ``doc_id, source, pass, text``, one row per copy of a document.

    A cut document keeps its first words, with single spaces between them.
    Options are those of ``mix_sources``, sizes being words.
    """
    taken = mix_sources(documents, keep=("text",), **options).where("taken > 0")
    copies = taken.withColumn("pass", F.explode(F.expr("sequence(1, cast(ceil(taken / size) as int))")))
    left = F.col("taken") - (F.col("pass") - 1) * F.col("size")
    return copies.select("doc_id", "source", "pass", F.when(left >= F.col("size"), F.col("text")).otherwise(
        F.concat_ws(" ", F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), left.cast("int")))).alias("text"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of half as many words again as the documents have takes of each of them."""
    return mix_sources(load_table(spark, data_dir, "documents")).drop("source")
