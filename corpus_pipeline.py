"""From raw documents to packed training sequences, stage by stage.

Each stage is ``(name, function)``; the function takes the session, the
documents that the stage before it kept, and the folder of the input tables.
All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.byte_bpe import tokenizer_file
from claimlens.llm.packing import pack
from claimlens.llm.quality import learn_quality, quality_score
from claimlens.llm.simhash import near_duplicates
from claimlens.llm.storage import written
from claimlens.llm.toxicity import learn_toxicity, toxicity_score
from claimlens.tables import load_table

ROW = "near_duplicates__row"


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents whose quality score is under 0.5."""
    return docs.where(quality_score(learn_quality(spark, data_dir))("text") >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents whose toxicity score is 0.5 or more."""
    return docs.where(toxicity_score(learn_toxicity(spark, data_dir))("text")["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep of each group of near-duplicates one row, of the smallest id.

    Rows are told apart by a number of their own, so repeated rows count as
    copies, and an unlike text stays though a copy shares its id. Rows with a
    null id are kept: nothing tells which of them to drop.
    """
    rows = written(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    marked = rows.select(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", ROW)).alias("doc_id"), "text")
    copies = written(near_duplicates(marked).where("doc_id != component_id").select(f"doc_id.{ROW}"), "copies")
    return rows.join(copies, ROW, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents' tokens to sequences of 1,024."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to the written result of the one before."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
