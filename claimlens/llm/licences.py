"""Licence texts recognised by the digest of their canonical form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.licence_texts import KNOWN_TEXTS
from claimlens.tables import load_table

#: Spellings that licences treat as the same word.
EQUIVALENT = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyright holder": "copyright owner",
    "favour": "favor",
    "fulfil": "fulfill",
    "labour": "labor",
    "licence": "license",
    "non-commercial": "noncommercial",
    "organisation": "organization",
    "per cent": "percent",
    "recognised": "recognized",
    "sub-license": "sublicense",
    "http:": "https:",
}


#: How a copyright line begins. "(c)" soon after "(b)" is an item of a list instead.
COPYRIGHT = r"copyright\s*(\(c\)|©|\d|<|\[)|©|\(c\)(?<!\(b\)[^\x00]{0,1000})|all rights reserved"


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines, in one spelling, only letters and digits; lines stay apart."""
    text = F.regexp_replace(F.lower(text), rf"(?m)^[^\p{{L}}\p{{N}}\n©]*({COPYRIGHT})[^\n]*$", "")
    for spelling, usual in EQUIVALENT.items():
        text = F.regexp_replace(text, rf"\b{spelling}(?=s?\b|$)" if spelling[-1].isalpha() else spelling, usual)
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def digest(canonical_text: Column) -> Column:
    """SHA-256 of a canonical text, however its lines are broken; null if no letter is left."""
    flat = F.trim(F.regexp_replace(canonical_text, r"\s+", " "))
    return F.when(flat != "", F.sha2(flat.cast("binary"), 256))


def scan_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, text_digest, licence_id, notices`` of every row of ``documents``.

    ``licence_id`` names the licence whose text the whole document is (null if
    none), ``notices`` those whose text is a whole line of it, sorted. ``known``
    (``licence_id``, ``text``) is the reference collection; of equal texts the
    smallest id counts. It is sent to all tasks, so it must stay a collection
    of licences, not of documents. Null and empty documents match nothing.
    Other columns are ignored.
    """
    digests = known.select("licence_id", digest(canonical(F.col("text"))).alias("text_digest")).where(
        "text_digest is not null").groupBy("text_digest").agg(F.min("licence_id").alias("licence_id"))
    entries = [tuple(row) for row in digests.collect()]
    named = F.create_map(*(F.lit(value) for entry in entries for value in entry)).cast("map<string,string>")
    notices = F.transform(F.filter("lines", lambda line: line.isin([text_digest for text_digest, _ in entries])),
                          lambda line: F.try_element_at(named, line))
    return (
        documents.select("doc_id", canonical(F.col("text")).alias("canonical"))
        .select("doc_id", digest(F.col("canonical")).alias("text_digest"),
                F.transform(F.split("canonical", "\n"), digest).alias("lines"))
        .join(F.broadcast(digests), "text_digest", "left")
        .select("doc_id", "text_digest", "licence_id", F.coalesce(
            F.array_sort(F.array_distinct(notices)), F.array().cast("array<string>")).alias("notices"))
    )


def known_licences(spark: SparkSession) -> DataFrame:
    """The licence texts and notices that come with the library."""
    return spark.createDataFrame(list(KNOWN_TEXTS), "licence_id string, text string")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences found in every document."""
    return scan_licences(load_table(spark, data_dir, "documents"), known_licences(spark))
