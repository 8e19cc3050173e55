"""Token ids in length-delimited binary record files, with an offset index beside them.

A record is one document: its length in bytes (unsigned 64-bit,
little-endian), the masked CRC-32C of that length, the ids, and the masked
CRC-32C of the ids: the layout of TFRecord files. The index is a Parquet table
that names every record's file and position, so records can be read in any
order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.byte_bpe import byte_encoder, token_ids, tokenizer_file
from claimlens.llm.checksums import crc32c, masked
from claimlens.llm.storage import fresh_folder, open_folder
from claimlens.tables import load_table

INDEX = ("doc_id bigint, part int, file string, position bigint, bytes bigint, "
         "id_bytes int, start_in_part bigint, n_tokens bigint")
SLICE_ROWS = 1000
READ_BYTES = 8 << 20


def framed(records: list[bytes]) -> list[bytes]:
    """Each record between its length, with checksum, and its own checksum."""
    heads = [len(r).to_bytes(8, "little") for r in records]
    of_heads, of_records = masked(crc32c(heads)).astype("<u4"), masked(crc32c(records)).astype("<u4")
    return [b"".join((head, a.tobytes(), record, b.tobytes()))
            for head, a, record, b in zip(heads, of_heads, records, of_records)]


def write_token_records(documents: DataFrame, definition: str, folder: str, end_id: int) -> DataFrame:
    """Encode every document, add ``end_id``, and write the ids in ascending order of ``doc_id``.

    Returns the index as written to ``folder``/index. Ids take 2 bytes each if
    the vocabulary allows, else 4. A null or empty text is its ``end_id``
    alone; null ids come first. A task that runs again writes a new file, and
    the index names only the file of the attempt that counted. Other columns
    of ``documents`` are ignored.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = open_folder(f"{folder}/records")
        width = 2 if max(byte_encoder(shared.value).n_vocab - 1, end_id) < 1 << 16 else 4
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tfrecord"
        first = next(batches, None)
        if first is None:
            return
        files[0].create_dir(files[1], recursive=True)
        position = tokens = 0
        with files[0].open_output_stream(f"{files[1]}/{name}") as out:
            while first is not None:
                for start in range(0, first.num_rows, SLICE_ROWS):
                    rows = first.slice(start, SLICE_ROWS)
                    ids = [np.append(token_ids(shared.value, text), end_id)
                           for text in rows.column("text").to_pylist()]
                    counts = np.fromiter(map(len, ids), np.int64, len(ids))
                    records = framed([x.astype(f"<u{width}").tobytes() for x in ids])
                    sizes = np.fromiter(map(len, records), np.int64, len(records))
                    out.write(b"".join(records))
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": rows.column("doc_id"), "part": pa.array([part] * len(ids), pa.int32()),
                        "file": [name] * len(ids), "position": position + sizes.cumsum() - sizes, "bytes": sizes,
                        "id_bytes": pa.array([width] * len(ids), pa.int32()),
                        "start_in_part": tokens + counts.cumsum() - counts, "n_tokens": counts})
                    position, tokens = position + int(sizes.sum()), tokens + int(counts.sum())
                first = next(batches, None)

    documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id").mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """The index rows given, in any order and selection, with their ``ids`` read from the files.

    ``ids`` holds little-endian unsigned 32-bit integers. Records that lie
    side by side are read together. A record that does not match its length
    or checksums raises an error.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = open_folder(f"{folder}/records")
        for batch in batches:
            batch = batch.sort_values(["file", "position"], kind="stable", ignore_index=True)
            begins, stops = batch["position"], batch["position"] + batch["bytes"]
            broken = (batch["file"] != batch["file"].shift()) | (begins != stops.shift())
            for _, run in batch.groupby([broken.cumsum(), (batch["bytes"].cumsum() // READ_BYTES)]):
                with files.open_input_file(f"{path}/{run['file'].iloc[0]}") as source:
                    data = source.read_at(int(run["bytes"].sum()), int(run["position"].iloc[0]))
                ends = run["bytes"].cumsum().to_numpy()
                records = [data[end - size:end] for end, size in zip(ends, run["bytes"])]
                ids = [record[12:-4] for record in records]
                if framed(ids) != records:
                    raise ValueError(f"damaged records in {run['file'].iloc[0]}")
                yield run.assign(ids=[np.frombuffer(x, f"<u{width}").astype("<u4").tobytes()
                                      for x, width in zip(ids, run["id_bytes"])])

    key = F.to_json(F.struct("doc_id"))
    return index.withColumn("doc_id", key).mapInPandas(
        read, INDEX.replace("doc_id bigint", "doc_id string") + ", ids binary").withColumn(
        "doc_id", F.get_json_object("doc_id", "$.doc_id").cast("bigint"))


def token_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and return what the files hold.

    ``doc_id, start, n_tokens, ids_crc32``: ``start`` counts the tokens of all
    documents before this one.
    """
    folder = fresh_folder(spark, "token-records")
    index = write_token_records(load_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                folder, end_id=2)
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).select(
        "part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    found = read_token_records(index, folder).select(
        "doc_id", "part", "start_in_part", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return found.join(parts, "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")
