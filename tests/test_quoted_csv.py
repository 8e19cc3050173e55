"""CSV with line breaks in values, read in byte ranges, against Spark's whole-file reader."""

import os
import random

import pytest

from claimlens.sources.csv_files import LOSSLESS_READ
from claimlens.sources.quoted_csv import MissingColumnsError, read_quoted_csv
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

SCHEMA = StructType().add("n", IntegerType()).add("note", StringType()).add("amount", DoubleType()).add("tail", StringType())


@pytest.fixture
def small_ranges(spark):
    """Files are split every 200 bytes, so that most records cross ranges."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def written_file(folder: str, name: str, columns: list[str], rows: list[dict], end: str) -> None:
    def field(value):
        return "" if value is None else '"' + value.replace('"', '""') + '"' if isinstance(value, str) else str(value)

    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as out:
        for row in [dict(zip(columns, columns)), *rows]:
            out.write(",".join(field(row[c]) for c in columns) + end)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_equals_the_whole_file_reader(spark, scratch, small_ranges, end):
    os.makedirs(scratch, exist_ok=True)
    rng = random.Random(len(end))
    texts = ["", "plain", 'a "quoted" word', f"two{end}lines", f"{end}{end}", "é,ü", '"' * 9, f"long{end}" * 120, " spaced "]
    rows = [{"n": i, "note": rng.choice([*texts, None]), "amount": rng.choice([1.5, None, float("nan")]),
             "tail": rng.choice(texts)} for i in range(300)]
    written_file(scratch, "a.csv", SCHEMA.names, rows, end)
    found = read_quoted_csv(spark, scratch, SCHEMA, **LOSSLESS_READ)
    whole = spark.read.options(**LOSSLESS_READ).option("multiLine", "true").schema(SCHEMA).csv(scratch)
    assert spark.read.text(scratch).rdd.getNumPartitions() > 10
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))
    assert found.count() == 300


def test_finds_columns_by_name_in_every_file(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    rows = [{"n": i, "note": f"line\n{i}", "amount": i / 4, "tail": "x", "more": "y"} for i in range(5)]
    written_file(scratch, "a.csv", SCHEMA.names, rows, "\n")
    written_file(scratch, "b.csv", ["tail", "more", "amount", "note", "n"], rows, "\n")
    open(os.path.join(scratch, "empty.csv"), "w").close()
    found = [tuple(r) for r in read_quoted_csv(spark, scratch, SCHEMA, **LOSSLESS_READ).collect()]
    assert sorted(found) == sorted([(r["n"], r["note"], r["amount"], r["tail"]) for r in rows] * 2)


def test_rejects_a_file_without_a_column(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    written_file(scratch, "a.csv", ["n", "note"], [{"n": 1, "note": "x"}], "\n")
    with pytest.raises(MissingColumnsError, match="amount, tail"):
        read_quoted_csv(spark, scratch, SCHEMA, **LOSSLESS_READ)


def test_parses_each_record_once(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    rows = [{"n": i, "note": "x", "amount": 0.5, "tail": "y"} for i in range(3)]
    written_file(scratch, "a.csv", SCHEMA.names, rows, "\n")
    found = read_quoted_csv(spark, scratch, SCHEMA, **LOSSLESS_READ)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_csv(") == 1


def test_keeps_a_last_record_whose_quote_is_never_closed(spark, scratch, small_ranges):
    os.makedirs(scratch, exist_ok=True)
    with open(os.path.join(scratch, "a.csv"), "w") as out:
        out.write("n,note,amount,tail\n" + "1,x,0.5,y\n" * 60 + '2,"open,0.5,y\n')
    assert read_quoted_csv(spark, scratch, SCHEMA, **LOSSLESS_READ).groupBy("n").count().orderBy("n").collect() == [(1, 60), (2, 1)]
