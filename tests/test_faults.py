"""Cases at the edge: late headers, large numbers, text with spaces, outputs that become empty."""

import math
import random
import statistics
from fractions import Fraction

import pytest

from claimlens.functions.expressions import money, money_average, money_sum, text_number
from claimlens.operators import distributions, profile, sampling
from claimlens.plans import landed
from claimlens.sources import csv_files, extracts
from claimlens.workspace import UnsafeOutputError, guard_output
from pyspark.sql import functions as F

FILES = "file_id bigint, batch_id bigint, folder string, file_name string, source_format string, landed_at timestamp_ntz"
LINES = "file_id bigint, line_number int, line string"


def test_header_after_many_blank_lines(spark):
    lines = [(1, i, "") for i in range(1, 40)] + [(1, 40, 'a,"b'), (1, 41, ""), (1, 42, 'c",d'), (1, 43, "1,2,3")]
    files = spark.createDataFrame([(1, 1, "file:/x/", "insurance_claims.csv", "csv", None)], FILES)
    table = spark.createDataFrame(lines, LINES)
    (row,) = extracts.parse_records(files, table, 7).collect()
    assert row.fields == ["1", "2", "3"]
    assert extracts.file_headers(files, table).first().header == ["a", "b\n\nc", "d"]
    assert extracts.validate_records(files, table, 7).first().records == 1


def test_unclosed_quote_ends_with_its_line(spark):
    # Made-up file: the quote on line 4 is never closed.
    texts = ["a,b", '"x', 'y",2', '3,"4', "5,6", "", "7,8", "9,0"]
    files = spark.createDataFrame([(1, 1, "file:/x/", "insurance_claims.csv", "csv", None)], FILES)
    table = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts, 1)], LINES)
    for chunk_lines in (2, 3, 100):
        records = extracts.parse_records(files, table, chunk_lines).orderBy("record_number").collect()
        assert [r.fields for r in records] == [["x\ny", "2"], ["3", '"4'], ["5", "6"], ["7", "8"], ["9", "0"]]
        assert extracts.profile_files(files, table, chunk_lines).first().record_count == 5


def test_moments_of_large_identifiers(spark):
    values = [("small", v) for v in (1, 2, 4)] + [("large", 5_000_000_000_000 + 7 * v * v) for v in range(100)]
    df = spark.createDataFrame(values, "kind string, x bigint")
    found = {r.group_value: r for r in profile.numeric_profile_by(df, "kind", ["x"]).collect()}
    for kind, row in found.items():
        x = [Fraction(v) for k, v in values if k == kind]
        mean = sum(x) / len(x)
        assert math.isclose(row["mean"], float(mean), rel_tol=1e-15)
        assert math.isclose(row["stddev"], math.sqrt(sum((v - mean) ** 2 for v in x) / (len(x) - 1)), rel_tol=1e-12)
    infinite = spark.createDataFrame([(1.0,), (math.inf,)], "x double")
    assert profile.numeric_profile(infinite).first()["mean"] == math.inf


def test_large_amounts_count(spark):
    df = spark.createDataFrame([(1e17,), (0.25,), (math.nan,), (None,)], "x double")
    total, average = df.agg(money_sum(F.col("x")).alias("t"), F.count(money(F.col("x"))).alias("n")).select(
        "t", money_average(F.col("t"), F.col("n"))).first()
    assert str(total) == "100000000000000000.25" and str(average) == "50000000000000000.13"
    with pytest.raises(Exception, match="out of range"):
        spark.createDataFrame([(1e30,)], "x double").select(money(F.col("x"))).collect()


def test_numbers_in_text(spark):
    df = spark.createDataFrame([("\t5 ",), ("5\n6",), ("x",)], "t string")
    assert [r[0] for r in df.select(text_number(F.col("t"))).collect()] == [5.0, None, None]


def test_saved_text_is_unchanged(spark, scratch):
    rows = [(" IL", "two\nlines"), ("", 'say "hi", all'), (None, " ")]
    df = spark.createDataFrame(rows, "a string, b string")
    csv_files.write_summary(df, scratch + "/saved")
    assert sorted(map(tuple, csv_files.read_summary(spark, scratch + "/saved").collect()), key=str) == sorted(
        rows, key=str)


def test_profile_csv_per_file(spark, scratch):
    for name, text in {"a.csv": "x,y,z\n1,2,3\n", "b.csv": "x,y\n1,2\n3,4\n", "c.csv": ""}.items():
        with open(f"{scratch}/{name}", "w") as file:
            file.write(text)
    found = {r.file_name[-5:]: r[1:] for r in csv_files.profile_csv(spark, scratch).collect()}
    assert found == {"a.csv": (12, 2, 3, 1), "b.csv": (12, 3, 2, 2), "c.csv": (0, 0, 0, 0)}


@pytest.mark.parametrize("spelled", ["file:{}", "file://{}", "{}", "{}/inside"])
def test_inputs_are_never_targets(spark, scratch, spelled):
    with pytest.raises(UnsafeOutputError):
        guard_output(spark, spelled.format(scratch), scratch)


def test_batches_that_become_empty_lose_their_rows(spark, scratch):
    def land(name, lines):
        folder = f"{scratch}/{name}"
        files = [(1, 1, "file:/x/", "insurance_claims.csv", "csv", None)]
        spark.createDataFrame(files, FILES).write.parquet(folder + "/extract_files.parquet")
        spark.createDataFrame(lines, LINES).write.parquet(folder + "/claim_extract_lines.parquet")
        return folder

    full = land("full", [(1, 1, "case_number,age"), (1, 2, "7,30"), (1, 3, '"8\n",12')])
    bare = land("bare", [(1, 1, "case_number,age")])
    first = land("first", [(1, 1, "")])
    assert landed.load_landed_claims(spark, first, scratch + "/new").collect() == []
    found = landed.load_landed_claims(spark, full, scratch + "/typed").collect()
    assert [(r.case_number, r.age) for r in found] == [(7, 30), (None, 12)]
    assert landed.load_landed_claims(spark, bare, scratch + "/typed").collect() == []
    assert landed.upload_claims_extract(spark, full, scratch + "/staged").first().staged_rows == 2
    assert landed.upload_claims_extract(spark, first, scratch + "/staged").first().staged_rows == 0
    assert [r.column_name for r in landed.staged_column_names(spark, bare, scratch + "/staged").orderBy(
        "position").collect()] == ["case_number", "age"]
    report = landed.landed_batch_report(spark, bare, scratch + "/summary", scratch + "/typed").first()
    assert report.rows_loaded == 0


def test_fields_with_very_many_quotes(spark):
    text = '1,"' + '""' * 100_000 + 'x",2'
    fields = spark.createDataFrame([(text,)], "text string").select(extracts.split_fields(F.col("text"))).first()[0]
    assert fields == ["1", '"' * 100_000 + "x", "2"]


def test_ages_kept_as_text(spark):
    ages = ["25", " 30 ", "?", None, "NaN", "47.5", "", "101", "26"]
    text = spark.createDataFrame([(a,) for a in ages], "age string")
    numbers = spark.createDataFrame([(25.0,), (30.0,), (47.5,), (101.0,), (26.0,)], "age double")
    for result in (distributions.age_summary, distributions.histogram, distributions.band_counts):
        assert result(text).collect() == result(numbers).collect()


def test_exact_median_of_a_value_per_row(spark):
    rng = random.Random(2)
    inf = float("inf")
    cases = [[rng.gauss(0, 1) * 10 ** rng.randint(-300, 300) for _ in range(501)], [rng.random() for _ in range(20_000)],
             [5.0] * 7 + [6.0] * 7, [1.0], [-inf, inf, 3.0, 4.0], [1e308, -1e308, 1.7e308, 0.5], []]
    for values in cases:
        found = distributions.age_summary(spark.createDataFrame([(v,) for v in values], "age double")).first()
        assert found["median"] == (statistics.median(values) if values else None)


def test_sample_of_an_exact_size(spark):
    df = spark.range(5000).selectExpr("id div 3 as key", "id as v").union(spark.createDataFrame([(None, 1)] * 4 + [(7, 7)] * 900, "key long, v long"))
    for n in (0, 1, 2, 100, 999, 5904, 9999):
        found = sampling.sample_of_size(df, n, "key").collect()
        assert len(found) == min(n, 5904)
        assert sorted(map(str, found)) == sorted(map(str, sampling.sample_of_size(df.repartition(7), n, "key").collect()))
