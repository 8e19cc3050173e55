"""Landed CSV extracts: record reconstruction checked against a brute-force reader."""

import os

import pandas as pd
import pytest

from claimlens.sources import extracts
from csv_reference import file_content, read_records


def _load(spark, data_dir):
    files = spark.read.parquet(os.path.join(data_dir, "extract_files.parquet"))
    lines = spark.read.parquet(os.path.join(data_dir, "claim_extract_lines.parquet"))
    return files, lines


def _expected(data_dir):
    files = pd.read_parquet(os.path.join(data_dir, "extract_files.parquet"))
    lines = pd.read_parquet(os.path.join(data_dir, "claim_extract_lines.parquet"))
    out = {}
    for fid in files.loc[files.source_format == "csv", "file_id"]:
        sub = lines[lines.file_id == fid].sort_values("line_number")
        file_lines = list(sub.line)
        out[int(fid)] = (file_lines, read_records(file_lines))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, data_root, spark):
    data_dir = os.path.join(data_root, request.param)
    return data_dir, _load(spark, data_dir), _expected(data_dir)


@pytest.mark.parametrize("chunk_lines", [extracts.DEFAULT_CHUNK_LINES, 7])
def test_profile_matches_reference(landed, chunk_lines):
    _, (files, lines), expected = landed
    got = {r.file_id: r for r in extracts.profile_files(files, lines, chunk_lines).collect()}
    assert set(got) == set(expected)
    for fid, (file_lines, records) in expected.items():
        r = got[fid]
        assert r.line_count == len(file_lines)
        assert r.size_bytes == len(file_content(file_lines).encode("utf-8"))
        assert r.column_count == (len(records[0]) if records else 0)
        assert r.record_count == max(len(records) - 1, 0)


@pytest.mark.parametrize("chunk_lines", [extracts.DEFAULT_CHUNK_LINES, 5])
def test_parsed_fields_match_reference(landed, chunk_lines):
    _, (files, lines), expected = landed
    parsed = extracts.parse_records(files, lines, chunk_lines).collect()
    got = {(r.file_id, r.record_number): r.fields for r in parsed}
    want = {}
    for fid, (_, records) in expected.items():
        if not records:
            continue
        width = len(records[0])
        for k, rec in enumerate(records[1:], start=1):
            want[(fid, k)] = (rec + [None] * width)[:width]
    assert got.keys() == want.keys()
    for key, fields in want.items():
        assert got[key] == fields, key


def test_validation_counts(landed):
    _, (files, lines), expected = landed
    got = {r.file_id: r for r in extracts.validate_records(files, lines).collect()}
    for fid, (_, records) in expected.items():
        r = got[fid]
        data = records[1:]
        width = len(records[0]) if records else 0
        short = sum(len(x) < width for x in data)
        long = sum(len(x) > width for x in data)
        repeats = sum(x == records[0] for x in data)
        assert (r.records, r.short_records, r.long_records, r.header_repeats) == (
            len(data), short, long, repeats)
        assert r.well_formed == len(data) - short - long - repeats


def test_small_awkward_file(spark):
    # Made-up lines for the test: CRLF ends, a BOM, quoted commas and newlines,
    # doubled quotes, a blank line, short and long rows.
    rows = [
        "\ufeffid,\"city, state\",note\r",
        "1,\"Dayton, OH\",\"two\r",
        "lines\"\r",
        "\r",
        "2,\"Gary, IN\",\"say \"\"hi\"\"\"\r",
        "3,,\r",
        "4\r",
        "5,a,b,c\r",
    ]
    files = spark.createDataFrame([(1, "csv")], "file_id long, source_format string")
    lines = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(rows)],
                                  "file_id long, line_number int, line string")
    prof = extracts.profile_files(files, lines).collect()[0]
    assert (prof.line_count, prof.column_count, prof.record_count) == (8, 3, 5)
    parsed = {r.record_number: r.fields for r in extracts.parse_records(files, lines).collect()}
    assert parsed[1] == ["1", "Dayton, OH", "two\nlines"]
    assert parsed[2] == ["2", "Gary, IN", 'say "hi"']
    assert parsed[3] == ["3", None, None]
    assert parsed[4] == ["4", None, None]
    assert parsed[5] == ["5", "a", "b"]
    assert read_records(rows)[1] == parsed[1]


def test_empty_and_header_only_files(spark):
    files = spark.createDataFrame([(1, "csv"), (2, "csv"), (3, "xls")], "file_id long, source_format string")
    lines = spark.createDataFrame([(2, 1, "a,b")], "file_id long, line_number int, line string")
    got = {r.file_id: r for r in extracts.profile_files(files, lines).collect()}
    assert set(got) == {1, 2}
    assert (got[1].size_bytes, got[1].line_count, got[1].column_count, got[1].record_count) == (0, 0, 0, 0)
    assert (got[2].size_bytes, got[2].line_count, got[2].column_count, got[2].record_count) == (4, 1, 2, 0)
    assert extracts.parse_records(files, lines).count() == 0


def _random_file(rng, width):
    """Made-up CSV text for the test with the awkward cases CSV allows."""
    def field():
        kind = rng.random()
        if kind < 0.15:
            return ""
        if kind < 0.3:
            body = rng.choice(["a,b", "say \"\"hi\"\"", "two\nlines", "x", "", " padded ", "?", "three\n\nlines"])
            return '"' + body + '"'
        return rng.choice(["1", "2.5", "NaN", "OH", " MALE", "Zarnów", "?", "y"])

    rows = [",".join(f"h{i}" for i in range(width))]
    for _ in range(rng.randint(0, 12)):
        if rng.random() < 0.1:
            rows.append("")
            continue
        n = width + rng.choice([0, 0, 0, -1, 1])
        rows.append(",".join(field() for _ in range(max(n, 1))))
    text = "\n".join(rows)
    lines = text.split("\n")
    if rng.random() < 0.3:
        lines = [line + "\r" for line in lines]
    if rng.random() < 0.2:
        lines[0] = "\ufeff" + lines[0]
    return lines


def test_random_files_match_reference(spark):
    import random

    rng = random.Random(11)
    files, lines, expected = [], [], {}
    for fid in range(1, 61):
        file_lines = _random_file(rng, rng.randint(1, 5))
        files.append((fid, "csv"))
        lines += [(fid, i + 1, t) for i, t in enumerate(file_lines)]
        expected[fid] = read_records(file_lines)
    fdf = spark.createDataFrame(files, "file_id long, source_format string")
    ldf = spark.createDataFrame(lines, "file_id long, line_number int, line string")
    for chunk_lines in (3, extracts.DEFAULT_CHUNK_LINES):
        prof = {r.file_id: r for r in extracts.profile_files(fdf, ldf, chunk_lines).collect()}
        parsed = {(r.file_id, r.record_number): r.fields
                  for r in extracts.parse_records(fdf, ldf, chunk_lines).collect()}
        want = {}
        for fid, records in expected.items():
            assert prof[fid].record_count == max(len(records) - 1, 0), fid
            assert prof[fid].column_count == (len(records[0]) if records else 0), fid
            width = len(records[0])
            for k, rec in enumerate(records[1:], start=1):
                want[(fid, k)] = (rec + [None] * width)[:width]
        assert parsed == want
