"""Landing batches: source location, typed loading, staging and inference."""

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimlens.plans import landed
from claimlens.plans.claims import claim_schema
from claimlens.sources import landing, schema_inference
from csv_reference import read_records

CANDIDATES = [("car_insurance_claims.csv", "hdfs://"), ("insurance_claims.csv", "file:"),
              ("car_insurance_claims.csv", "file:")]


def _tables(data_dir):
    files = pd.read_parquet(os.path.join(data_dir, "extract_files.parquet"))
    lines = pd.read_parquet(os.path.join(data_dir, "claim_extract_lines.parquet"))
    return files, lines


def _file_lines(lines, fid):
    return list(lines[lines.file_id == fid].sort_values("line_number").line)


def _expected_location(files, lines):
    out = {}
    for batch, group in files.groupby("batch_id"):
        best = None
        for _, f in group.iterrows():
            for rank, (name, prefix) in enumerate(CANDIDATES, start=1):
                if f.file_name == name and f.folder.startswith(prefix) and f.source_format == "csv":
                    body = [x.rstrip("\r") if i else x for i, x in enumerate(_file_lines(lines, f.file_id))]
                    if any(x.rstrip("\r") != "" for x in body[1:]):
                        best = min(best or (9, 0), (rank, int(f.file_id)))
        out[int(batch)] = (best[1], best[0]) if best else (None, None)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_locate_source_matches_brute_force(spark, data_dir):
    files, lines = _tables(data_dir)
    got = {r.batch_id: (r.file_id, r.candidate_rank) for r in landed.locate_source(spark, data_dir).collect()}
    assert got == _expected_location(files, lines)


def test_rejections_cover_every_other_candidate(spark, data_dir):
    located = {r.batch_id: r.file_id for r in landed.locate_source(spark, data_dir).collect()}
    for r in landed.source_rejections(spark, data_dir).collect():
        assert r.file_id != located[r.batch_id] and r.reason


def _typed(value, kind):
    if value is None:
        return None
    if kind in ("int", "bigint"):
        s = value
        ok = s[1:].isdigit() if s[:1] in "+-" else s.isdigit()
        if not ok:
            return None
        v = int(s)
        limit = 2 ** 31 if kind == "int" else 2 ** 63
        return v if -limit <= v < limit else None
    if kind == "double":
        if value == "NaN":
            return "nan"
        try:
            plain = value.lstrip("+-").replace(".", "", 1)
            return float(value) if plain.isdigit() and value.strip() == value else None
        except ValueError:
            return None
    if kind == "date":
        try:
            return dt.date.fromisoformat(value) if len(value) == 10 else None
        except ValueError:
            return None
    return value


def test_typed_load_matches_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    files, lines = _tables(data_dir)
    located = _expected_location(files, lines)
    kinds = {"case_number": "bigint", "age": "int", "policy_annual_premium": "double",
             "total_claim_amount": "double", "incident_date": "date", "fraud_reported": "string",
             "insured_sex": "string"}
    want = {}
    for batch, (fid, _) in located.items():
        if fid is None:
            continue
        records = read_records(_file_lines(lines, fid))
        header = records[0]
        for k, rec in enumerate(records[1:], start=1):
            rec = (rec + [None] * len(header))[:len(header)]
            want[(fid, k)] = {c: _typed(rec[header.index(c)], t) if c in header else None
                              for c, t in kinds.items()}
    got = landed.landed_claims(spark, data_dir).select("file_id", "record_number", *kinds).collect()
    assert len(got) == len(want)
    for r in got:
        expected = want[(r.file_id, r.record_number)]
        for c in kinds:
            v = r[c]
            if isinstance(v, float) and math.isnan(v):
                v = "nan"
            assert v == expected[c], (r.file_id, r.record_number, c, v, expected[c])


def test_batch_report_counts_agree_with_typed_load(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    typed = landed.landed_claims(spark, data_dir)
    crit = ["policy_state", "incident_type", "collision_type", "incident_state", "total_claim_amount"]
    complete = typed.dropna(subset=crit)
    per_batch = {r.batch_id: r["count"] for r in complete.groupBy("batch_id").count().collect()}
    report = landed.landed_batch_report(spark, data_dir).collect()
    listed = {r.batch_id for r in spark.read.parquet(os.path.join(data_dir, "extract_files.parquet"))
              .select("batch_id").distinct().collect()}
    assert {r.batch_id for r in report} == listed
    for r in report:
        assert r.rows_after_cleaning == per_batch.get(r.batch_id, 0)
        assert r.fraud_positive <= r.rows_after_cleaning <= r.rows_loaded


def test_staging_keeps_every_record(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    rows = landed.upload_claims_extract(spark, data_dir, target=os.path.join(scratch, "staged")).collect()
    assert rows
    for r in rows:
        if r.file_id is not None:
            assert (r.staged_rows, r.staged_columns) == (r.record_count, r.column_count)
    again = landed.upload_claims_extract(spark, data_dir, target=os.path.join(scratch, "staged")).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    header = landed.staged_header(spark, os.path.join(scratch, "staged")).collect()
    assert all(len(h.header) == h.width for h in header)
    preview = landed.staged_preview(spark, os.path.join(scratch, "staged")).collect()
    assert all(p.record_number <= 3 for p in preview)


def test_staging_refuses_overlapping_target(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    with pytest.raises(ValueError, match="overlaps"):
        landed.upload_claims_extract(spark, data_dir,
                                     target=os.path.join(data_dir, "claim_extract_lines.parquet", "copy"))


def test_schema_inference_on_small_file(spark):
    # Made-up file lines for the test.
    rows = ["i,big,d,b,dt,ts,s,empty,mixed",
            "1,3000000000,1.5,true,2015-01-25,2015-01-25 10:00:00,x,,1",
            "2,4,NaN,false,2015-02-01,2015-02-01 11:30:00.25,y,,2015-01-01"]
    files = spark.createDataFrame([(1, "csv")], "file_id long, source_format string")
    lines = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(rows)],
                                  "file_id long, line_number int, line string")
    got = {r.column_name: r.data_type for r in schema_inference.infer_file_schemas(files, lines).collect()}
    assert got == {"i": "int", "big": "bigint", "d": "double", "b": "boolean", "dt": "date",
                   "ts": "timestamp", "s": "string", "empty": "string", "mixed": "string"}


def test_read_as_is_strict(spark):
    df = spark.createDataFrame([(" 12",), ("12",), ("1e3",), ("2023-02-30",), ("NaN",), ("",)], "t string")
    got = df.select(
        landing.read_as(F.col("t"), claim_schema()["age"].dataType).alias("i"),
        landing.read_as(F.col("t"), claim_schema()["total_claim_amount"].dataType).alias("d"),
        landing.read_as(F.col("t"), claim_schema()["incident_date"].dataType).alias("dt"),
    ).collect()
    assert [r.i for r in got] == [None, 12, None, None, None, None]
    assert got[1].d == 12.0 and got[2].d is None and math.isnan(got[4].d) and got[0].d is None
    assert all(r.dt is None for r in got)


def test_batch_without_a_qualifying_file(spark, scratch):
    from claimlens.sources.landing import NoSourceError, locate_sources, require_source
    # Made-up listing for the test: batch 1 holds only an xls file and a
    # header-only csv; batch 2 holds one good local csv.
    files = spark.createDataFrame([
        (1, 10, "file:/in/b1/", "insurance_claims(2).xls", "xls"),
        (1, 11, "file:/in/b1/", "insurance_claims.csv", "csv"),
        (2, 20, "file:/in/b2/", "car_insurance_claims.csv", "csv"),
    ], "batch_id long, file_id long, folder string, file_name string, source_format string")
    lines = spark.createDataFrame([
        (11, 1, "policy_state,incident_type"),
        (20, 1, "policy_state,incident_type,fraud_reported"),
        (20, 2, "OH,Theft,Y"),
    ], "file_id long, line_number int, line string")
    located = {r.batch_id: (r.file_id, r.candidate_rank) for r in locate_sources(files, lines).collect()}
    assert located == {1: (None, None), 2: (20, 3)}
    with pytest.raises(NoSourceError):
        require_source(locate_sources(files, lines), 1)
    reasons = {r.file_id: r.reason for r in landing.source_candidates(files, lines).collect()}
    assert reasons[10] == "not a candidate name or location"
    assert reasons[11] == "no data record after the header"
    typed = landing.typed_located(landing.located_records(files, lines), claim_schema())
    report = {r.batch_id: r for r in landed.batch_report(files, typed).collect()}
    assert (report[1].rows_loaded, report[2].rows_loaded, report[2].fraud_positive) == (0, 1, 0)
    failures = landed.empty_batches(landed.batch_report(files, typed)).collect()
    assert [r.batch_id for r in failures] == [1]
    with pytest.raises(landed.EmptyBatchError):
        landed.require_loaded(landed.batch_report(files, typed), 1)


def test_data_line_found_wherever_it_is(spark):
    # Made-up lines for the test: file 1 has its first data row after three
    # blank lines, file 2 never has one, file 3 has one right away.
    rows = ([(1, 1, "a,b")] + [(1, i, "\r") for i in range(2, 5)] + [(1, 5, "x,y")]
            + [(2, 1, "a,b")] + [(2, i, "") for i in range(2, 6)]
            + [(3, 1, "a,b"), (3, 2, "x,y")])
    lines = spark.createDataFrame(rows, "file_id long, line_number int, line string")
    found = {r.file_id: (r.n_lines, r.has_data) for r in landing.line_counts(lines).collect()}
    assert found == {1: (5, True), 2: (5, False), 3: (2, True)}


def test_validation_job_writes_counts_and_quarantine(spark, data_root, scratch):
    from claimlens.sources import extracts

    data_dir = os.path.join(data_root, "odd")
    target = os.path.join(scratch, "quarantine")
    got = sorted(map(tuple, landed.validate_extract_records(spark, data_dir, target).collect()))
    files, lines = landed.load_listing(spark, data_dir)
    assert got == sorted(map(tuple, extracts.validate_records(files, lines).collect()))
    quarantined = sorted(map(tuple, landed.quarantine_table(spark, target).collect()))
    assert quarantined == sorted(map(tuple, extracts.quarantined_records(
        extracts.record_shapes(files, lines)).collect()))
    assert len(quarantined) == sum(r[2] + r[3] + r[4] for r in got)


def test_upload_fails_a_batch_without_local_extract(spark):
    from claimlens.sources.landing import NoSourceError, local_extracts, require_local_extract
    # Made-up listing for the test.
    files = spark.createDataFrame([
        (1, 10, "hdfs://nn/b1/", "car_insurance_claims.csv", "csv"),
        (2, 20, "file:/in/b2/", "insurance.csv", "csv"),
        (2, 21, "file:/in/b2/", "car_insurance_claims.csv", "csv"),
    ], "batch_id long, file_id long, folder string, file_name string, source_format string")
    chosen = local_extracts(files)
    assert require_local_extract(chosen, 2) == 21
    with pytest.raises(NoSourceError):
        require_local_extract(chosen, 1)


def test_staging_replaces_only_its_batches(spark, scratch):
    # Made-up listing and lines for the test.
    files = spark.createDataFrame([(1, 10, "file:/in/b1/", "insurance.csv", "csv"),
                                   (2, 20, "file:/in/b2/", "insurance.csv", "csv")],
                                  "batch_id long, file_id long, folder string, file_name string, source_format string")
    lines = spark.createDataFrame([(10, 1, "a"), (10, 2, "1"), (20, 1, "a"), (20, 2, "2")],
                                  "file_id long, line_number int, line string")
    target = os.path.join(scratch, "staged")
    chosen = landing.local_extracts(files)
    landing.stage_lines(files, lines, chosen.filter("batch_id = 1"), target)
    landing.stage_lines(files, lines, chosen.filter("batch_id = 2"), target)
    changed = lines.withColumn("line", F.concat("line", F.lit("!")))
    landing.stage_lines(files, changed, chosen.filter("batch_id = 2"), target)
    got = sorted((r.batch_id, r.line) for r in landing.staged_copy(spark, target).collect())
    assert got == [(1, "1"), (1, "a"), (2, "2!"), (2, "a!")]


def test_batch_failures_agree_with_typed_load(spark, data_root):
    for name in ("sf0.01", "sf0.1"):
        data_dir = os.path.join(data_root, name)
        files, _ = landed.load_listing(spark, data_dir)
        full = landed.batch_report(files, landed.landed_claims(spark, data_dir))
        want = {r.batch_id for r in full.filter("rows_loaded = 0").collect()}
        assert {r.batch_id for r in landed.landed_batch_failures(spark, data_dir).collect()} == want
