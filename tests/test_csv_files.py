"""CSV files on paths: locating, permissive reading, profiling, lossless staging."""

import os

import pytest

from claimlens.sources import csv_files
from claimlens.sources.landing import NoSourceError


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


# Made-up claim rows for the tests.
GOOD = ("id,Age,insured_sex,policy_state,fraud_reported\n"
        "1,25,MALE,OH,Y\n2,26,FEMALE,OH,N\n")


def test_locate_picks_first_with_a_data_row(spark, scratch):
    header_only = _write(scratch, "header_only.csv", "id,Age\n")
    good = _write(scratch, "good.csv", GOOD)
    located = csv_files.locate_csv(spark, [os.path.join(scratch, "missing.csv"), header_only, good])
    assert located.path == good
    assert set(located.rejected) == {os.path.join(scratch, "missing.csv"), header_only}
    with pytest.raises(NoSourceError):
        csv_files.locate_csv(spark, [header_only])


def test_read_pads_short_rows_and_cuts_long_ones(spark, scratch):
    path = _write(scratch, "ragged.csv", "a,b,c\n1,2\n1,2,3,4\n")
    rows = [tuple(r) for r in csv_files.read_csv(spark, path).orderBy("c").collect()]
    assert rows == [(1, 2, None), (1, 2, 3)]


def test_profile_counts_quoted_newlines_as_one_record(spark, scratch):
    path = _write(scratch, "quoted.csv",
                  'id,"city, state",note\n1,"Dayton, OH","two\nlines"\n2,"Gary, IN",ok\n')
    one = csv_files.profile_csv(spark, path, multi_line=True).first()
    assert (one.line_count, one.column_count, one.record_count) == (4, 3, 2)
    assert one.size_bytes == os.path.getsize(path)
    assert csv_files.profile_csv(spark, path).first().record_count == 3


def test_staging_keeps_spaces_and_quotes(spark, scratch):
    source = _write(scratch, "src.csv", 'a,b\n" x ","say ""hi"""\n')
    target = os.path.join(scratch, "staged")
    csv_files.stage_csv(spark, source, target)
    csv_files.stage_csv(spark, source, target)
    back = [tuple(r) for r in spark.read.options(**csv_files.LOSSLESS_READ).csv(csv_files.staged_folder(spark, target)).collect()]
    assert back == [(" x ", 'say "hi"')]
    info = csv_files.verify_staged(spark, target).first()
    assert (info.row_count, info.column_count, info.column_names) == (1, 2, ["a", "b"])
    assert info.size_bytes > 0
    with pytest.raises(ValueError, match="overlaps"):
        csv_files.stage_csv(spark, scratch, os.path.join(scratch, "inside"))


def test_write_summary_and_view(spark, scratch):
    path = _write(scratch, "good.csv", GOOD)
    df = csv_files.register_view(csv_files.read_csv(spark, path), "csv_test_view")
    assert spark.sql("select count(*) from csv_test_view").first()[0] == 2
    out = csv_files.write_summary(df.describe(), os.path.join(scratch, "summary"))
    assert spark.read.csv(out, header=True).count() == 5


def test_a_stopped_run_leaves_the_staged_copy(spark, scratch, monkeypatch):
    source, target = _write(scratch, "src.csv", "a,b\n1,2\n"), os.path.join(scratch, "staged")
    csv_files.stage_csv(spark, source, target)

    def stop(*args, **facts):
        raise KeyboardInterrupt

    monkeypatch.setattr(csv_files, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        csv_files.stage_csv(spark, _write(scratch, "new.csv", "a\n5\n6\n"), target)
    info = csv_files.verify_staged(spark, target).first()
    assert (info.row_count, info.column_names) == (1, ["a", "b"])


def test_columns_of_a_schema_are_found_by_name(spark, scratch):
    path = _write(scratch, "turned.csv", "c,x,b,a\ntext,0,2.5,1\n")
    assert csv_files.read_csv(spark, path, "a int, b double, c string").collect() == [(1, 2.5, "text")]
    with pytest.raises(csv_files.MissingColumnsError, match="no column d"):
        csv_files.read_csv(spark, path, "a int, d int")
