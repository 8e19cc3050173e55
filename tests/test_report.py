"""The whole report: every result accounted for, skipped roles, empty input."""

import json
import os

import pytest

from claimlens.operators.profile import EmptyTableError
from claimlens.plans import claims, members, report


def test_claims_report_counts_match_each_result(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = {r.result_name: r for r in report.claims_report(spark, data_dir, output=scratch).collect()}
    assert set(rows) == set(report.RESULT_NAMES)
    assert all(r.status == "produced" for r in rows.values())
    for name in report.RESULT_NAMES:
        assert rows[name].row_count == getattr(claims, name)(spark, data_dir).count(), name
    facts = json.loads(open(next(
        os.path.join(scratch, "_run", f) for f in os.listdir(os.path.join(scratch, "_run"))
        if f.startswith("part"))).read())
    assert facts["columns_analysed"] == 41 and facts["source"].endswith("insurance_claims.parquet")
    assert spark.sql(f"select count(*) from {report.DEFAULT_VIEW}").first()[0] == \
        claims.load_cleaned_claims(spark, data_dir).count()
    header = open(next(os.path.join(scratch, "claims_summary_stats", f)
                       for f in os.listdir(os.path.join(scratch, "claims_summary_stats"))
                       if f.endswith(".csv"))).readline()
    assert header.startswith("column_name,count,mean")


def test_report_rerun_gives_same_rows(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    first = sorted(map(tuple, report.claims_report(spark, data_dir, output=scratch).collect()), key=str)
    second = sorted(map(tuple, report.claims_report(spark, data_dir, output=scratch).collect()), key=str)
    assert first == second


def test_member_report_skips_missing_roles(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    rows = {r.result_name: r for r in report.member_report(spark, data_dir, output=scratch).collect()}
    assert {n for n, r in rows.items() if r.status == "skipped"} == {"fraud_share", "category_amounts"}
    assert rows["fraud_share"].row_count is None
    assert rows["top_categories"].row_count == members.member_top_categories(spark, data_dir).count()
    assert rows["numeric_profile"].row_count == 5


def test_empty_input_stops_before_output(spark, data_root, scratch):
    raw = claims.load_claims(spark, os.path.join(data_root, "sf0.001")).limit(0)
    with pytest.raises(EmptyTableError):
        report.run_report(spark, raw, os.path.join(scratch, "out"))
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_cached_input_gives_same_status(spark, data_root, scratch):
    import os as _os

    data_dir = _os.path.join(data_root, "sf0.001")
    plain = sorted(map(tuple, report.claims_report(spark, data_dir, output=_os.path.join(scratch, "a")).collect()),
                   key=str)
    cached = sorted(map(tuple, report.claims_report(spark, data_dir, output=_os.path.join(scratch, "b"),
                                                    cache_input=True).collect()), key=str)
    assert plain == cached
