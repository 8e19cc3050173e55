"""Physical plan properties that matter at scale."""

import os
import re

import pytest

from claimlens.plans import claims, landed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan, table):
    return len(re.findall(r"FileScan parquet [^\n]*" + table, plan))


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", ["cleaning_audit", "numeric_profile", "top_categories", "fraud_share",
                                  "category_amounts", "claims_summary_stats", "column_null_audit",
                                  "approx_distinct_values"])
def test_one_scan_and_no_python(spark, data_dir, name):
    plan = _plan(getattr(claims, name)(spark, data_dir))
    assert _scans(plan, "insurance_claims") == 1, plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_correlations_read_the_table_once_after_the_means(spark, data_dir):
    df = claims.numeric_pair_correlations(spark, data_dir)
    df.collect()
    final = _plan(df).split("\n+- == Initial Plan")[0]
    # The plan names a subquery where it is used and where it runs; another one would have another number.
    assert len(set(re.findall(r"(?<!ReusedSubquery )Subquery (subquery#\d+)", final))) == 1
    assert "EvalPython" not in final


def test_cleaning_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(claims.numeric_profile(spark, data_dir))
    assert "PushedFilters: [IsNotNull(policy_state), IsNotNull(incident_type)" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(claims.fraud_share(spark, data_dir))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    names = {re.sub(r"#\d+L?$", "", part) for part in scanned.split(",")}
    assert names == {"policy_state", "incident_type", "collision_type", "incident_state",
                     "total_claim_amount", "fraud_reported"}


def test_top_values_limit_before_shuffle(spark, data_dir):
    plan = _plan(claims.top_categories_all_strings(spark, data_dir))
    partial = plan.index("WindowGroupLimit") if "Partial" in plan else -1
    assert "row_number(), 10, Partial" in plan and partial >= 0


def test_histogram_edges_are_broadcast_and_reused(spark, data_dir):
    df = claims.numeric_histograms(spark, data_dir)
    df.collect()
    plan = _plan(df)
    assert "BroadcastQueryStage" in plan
    # The per-column edges feed both the broadcast and the empty-bin grid from one exchange.
    assert re.search(r"ReusedExchange \[min#", plan)


def test_record_rebuild_shuffles_lines_once(spark, data_dir):
    df = landed.parse_extract_records(spark, data_dir)
    df.collect()
    plan = _plan(df)
    raw = re.findall(r"Exchange hashpartitioning\(file_id#\d+L, chunk#\d+L, \d+\), REPARTITION", plan)
    reused = re.findall(r"ReusedExchange \[file_id#\d+L, line_number#\d+, line#\d+, chunk#\d+L\]", plan)
    assert raw and reused
