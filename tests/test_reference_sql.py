"""Every job with reference SQL returns the same rows as that SQL run by DuckDB."""

import os

import pytest

from claimlens.plans import claims, landed, members, published, report, spelling, versions
from duckdb_reference import assert_matches

CLAIMS_JOBS = [
    "cleaned_claims", "cleaning_audit", "numeric_profile", "numeric_profile_all_columns",
    "numeric_profile_by_fraud_label", "fraud_share", "category_amounts",
    "claim_amounts_by_incident_type", "top_categories", "top_categories_all_strings",
    "sample_claims", "scatter_pairs", "fraud_by_car_type", "age_band_fraud_share",
    "numeric_histograms", "age_histogram", "numeric_pair_correlations", "dataset_shape",
    "age_summary", "age_band_counts", "gender_share", "column_null_audit", "preview_claims",
    "schema_overview", "column_roles", "claims_summary_stats", "select_by_name", "select_by_type",
    "city_claims", "claims_of_size",
]
MEMBER_JOBS = ["member_charges_by_region", "member_numeric_profile", "member_gender_share",
               "member_top_categories"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", CLAIMS_JOBS)
def test_claims_job_matches_sql(spark, data_dir, name):
    assert_matches(getattr(claims, name)(spark, data_dir), data_dir, getattr(claims, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", MEMBER_JOBS)
def test_member_job_matches_sql(spark, data_dir, name):
    assert_matches(getattr(members, name)(spark, data_dir), data_dir, getattr(members, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["current_claims", "claim_change_log", "policy_claim_history", "claims_development"])
def test_claim_versions_match_sql(spark, data_dir, name):
    assert_matches(getattr(versions, name)(spark, data_dir), data_dir, getattr(versions, name.upper() + "_SQL"))


def test_standardised_claims_match_sql(spark, data_dir, scratch):
    assert_matches(spelling.standardised_claims(spark, data_dir, scratch), data_dir, spelling.STANDARDISED_CLAIMS_SQL)


def test_reconciled_files_match_sql(spark, data_dir, scratch):
    assert_matches(landed.reconcile_landed_files(spark, data_dir, scratch), data_dir,
                   landed.RECONCILE_LANDED_FILES_SQL)


def test_published_extracts_match_sql(spark, data_dir, scratch):
    assert_matches(published.publish_claims_extracts(spark, data_dir, scratch), data_dir,
                   published.PUBLISH_CLAIMS_EXTRACTS_SQL)


def test_locate_source_matches_sql(spark, data_dir):
    assert_matches(landed.locate_source(spark, data_dir), data_dir, landed.LOCATE_SOURCE_SQL)


def test_report_counts_match_sql(spark, data_dir, scratch):
    assert_matches(report.claims_report(spark, data_dir, output=scratch), data_dir, report.CLAIMS_REPORT_SQL)


def test_profile_files_matches_sql(spark, data_dir):
    assert_matches(landed.profile_files(spark, data_dir), data_dir, landed.PROFILE_FILES_SQL)


def test_validation_matches_sql(spark, data_dir, scratch):
    import os

    got = landed.validate_extract_records(spark, data_dir, os.path.join(scratch, "quarantine"))
    assert_matches(got, data_dir, landed.VALIDATE_EXTRACT_RECORDS_SQL)


def test_upload_matches_sql(spark, data_dir, scratch):
    import os

    got = landed.upload_claims_extract(spark, data_dir, target=os.path.join(scratch, "staged"))
    assert_matches(got, data_dir, landed.UPLOAD_CLAIMS_EXTRACT_SQL)


def test_batch_failures_match_sql(spark, data_dir):
    assert_matches(landed.landed_batch_failures(spark, data_dir), data_dir, landed.LANDED_BATCH_FAILURES_SQL)


def test_source_rejections_match_sql(spark, data_dir):
    assert_matches(landed.source_rejections(spark, data_dir), data_dir, landed.SOURCE_REJECTIONS_SQL)


def test_member_report_matches_sql(spark, data_dir, scratch):
    assert_matches(report.member_report(spark, data_dir, output=scratch), data_dir, report.MEMBER_REPORT_SQL)
