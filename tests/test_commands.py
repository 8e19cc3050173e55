"""Commands that fail for a failed batch, publish extracts, and run SQL over the cleaned claims."""

import os

import pytest

from claimlens.__main__ import main
from claimlens.plans import claims, landed, published
from claimlens.sources.publishing import published as current_copy
from claimlens.sources.landing import NoSourceError
from claimlens.workspace import output_path


@pytest.fixture(scope="module")
def listing(spark, tmp_path_factory):
    """Landed files made up for the test: a good batch, an empty one, one without a local extract, a truncated one."""
    folder = str(tmp_path_factory.mktemp("landed"))
    local, away = "file:/in/", "hdfs://node/in/"
    files = [(1, 1, local, 1), (2, 2, local, 2), (3, 3, away, 3), (4, 4, local, 4), (5, 5, local, 5)]
    spark.createDataFrame(
        [(f, b, where, "insurance_claims.csv", "csv", at) for f, b, where, at in files],
        "file_id bigint, batch_id bigint, folder string, file_name string, source_format string, at int").selectExpr(
        "* except (at)", "cast(timestamp_seconds(at) as timestamp_ntz) landed_at").write.parquet(f"{folder}/extract_files.parquet")
    lines = [(1, ["case_number,age", "1,30", "2,31"]), (2, ["case_number,age"]), (4, ["case_number,age", "3,40"]), (5, ["age", "9"])]
    spark.createDataFrame([(f, i, line) for f, text in lines for i, line in enumerate(text, 1)],
                          "file_id bigint, line_number int, line string").write.parquet(f"{folder}/claim_extract_lines.parquet")
    spark.createDataFrame([(1, 1, 2), (4, 1, 7)], "file_id bigint, block_number int, records_sent int").write.parquet(
        f"{folder}/extract_send_log.parquet")
    return folder


def test_publishes_sound_extracts_and_lists_the_others(spark, listing, scratch, capsys):
    place = os.path.join(scratch, "place")
    with pytest.raises(SystemExit, match="batches 2, 3, 4"):
        main(["publish", "--data-dir", listing, "--place", place])
    failed = spark.read.parquet(f"{place}/failed_batches").collect()
    assert {(r.batch_id, r.reason) for r in failed} == {(2, "empty"), (3, "no file"), (4, "truncated")}
    assert [r.line for r in published.published_extract(spark, place).orderBy("line_number").collect()] == ["age", "9"]
    rows = [tuple(r)[2:] for r in published.publish_claims_extracts(spark, listing).orderBy("batch_id").collect()]
    assert rows == [("published", 1, 2), ("empty", 1, 2), ("no file", 1, 2), ("truncated", 1, 2), ("published", 5, 1)]


def test_a_stopped_run_leaves_the_published_extract(spark, listing, scratch, monkeypatch):
    published.publish_claims_extracts(spark, listing, scratch)
    before = current_copy(spark, scratch)

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(published, "copy_extracts", stop)
    with pytest.raises(KeyboardInterrupt):
        published.publish_claims_extracts(spark, listing, scratch)
    assert current_copy(spark, scratch) == before
    assert published.published_extract(spark, scratch).count() == 2


@pytest.mark.parametrize("job, error", [
    ("locate_source", NoSourceError), ("upload_claims_extract", NoSourceError), ("landed_batch_report", landed.EmptyBatchError)])
def test_a_job_fails_for_a_failed_batch_only(spark, listing, job, error):
    batch = {"locate_source": 2, "upload_claims_extract": 3, "landed_batch_report": 2}[job]
    assert main(["job", job, "--data-dir", listing, "--batch", "1"]) == 0
    with pytest.raises(error):
        main(["job", job, "--data-dir", listing, "--batch", str(batch)])
    table = {"locate_source": "located_sources", "upload_claims_extract": "uploaded_extracts", "landed_batch_report": "loaded_batches"}
    assert batch in {r.batch_id for r in spark.read.parquet(output_path(spark, table[job], "failed_batches")).collect()}


def test_sql_with_parameters(spark, sf0001, capsys):
    sql = "select count(*) as n from insurance_data where insured_sex = :sex"
    main(["query", sql, "--data-dir", sf0001, "--set", "sex=x' or '1'='1"])
    assert "|0  |" in capsys.readouterr().out
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        claims.query_cleaned_claims(spark, sf0001, sql, {})
