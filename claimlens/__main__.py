"""Command line: run a claimlens job and save or show its result.

    python -m claimlens job fraud_share --data-dir /data/claims --show
    spark-submit --py-files claimlens.zip claimlens/__main__.py report --data-dir DIR --output OUT

``report`` and ``member-report`` run the whole report and print its status
table; ``report-csv`` does so for the first CSV location that holds claims;
``job NAME`` runs one job of ``claimlens.plans`` and either shows its rows or
writes them as Parquet to ``--output``, and with ``--batch`` ends with an error
if that landing batch failed; ``query`` prints the result of any SQL over the
cleaned claims; ``publish`` publishes the landed extracts at ``--place`` and ends
with an error if any batch failed; ``score`` ranks landed claims for review with
the model at ``--model``, which is learnt first if there is none; ``ingest`` processes every
landed extract in a landing folder once and exits; ``stream`` brings all
running results up to date with the claim files in a folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from claimlens.plans import claims, landed, members, model, published, report, scoring, spelling, versions
from claimlens.plans.claims import claim_schema
from claimlens.sources import landing
from claimlens.streaming import aggregates, ingest
from claimlens.workspace import guard_output

JOB_MODULES = (claims, members, landed, model, published, versions, spelling, scoring)
# What raises an error for a batch that a job could not serve.
BATCH_CHECKS = {"locate_source": landing.require_source, "upload_claims_extract": landing.require_local_extract,
                "landed_batch_report": landed.require_loaded}


def _job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("report", "member-report"):
        p = sub.add_parser(name)
        p.add_argument("--data-dir", required=True)
        p.add_argument("--output")
        p.add_argument("--cache-input", action="store_true",
                       help="keep the input table cached across the report's jobs")
    p = sub.add_parser("report-csv")
    p.add_argument("candidates", nargs="+", help="CSV locations, tried in this order")
    p.add_argument("--output")
    p = sub.add_parser("job")
    p.add_argument("name")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--output")
    p.add_argument("--show", action="store_true")
    p.add_argument("--batch", type=int, help=f"fail if this batch failed ({', '.join(BATCH_CHECKS)})")
    p = sub.add_parser("query")
    p.add_argument("sql", help="SQL over the table insurance_data, with :name for parameters")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="the value of a parameter")
    p = sub.add_parser("publish")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--place", required=True)
    p = sub.add_parser("score")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--output")
    p = sub.add_parser("ingest")
    p.add_argument("--landing", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--files-per-trigger", type=int, default=1)
    p = sub.add_parser("stream")
    p.add_argument("--landing", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--files-per-trigger", type=int)
    parser.add_argument("--spark-ui", action="store_true",
                        help="serve Spark's web UI while the job runs (off by default)")
    args = parser.parse_args(argv)
    if args.command == "job" and args.batch is not None and args.name not in BATCH_CHECKS:
        parser.error(f"--batch goes with {', '.join(BATCH_CHECKS)}")

    spark = (SparkSession.builder.appName(f"claimlens-{args.command}")
             .config("spark.ui.enabled", "true" if args.spark_ui else "false").getOrCreate())
    if args.command == "report":
        report.claims_report(spark, args.data_dir, args.output, args.cache_input).show(truncate=False)
    elif args.command == "member-report":
        report.member_report(spark, args.data_dir, args.output, args.cache_input).show(truncate=False)
    elif args.command == "report-csv":
        report.claims_report_from_csv(spark, args.candidates, args.output).show(truncate=False)
    elif args.command == "job":
        result = _job(args.name)(spark, args.data_dir)
        if args.output:
            result.write.mode("overwrite").parquet(guard_output(spark, args.output, args.data_dir))
        if args.show or not args.output:
            result.show(50, truncate=False)
        if args.batch is not None:
            BATCH_CHECKS[args.name](result, args.batch)
    elif args.command == "query":
        result = claims.query_cleaned_claims(spark, args.data_dir, args.sql, dict(p.split("=", 1) for p in args.set))
        result.show(1000, truncate=False)
    elif args.command == "publish":
        result = published.publish_claims_extracts(spark, args.data_dir, args.place)
        result.show(1000, truncate=False)
        failed = [row["batch_id"] for row in result.where("status != 'published'").select("batch_id").toLocalIterator()]
        if failed:
            raise SystemExit(f"not published: batches {', '.join(map(str, failed))}")
    elif args.command == "score":
        scoring.score_landed_claims(spark, args.data_dir, args.model, args.output).orderBy(
            "review_rank", "batch_id").show(50, truncate=False)
    elif args.command == "ingest":
        ingest.start_ingest(spark, args.landing, args.checkpoint, args.target, claim_schema(),
                            args.files_per_trigger).awaitTermination()
    elif args.command == "stream":
        aggregates.run_streaming_report(spark, args.landing, claim_schema(), args.checkpoint, args.state,
                                        args.files_per_trigger).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
