"""Run one of the corpus jobs and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from crewledger.llm import jobs
from crewledger.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_main_texts,
        jobs.quality_rule_verdicts,
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.near_duplicate_classes,
        jobs.document_fingerprints,
        jobs.conversation_windows,
        jobs.byte_bpe_round_trip,
        jobs.token_file_export,
        jobs.packing_plan,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    job_summaries = "\n".join(
        f"{name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        description=__doc__,
        epilog=job_summaries,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the names below"
    )
    parser.add_argument(
        "--source", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder in which the result gets the job's name",
    )
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    spark = build_session(f"crewledger {args.job}")
    job_kwargs = (
        {"output": f"{args.output}/token_files"}
        if job is jobs.token_file_export
        else {}
    )
    job(spark, args.source, **job_kwargs).write.parquet(f"{args.output}/{args.job}")


if __name__ == "__main__":
    main()
