"""Command-line interface: ``python -m frostline.llm JOB --data-dir FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from frostline.llm import jobs
from frostline.session import build_session

JOBS = (
    jobs.document_languages,
    jobs.near_duplicate_classes,
    jobs.documents_without_repeats,
    jobs.document_fingerprints,
    jobs.token_round_trip,
    jobs.packed_pieces,
    jobs.training_sequences,
    jobs.formatted_conversations,
    jobs.document_shards,
    jobs.archived_pages,
    jobs.nearest_embeddings,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="python -m frostline.llm", description="Spark jobs that prepare a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="folder with the input tables"
        )
        if "output_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output-dir",
                required=True,
                help="new folder for the files that the job makes",
            )
        subparser.add_argument(
            "--master", help="Spark master; that of spark-submit if left out"
        )
        subparser.add_argument(
            "--save-to",
            help="new folder to write the result to as Parquet, instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to")
    spark = build_session(options.pop("master"))
    result_df = job(spark, **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(truncate=48)


if __name__ == "__main__":
    main()
