"""Run a corpus job and store its result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tierhouse.llm.jobs import JOBS
from tierhouse.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(prog="python -m tierhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        job_parser.add_argument(
            "--data-dir", required=True, help="the folder of input tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="a new folder for the Parquet result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(start_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
