"""Load, update, publish and inspect a subscriber lakehouse, or run a built-in job."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

from tierhouse.cli import commands
from tierhouse.operators.quality import QualityGateError
from tierhouse.plans.lakehouse import LAYER_NAMES
from tierhouse.plans.medallion import STAGES

EXIT_REFUSED = 3


def _parse_layer_setting(text: str) -> tuple[str, str]:
    layer, _, value = text.partition("=")
    if layer not in LAYER_NAMES or not value:
        raise ArgumentTypeError(f"expected LAYER=VALUE, with a layer of {LAYER_NAMES}")
    return layer, value


def _build_parser() -> ArgumentParser:
    layer_kwargs = {"type": _parse_layer_setting, "action": "append", "default": []}
    lake_parser = ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--root", required=True, help="the folder that holds the layers"
    )
    lake_parser.add_argument(
        "--database", metavar="LAYER=NAME", help="a layer's database", **layer_kwargs
    )
    lake_parser.add_argument(
        "--folder", metavar="LAYER=PATH", help="a layer's folder", **layer_kwargs
    )
    feed_parser = ArgumentParser(add_help=False)
    feed_parser.add_argument(
        "--changes", required=True, help="a folder of Parquet files with changes"
    )
    table_parser = ArgumentParser(add_help=False)
    table_parser.add_argument("layer", choices=LAYER_NAMES)
    table_parser.add_argument("table")

    parser = ArgumentParser(prog="tierhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ):
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run_parser = add_command("run", commands.run, lake_parser)
    run_parser.add_argument("--archives", help="a zip file, or a folder of them")
    run_parser.add_argument(
        "--lenient", action="store_true", help="no gates; drop facts with null keys"
    )
    run_parser.add_argument(
        "--accumulate", action="store_true", help="keep the earlier deliveries' files"
    )
    run_parser.add_argument(
        "--buckets", type=int, help="buckets of customer tables; by default by size"
    )
    stage_group = run_parser.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--stage", nargs="+", choices=STAGES, help="run only these stages"
    )
    stage_group.add_argument(
        "--resume", action="store_true", help="skip what the last run finished"
    )

    add_command("export", commands.export, lake_parser)
    add_command("merge", commands.merge, lake_parser)
    add_command("apply", commands.apply_changes, lake_parser, feed_parser)
    add_command("train", commands.train, lake_parser)

    stream_parser = add_command("stream", commands.stream, lake_parser, feed_parser)
    stream_parser.add_argument("sink", choices=commands.SINKS)
    stream_parser.add_argument(
        "--every", help="keep running, with a batch this often, as in '1 minute'"
    )

    add_command("compact", commands.compact_table, lake_parser, table_parser)

    publish_parser = add_command("publish", commands.publish_gold, lake_parser)
    publish_parser.add_argument(
        "--table", nargs="+", help="the tables to copy; by default the star"
    )

    preview_parser = add_command(
        "preview", commands.preview_table, lake_parser, table_parser
    )
    preview_parser.add_argument("--rows", type=int, default=10)

    add_command("jobs", commands.list_jobs)

    job_parser = add_command("job", commands.run_job)
    job_parser.add_argument("name")
    job_parser.add_argument(
        "--data-dir", required=True, help="the folder of input tables"
    )
    job_parser.add_argument("--output", help="a new folder for the result, as Parquet")
    job_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 2 for a usage error and 3 for a quality gate failure."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tierhouse").setLevel(logging.INFO)
    try:
        args.handler(args)
    except QualityGateError as gate_error:
        print(f"Refused: {gate_error}", file=sys.stderr)
        return EXIT_REFUSED
    except commands.UsageError as error:
        parser.error(str(error))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.error(f"nothing is stored at {error.getMessageParameters()['path']}")
    return 0
