"""Run one of the reports over a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence

from fieldtally.llm import reports
from fieldtally.session import build_session
from fieldtally.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m fieldtally.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="REPORT", required=True)
    for name, report in inspect.getmembers(reports, inspect.isfunction):
        if report.__module__ == reports.__name__ and report is not reports.read_table:
            subparser = subparsers.add_parser(
                name, help=report.__doc__, description=report.__doc__
            )
            subparser.add_argument(
                "--source", required=True, help="folder of <table>.parquet"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(report=report)
    args = parser.parse_args(argv)

    spark = build_session()
    with scratch_scope(spark):
        args.report(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
