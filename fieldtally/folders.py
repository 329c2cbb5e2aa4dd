"""List the Parquet folders of a job-managed table, one per line.

External tools should read the current folders and derive the period from each folder's name.
Superseded folders may be deleted while no job is using the table. This command is read-only.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql.types import StructType

from fieldtally.session import build_session
from fieldtally.sources.period_table import PeriodTable


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m fieldtally.folders", description=__doc__
    )
    parser.add_argument("which", choices=["current", "superseded"])
    parser.add_argument("table", help="the target of a job")
    args = parser.parse_args(argv)

    table = PeriodTable(build_session(), args.table, StructType())
    version = table.current()
    if not version.number:
        parser.error(f"no table has been written to {table.path}")
    current_folders = [f"{table.path}/{folder}" for folder in sorted(version.folders)]
    for folder in (
        current_folders if args.which == "current" else table.unused_folders()
    ):
        print(folder)


if __name__ == "__main__":
    main()
