"""Run a report over a folder of corpus tables, from the command line or through spark-submit."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from liftlab.llm import queries
from liftlab.session import build_session
from liftlab.sources.files import write_table

REPORTS = (
    queries.substring_dedup,
    queries.simhash_groups,
    queries.benchmark_contamination,
    queries.license_scan,
    queries.secret_scan,
    queries.language_id,
    queries.quality_outliers,
    queries.quality_scores,
    queries.source_mix,
    queries.chat_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="liftlab.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--data", required=True, help="the folder of Parquet tables"
        )
        subparser.add_argument(
            "--export", metavar="FOLDER", help="write the result to a new folder"
        )
    args = parser.parse_args(argv)
    result = args.report(build_session(), args.data)
    if args.export:
        write_table(result, args.export)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
