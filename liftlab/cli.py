"""Run the library's queries and jobs from the command line or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from liftlab.jobs.analysis import run_analysis, run_study
from liftlab.jobs.ingest import ingest_order_lines
from liftlab.jobs.lifecycle_table import LifecycleTable
from liftlab.jobs.order_table import OrderTable
from liftlab.operators.density import SPEND_CURVES, CurveSpec
from liftlab.plans.catalog import QUERIES
from liftlab.plans.marketplace import Marketplace
from liftlab.plans.orders import run_sql
from liftlab.schemas import ORDER_FEED
from liftlab.session import build_session
from liftlab.sources.files import write_table
from liftlab.sources.text_files import read_lines_stream, read_lines
from liftlab.streaming.churn_alerts import ChurnAlertStream
from liftlab.streaming.daily_totals import DailyTotalsStream
from liftlab.streaming.ingest import OrderIngestStream
from liftlab.streaming.orders import LatestOrdersStream, LifecycleStream
from liftlab.streaming.replay import (
    MAX_BATCH_BYTES,
    ALL_FILES_OPTIONS,
    read_parquet_stream,
)
from liftlab.streaming.verdicts import LiftVerdictStream
from liftlab.streaming.weekly_close import WeeklyCloseStream

# Maps each streaming job name to its class and the static tables it needs besides the stream.
STREAMS = {
    "ingest": (OrderIngestStream, ()),
    "orders": (LatestOrdersStream, ()),
    "weekly-close": (WeeklyCloseStream, ()),
    "lifecycle": (LifecycleStream, ()),
    "churn-alerts": (ChurnAlertStream, ()),
    "daily-totals": (DailyTotalsStream, ("ab_test_ref",)),
    "verdicts": (LiftVerdictStream, ("ab_test_ref", "restaurant")),
}


def _parse_query_parameters(name: str, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments typed like the query's defaults."""
    parameters = inspect.signature(QUERIES[name]).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.default is not p.empty}
    parsers = {date: date.fromisoformat, int: int, float: float, dict: json.loads}
    values = {}
    for assignment in assignments:
        parameter, _, raw_value = assignment.partition("=")
        if parameter not in defaults:
            raise ValueError(
                f"{name} has no parameter {parameter}; it has {list(defaults)}."
            )
        try:
            values[parameter] = parsers.get(type(defaults[parameter]), str)(raw_value)
        except ValueError as error:
            raise ValueError(
                f"{parameter} needs a value like {defaults[parameter]}."
            ) from error
    return values


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return QUERIES[args.name](
        spark, args.data, **_parse_query_parameters(args.name, args.set)
    )


def _run_sql_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_sql(spark, args.data, args.statement)


def _run_analyse_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_analysis(spark, args.paths, args.output)


def _run_study_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    study = run_study(spark, args.paths, args.output, args.curve or SPEND_CURVES)
    return spark.sql(args.sql) if args.sql else study.lift_verdict


def _run_merge_orders_command(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    ingest_result = ingest_order_lines(read_lines(spark, args.path), args.output)
    order_table = OrderTable(spark, f"{args.output}/orders")
    order_table.merge(ingest_result.rows)
    lifecycle_table = LifecycleTable(order_table, f"{args.output}/lifecycle_segments")
    return lifecycle_table.differences(lifecycle_table.refresh())


def _run_stream_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_class, static_tables = STREAMS[args.job]
    if static_tables and not args.data:
        raise ValueError(
            f"The {args.job} stream needs --data for {', '.join(static_tables)}."
        )
    job = job_class(
        spark, args.output, *map(Marketplace(spark, args.data).table, static_tables)
    )
    if job_class is OrderIngestStream:
        stream_df = read_lines_stream(
            spark,
            args.source,
            maxBytesPerTrigger=str(MAX_BATCH_BYTES),
            **ALL_FILES_OPTIONS,
        )
    else:
        stream_df = read_parquet_stream(spark, args.source, ORDER_FEED)
    job.start(stream_df, args.interval).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="liftlab", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the queries")

    def add_command(
        name: str, handler: object, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--export", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--format", default="parquet", help="the format of --export"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="rows to show without --export"
        )
        return subparser

    data_kwargs = {"metavar": "FOLDER", "help": "the folder of Parquet tables"}
    output_kwargs = {
        "metavar": "FOLDER",
        "required": True,
        "help": "where the job keeps its tables",
    }

    query_parser = add_command("query", _run_query_command, "run a named query")
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("--data", required=True, **data_kwargs)
    query_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )

    sql_parser = add_command(
        "sql", _run_sql_command, "run SQL over the cleaned and derived relations"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--data", required=True, **data_kwargs)

    analyse_parser = add_command(
        "analyse", _run_analyse_command, "go from source files to stored lift verdicts"
    )
    analyse_parser.add_argument(
        "paths", nargs="+", help="files, folders or glob patterns"
    )
    analyse_parser.add_argument("--output", **output_kwargs)

    study_parser = add_command(
        "study",
        _run_study_command,
        "land source files and store frequency, verdicts and curves",
    )
    study_parser.add_argument(
        "paths", nargs="+", help="files, folders or glob patterns"
    )
    study_parser.add_argument("--output", **output_kwargs)
    study_parser.add_argument(
        "--curve", action="append", type=CurveSpec.parse, metavar="SEGMENT:METRIC:CAP"
    )
    study_parser.add_argument(
        "--sql", help="show this statement's result instead of the verdicts"
    )

    merge_parser = add_command(
        "merge-orders",
        _run_merge_orders_command,
        "merge JSON orders and refresh the labels",
    )
    merge_parser.add_argument(
        "path", help="a file, folder or glob pattern of JSON Lines"
    )
    merge_parser.add_argument("--output", **output_kwargs)

    stream_parser = add_command(
        "stream",
        _run_stream_command,
        "keep tables current from a folder of arriving files",
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "source", help="JSON Lines for ingest, else the Parquet order feed"
    )
    stream_parser.add_argument("--output", **output_kwargs)
    stream_parser.add_argument("--data", **data_kwargs)
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return
    try:
        result_df = args.run(build_session(), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.error(str(error))
    if args.export:
        write_table(result_df, args.export, args.format)
    else:
        result_df.show(args.rows, truncate=False)
