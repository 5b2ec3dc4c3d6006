"""Command-line interface for running reports, loading geography data, and executing SQL or named queries."""

import argparse
import inspect
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartatlas.jobs.geography_loads import BLOCKS_TABLE, load_geography_file
from cartatlas.jobs.reports import ReportRun
from cartatlas.operators.ranking import DEFAULT_TOP_N
from cartatlas.queries.catalogue import all_queries
from cartatlas.session import start_session
from cartatlas.sinks.jdbc import SETTINGS_PREFIX, DatabaseSettings
from cartatlas.sinks.session_store import get_report_store
from cartatlas.workspace import TABLE_FOLDER_SETTING

logger = logging.getLogger(__name__)


def _create_session(options: argparse.Namespace) -> SparkSession:
    folder_conf = (
        {TABLE_FOLDER_SETTING: options.table_folder} if options.table_folder else {}
    )
    return start_session(options.master, {**dict(options.conf), **folder_conf})


def _run_reports(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    if not (
        spark.conf.get(TABLE_FOLDER_SETTING, None)
        or DatabaseSettings.from_session(spark)
    ):
        raise SystemExit(
            f"Set {SETTINGS_PREFIX}url or pass --table-folder to say where the reports are stored."
        )
    run = ReportRun(get_report_store(spark), run_id=options.run_id, top=options.top)
    logger.info("If this run stops, pass --run-id %s to finish it", run.run_id)
    run.execute_on_files(spark, options.purchases, options.geography)


def _load_geography(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    if not spark.conf.get(TABLE_FOLDER_SETTING, None):
        raise SystemExit("Pass --table-folder to say where the table is stored.")
    logger.info(
        "%s now holds %d entries",
        BLOCKS_TABLE,
        load_geography_file(spark, options.path).count(),
    )


def _run_sql(options: argparse.Namespace) -> None:
    _create_session(options).sql(options.statement).show(options.show, truncate=60)


def _run_query(options: argparse.Namespace) -> None:
    result = all_queries()[options.name](_create_session(options), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=60)


def _list_queries(_options: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:28}{inspect.getdoc(query)}" for name, query in all_queries().items()
        )
    )


def _parse_conf(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    common.add_argument(
        "--table-folder",
        help="where geo_blocks and, without a database, the reports are kept",
    )
    common.add_argument(
        "--conf",
        type=_parse_conf,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(prog="cartatlas", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    report = subparsers.add_parser(
        "report", parents=[common], help="store and print the three top-ten reports"
    )
    report.add_argument(
        "--purchases", required=True, help="a purchase CSV file or a folder of them"
    )
    report.add_argument("--geography", required=True, help="the geography file")
    report.add_argument(
        "--run-id", default=uuid.uuid4().hex, help="the id of a stopped run to finish"
    )
    report.add_argument(
        "--top", type=int, default=DEFAULT_TOP_N, help="the length of each ranking"
    )
    report.set_defaults(command=_run_reports)

    load = subparsers.add_parser(
        "load-geography",
        parents=[common],
        help="replace the table geo_blocks from a file",
    )
    load.add_argument("path", metavar="PATH", help="the geography file")
    load.set_defaults(command=_load_geography)

    sql = subparsers.add_parser(
        "sql",
        parents=[common],
        help="run a statement on the tables of the table folder",
    )
    sql.add_argument("statement", metavar="STATEMENT")
    sql.add_argument("--show", type=int, default=20, help="the number of rows to print")
    sql.set_defaults(command=_run_sql)

    query = subparsers.add_parser(
        "query", parents=[common], help="run a query on a data folder"
    )
    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="NAME",
        help="a name from the list command",
    )
    query.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder with the Parquet tables"
    )
    query.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    query.add_argument(
        "--show",
        type=int,
        default=20,
        help="the number of rows to print without --output",
    )
    query.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartatlas").setLevel(logging.INFO)
    options.command(options)
