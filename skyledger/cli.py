"""Command-line interface for listing jobs, running them and inspecting their output."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.plans.catalog import discover_jobs
from skyledger.session import RECOMMENDED_SETTINGS
from skyledger.storage.database import DatabaseConfig, build_table_ddl
from skyledger.storage.folders import SHARED_FOLDER_SETTING
from skyledger.storage.plain import list_replaced_folders
from skyledger.storage.target import FLIGHT_REPORTS, FLIGHTS_LAYOUT
from skyledger.storage.versioned import VersionedTable
from skyledger.streaming.runner import StreamSettings

# Read credentials from the environment so other users cannot see them in the process list.
CREDENTIAL_VARIABLES = {
    "user": "SKYLEDGER_DB_USER",
    "password": "SKYLEDGER_DB_PASSWORD",
}

_PASSTHROUGH_OPTIONS = ["output_dir", "run_id", "seed", "sql", "runs"]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``. Configure the master and resources via ``spark-submit``."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except argparse.ArgumentError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Flight data jobs on Spark."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="name and describe all jobs").set_defaults(
        command=_list_jobs
    )
    commands.add_parser("ddl", help="print the target tables' SQL").set_defaults(
        command=_print_ddl
    )

    show = commands.add_parser(
        "show", help="print the first rows of a table that a job stored"
    )
    show.set_defaults(command=_show_table)
    show.add_argument("table", help="the table's folder")
    show.add_argument("--rows", type=int, default=20, help="how many rows to print")

    superseded = commands.add_parser(
        "superseded", help="list the folders that a table no longer reads"
    )
    superseded.set_defaults(command=_list_superseded)
    superseded.add_argument("table", help="the table's folder")

    run = commands.add_parser("run", help="run one job")
    run.set_defaults(command=_run_job)
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name from the list"
    )
    run.add_argument("data_dir", help="the folder that holds the input")
    run.add_argument(
        "--output-dir", help="where the job keeps its tables and checkpoints"
    )
    run.add_argument(
        "--shared-dir", help="where scratch and Parquet copies of CSV files are kept"
    )
    run.add_argument(
        "--save", metavar="PATH", help="also write the result to a new Parquet folder"
    )
    run.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    run.add_argument("--run-id", help="the run of the whole job to start or to resume")
    run.add_argument(
        "--runs", type=int, help="how often a load runs; a second run changes nothing"
    )
    run.add_argument("--seed", type=int, help="the seed of a job that draws at random")
    run.add_argument("--sql", help="the statement for adhoc_flight_sql")
    run.add_argument(
        "--interval", help='keep a stream running with a batch every, say, "1 minute"'
    )
    run.add_argument("--jdbc-url", help="the database that holds the target table")
    run.add_argument(
        "--jdbc-table", help="the target table's name, if it is not the usual one"
    )
    run.add_argument(
        "--jdbc-option", nargs=2, action="append", metavar=("KEY", "VALUE")
    )
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _print_ddl(_: argparse.Namespace) -> None:
    for layout in (FLIGHTS_LAYOUT, FLIGHT_REPORTS):
        for statement in build_table_ddl(layout.name, layout):
            print(f"{statement};")


def _show_table(arguments: argparse.Namespace) -> None:
    spark = _create_spark_session("show")
    table = VersionedTable(spark, arguments.table)
    df = table.read() if table.exists() else spark.read.parquet(arguments.table)
    df.show(arguments.rows, truncate=False)


def _list_superseded(arguments: argparse.Namespace) -> None:
    spark = _create_spark_session("superseded")
    path = arguments.table
    for folder in VersionedTable(spark, path).superseded() + list_replaced_folders(
        spark, path
    ):
        print(folder)


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    options = _build_job_options(arguments)
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        raise argparse.ArgumentError(
            None, f"{arguments.job} takes no {', '.join(sorted(unknown))}"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = _create_spark_session(arguments.job, arguments.shared_dir)

    result = job(spark, arguments.data_dir, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
        result = spark.read.parquet(arguments.save)
    result.show(arguments.rows, truncate=False)


def _build_job_options(arguments: argparse.Namespace) -> dict[str, object]:
    passthrough = {name: getattr(arguments, name) for name in _PASSTHROUGH_OPTIONS}
    options = {name: value for name, value in passthrough.items() if value is not None}
    if arguments.interval:
        options["settings"] = StreamSettings(arguments.interval)
    if arguments.jdbc_url:
        credentials = {
            key: os.environ[v]
            for key, v in CREDENTIAL_VARIABLES.items()
            if v in os.environ
        }
        properties = credentials | dict(arguments.jdbc_option or [])
        options["database"] = DatabaseConfig(
            arguments.jdbc_url, properties, arguments.jdbc_table
        )
    elif arguments.jdbc_table or arguments.jdbc_option:
        raise argparse.ArgumentError(
            None, "--jdbc-table and --jdbc-option need --jdbc-url"
        )
    if arguments.run_id and not arguments.output_dir:
        raise argparse.ArgumentError(
            None, "--run-id needs --output-dir, where runs are kept"
        )
    return options


def _create_spark_session(app_name: str, shared_dir: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(f"skyledger {app_name}").config(
        map=RECOMMENDED_SETTINGS
    )
    if shared_dir:
        builder = builder.config(SHARED_FOLDER_SETTING, shared_dir)
    return builder.config("spark.ui.enabled", "false").getOrCreate()
