"""Run a corpus job from the command line: ``python -m skyledger.llm <job> <data> <result>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.llm import jobs
from skyledger.session import RECOMMENDED_SETTINGS


def main(argv: Sequence[str] | None = None) -> None:
    """Write a job's result to a new Parquet folder. Configure resources via ``spark-submit``."""
    parser = argparse.ArgumentParser(
        prog="skyledger.llm", description="Corpus jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in jobs.ALL_JOBS:
        command = commands.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", help="the folder that holds the Parquet tables"
        )
        command.add_argument("result", help="the new folder to write")
    arguments = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"skyledger {arguments.job.__name__}")
    spark = builder.config(
        map=RECOMMENDED_SETTINGS | {"spark.ui.enabled": "false"}
    ).getOrCreate()
    arguments.job(spark, arguments.data_dir).write.parquet(arguments.result)


if __name__ == "__main__":
    main()
