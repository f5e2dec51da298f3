"""CLI entry point for `python -m triplake` and `spark-submit`."""

import logging
import sys

from pyspark.sql import SparkSession

from triplake.cli import parse_command


def main() -> None:
    """Run the job specified on the command line in its own SparkSession."""
    job = parse_command(sys.argv[1:])
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("triplake").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("triplake").config(
        "spark.ui.enabled", "false"
    )
    with builder.getOrCreate() as spark:
        job(spark)


if __name__ == "__main__":
    main()
