"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import generate_edge_case_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone with DST; results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def rows_scanned(spark):
    """Return a function that runs a job and sums input file rows across its collects and writes."""
    df_class = type(spark.range(0))

    def count_scanned_rows(job, *args):
        row_counts = []

        def track_input_rows(action):
            def wrapper(df):
                row_counts.extend(
                    pq.read_metadata(path).num_rows for path in df.inputFiles()
                )
                return action(df)

            return wrapper

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(df_class, "collect", track_input_rows(df_class.collect))
            patch.setattr(
                df_class, "write", property(track_input_rows(df_class.write.fget))
            )
            job(*args)
        return sum(row_counts)

    return count_scanned_rows


@pytest.fixture(scope="session")
def small_data():
    """Return the path to a dataset with about 1,500 stored trips."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """Return the path to a dataset with about 15,000 stored trips, for estimate and model tests."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Write a dirty dataset concentrated on a few days, with a hot key in a third of the rows."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory):
    """Write a dataset in which every table is empty."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))
