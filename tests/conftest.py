import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_farm import EdgeCaseFarmGenerator
from tests.tables import TABLE_COLUMNS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession configured to expose bugs that small datasets would hide.

    Shuffle partitions are not coalesced, so even a key with few rows is split into several slices.
    The session time zone is not UTC and has a DST transition within the edge-case data's range.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # The test queries are too short to benefit from the optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory containing two days of typical data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables():
    generator = EdgeCaseFarmGenerator(seed=1)
    return {table: getattr(generator, table)() for table in TABLE_COLUMNS}


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    """A few hours of edge-case data: ties, boundary values, nulls, duplicates and invalid JSON."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables)
