from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.generated import SchoolDataset
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.tallymark.storeBuckets", "4")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config(
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def school() -> dict[str, list]:
    return SchoolDataset(seed=2).tables


@pytest.fixture(scope="session")
def school_dir(school, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("school"), **school)


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")
