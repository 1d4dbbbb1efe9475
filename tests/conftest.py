import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from reelkeep.workspace import session_settings
from tests.awkward import generate_edge_case_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local SparkSession in a non-UTC time zone to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs by disabling automatic broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def shuffled_bytes(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[], int]:
    """Track the test's shuffle file sizes, recorded after each write before Spark deletes them."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    file_sizes: dict[Path, int] = {}

    def measure_shuffle_bytes() -> int:
        for folder in disk_manager.localDirs():
            for file in Path(folder.getPath()).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    file_sizes[file] = file.stat().st_size
        return sum(file_sizes.values())

    def with_shuffle_tracking(write: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            write(*args, **kwargs)
            measure_shuffle_bytes()

        return wrapper

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_shuffle_tracking(getattr(DataFrameWriter, name))
        )
    baseline_bytes = measure_shuffle_bytes()
    return lambda: measure_shuffle_bytes() - baseline_bytes


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a folder containing the sample data plus the edge-case rows."""
    return write_data_folder(
        tmp_path_factory.mktemp("rough"), sample_dir, **generate_edge_case_tables()
    )
