from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from hashmark import build_session
from hashmark.sources.folders import Folder
from hashmark.sources.specs import TableSpec, read_specs
from hashmark.sources.tables import read_table
from tests import league
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC time zone to expose accidental conversions of timezone-naive timestamps.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("hashmark-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Fail the next commit whose path contains a given substring, leaving its rows written but uncommitted."""
    original_touch = Folder.touch

    def inject_failure(path_substring: str) -> None:
        def fail_once(folder: Folder, name: str) -> None:
            if path_substring in folder.path:
                monkeypatch.setattr(Folder, "touch", original_touch)
                raise InterruptedError("stopped for the test")
            original_touch(folder, name)

        monkeypatch.setattr(Folder, "touch", fail_once)

    return inject_failure


@pytest.fixture(scope="session")
def specs(spark: SparkSession) -> dict[str, TableSpec]:
    return read_specs(read_table(spark, get_data_dir("sf0.001"), "field_specs"))


@pytest.fixture(scope="session")
def odd_folder(
    tmp_path_factory: pytest.TempPathFactory, specs: dict[str, TableSpec]
) -> str:
    """Return a folder holding the edge-case league as Parquet tables and as a CSV delivery with malformed lines."""
    return league.write_league_dataset(
        tmp_path_factory.mktemp("odd"), league.make_edge_case_league(), specs
    )
