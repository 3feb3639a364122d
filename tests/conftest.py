import os
import shutil
from contextlib import ExitStack
from pathlib import Path

import pytest

from hazeline.runtime import build_session
from hazeline.sources.inputs import INPUTS
from hazeline.sources.warehouse import Warehouse
from tests import odd_rows
from tests.building import append_input_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # The sample data spans this zone's DST gap (02:00 to 03:00 on 31 March 2024), which must not affect results.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples, tmp_path_factory) -> str:
    """Create a data directory with the smallest sample tables, each with a second file of edge-case rows."""
    directory = tmp_path_factory.mktemp("tables")
    for table in INPUTS:
        append_input_rows(directory, table, odd_rows.ROWS[table])
        name = f"{table.name}.parquet"
        shutil.copyfile(samples / "sf0.001" / name, directory / name / "sample.parquet")
    return str(directory)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    with ExitStack() as stack:

        def override_conf(settings: dict) -> None:
            for key, value in settings.items():
                stack.callback(spark.conf.set, key, spark.conf.get(key))
                spark.conf.set(key, value)

        yield override_conf
