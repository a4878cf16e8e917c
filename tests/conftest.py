"""Shared test fixtures. TEST_DATA_DIR must point to the directory of sample datasets."""

import os
from pathlib import Path

import pytest

from ringfence.operators.running import MIN_SLICE_ROWS_SETTING
from ringfence.session import build_session
from tests.support.hostile import write_adversarial_copy
from tests.support.settings import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # A DST time zone far from the data's exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_dir(samples, tmp_path_factory) -> str:
    """Copy the sf0.01 tables, adding nulls, duplicates, timestamp ties and one very hot key."""
    output_dir = tmp_path_factory.mktemp("hostile")
    write_adversarial_copy(samples / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample", "hostile"])
def data_dir(request, spark, samples, hostile_dir):
    """Yield each dataset's path, forcing large-table slicing and joins for the adversarial one."""
    if request.param == "sample":
        yield str(samples / "sf0.01")
        return
    large_table_settings = {
        MIN_SLICE_ROWS_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, large_table_settings):
        yield hostile_dir
