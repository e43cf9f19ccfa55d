import os
from pathlib import Path

import pytest

from tideline import Warehouse, local_session


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose unintended time zone conversions.
    session = local_session(
        settings={"spark.sql.session.timeZone": "America/New_York"}, memory="4g"
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))
