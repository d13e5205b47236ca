import os
from pathlib import Path

import pytest

from chaintape.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the datasets", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_dataset(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def folders(data_root, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = awkward.write_dataset(tmp_path_factory.mktemp("empty"), seed=None)
    return {
        "sf0.001": str(data_root / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="session", params=["sf0.001", "awkward"])
def dataset(request, folders) -> str:
    """Return the directory of each dataset used for comparison with a reference implementation."""
    return folders[request.param]


@pytest.fixture
def path(tmp_path):
    """Return a function that builds paths under the test's temporary directory."""
    return lambda name: str(tmp_path / name)
