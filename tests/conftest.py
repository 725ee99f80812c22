import os
import tempfile

import pytest

from barwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="barwise-tests-")
    session = build_session("local[4]", "barwise-tests", 4, {
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("out"))
