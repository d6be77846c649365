import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from panelcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="panelcast-test-ckpt-")
    session = build_session("panelcast-tests", master="local[4]", shuffle_partitions=4,
                            **{"spark.checkpoint.dir": ckpt,
                               "spark.driver.memory": "4g",
                               "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
