import os
import tempfile

import pytest

from roadlens.session import local_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadlens-test-"))
    yield s


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)
