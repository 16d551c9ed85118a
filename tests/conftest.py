import os
import tempfile

import pytest

from barsmith.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "barsmith-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barsmith-test-ckpt-"))
    yield session


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="barsmith-test-")


def data_dir(scale: str) -> str:
    """Folder of the landed tables at a scale, from TEST_DATA_DIR (no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"{path} does not exist")
    return path
