import os

import pytest


@pytest.fixture(scope="session")
def large_dir():
    """Return a directory of tables with enough labelled documents to evaluate a classifier."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
