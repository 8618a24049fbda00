import pytest

from tests.support import shared_data_dir


@pytest.fixture(scope="session")
def corpus():
    """Return the directory of the generated corpus."""
    return shared_data_dir("sf0.01")
