import pytest

from tests.support import local_session


@pytest.fixture(scope="session", autouse=True)
def spark():
    return local_session()
