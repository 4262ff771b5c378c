"""Shared fixtures for the Spark session and test datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import support
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return support.create_local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def sample_tables():
    return support.sample("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return support.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=support.DATA_SETS)
def any_tables(request):
    """Return the dataset folder, parametrized over all test datasets."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture(scope="module")
def side_by_side(request):
    """Yield a runner that starts all of a test's cases concurrently and awaits the current one.

    All cases are submitted on the first call, as one case on small tables leaves most cores idle.
    """
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}

    def run(test_request, check):
        for item in request.session.items:
            if item.function is test_request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        futures[test_request.node.nodeid].result()

    yield run
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values until the end of the test."""
    original_conf = spark.conf.getAll
    changed_keys = []

    def set_conf(key, value):
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)
