from __future__ import annotations

import os
from functools import cache
from uuid import uuid4

import pytest

from siltless import Lake, build_session
from siltless.registry import QUERIES
from tests import awkward
from tests.helpers import LARGE_SCALE_CONF, run_all, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a non-UTC time zone with DST, since results must not depend on the time zone."""
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # Skip checksum files to speed up small writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_scale(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Each input dataset: realistic, skewed edge cases (with large-scale config) and empty."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def results(request, spark):
    """A function that runs the selected tests' marked queries, cached per input directory."""
    markers = (test.get_closest_marker("query") for test in request.session.items)
    names = {marker.args[0] for marker in markers if marker}

    @cache
    def run_queries(input_dir):
        return run_all(
            lambda name: QUERIES[name](spark, input_dir).toArrow(), sorted(names)
        )

    return run_queries


@pytest.fixture
def result(request, results, data_dir):
    """The result of the query named by the test's ``query`` marker."""
    return results(data_dir)[request.node.get_closest_marker("query").args[0]].result()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), f"test_{uuid4().hex[:8]}")
