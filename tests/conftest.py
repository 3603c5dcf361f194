import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starmart.session import build_session
from tests.support.faults import settings
from tests.support.messy import MessyFeed
from tests.support.tables import write_tables

_OUTCOME = pytest.StashKey[Future]()


def _build_case_arguments(case: pytest.Function, fixtures: dict) -> dict:
    """Build a parametrized case's arguments from the fixtures of another case of the same test."""
    arguments = fixtures | case.callspec.params
    for name in arguments.keys() & {"any_dir", "any_corpus"}:
        arguments[name] = fixtures["request"].getfixturevalue(arguments[name])
    if "tmp_path" in arguments:
        arguments["tmp_path"] = fixtures["tmp_path_factory"].mktemp("case")
    return {
        name: arguments[name] for name in inspect.signature(case.function).parameters
    }


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run all cases of a ``side_by_side`` test concurrently with the first; report each separately.

    Small Spark jobs spend most of their time in query planning, which uses only one core.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _OUTCOME not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        with ThreadPoolExecutor(5) as pool:
            for case in (
                item for item in pyfuncitem.session.items if item.function is test_func
            ):
                case.stash[_OUTCOME] = pool.submit(
                    test_func, **_build_case_arguments(case, pyfuncitem.funcargs)
                )
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone with daylight saving, which must not affect results."""
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the generated tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy() -> dict[str, list[dict]]:
    return MessyFeed(seed=1).tables


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_dir", "messy_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the generated, messy and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small inputs use all shuffle partitions, as large inputs would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
