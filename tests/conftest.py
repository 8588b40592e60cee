from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from touchline.session import build_session, changed_setting

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.log.level": "ERROR",
    "spark.driver.memory": "8g",
    # The suite runs thousands of tiny jobs, which finish faster with the JVM's C2 JIT compiler disabled.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", SPARK_CONF)
    yield session
    session.stop()


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override a Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(changed_setting(spark, key, value))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
