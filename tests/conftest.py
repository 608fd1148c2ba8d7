import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from wakeline.runtime import Setting, build_session
from wakeline.sources import filesystem
from wakeline.sources.store import Store

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    options = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # A half-hour UTC offset and a March DST transition expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("wakeline-tests", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tune(spark) -> Iterator[Callable[[Setting | str, object], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(setting: Setting | str, value: object) -> None:
        key = getattr(setting, "key", setting)
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def restart_application(monkeypatch) -> Callable[[], None]:
    """Simulate an application restart by clearing the library's registry of written files."""
    return lambda: monkeypatch.setattr(filesystem, "_own_files", {})


@pytest.fixture
def crash_at_commit(monkeypatch):
    """Return a context manager that injects a failure into `Store.commit` after `survived` successful commits."""
    original_commit = Store.commit

    @contextmanager
    def inject_failure(
        survived: int,
        surfaces_as: type[Exception] = ConnectionError,
        committed: bool = False,
    ):
        attempts = count()

        def failing_commit(store: Store) -> None:
            should_fail = next(attempts) == survived
            if committed or not should_fail:
                original_commit(store)
            if should_fail:
                raise ConnectionError("a failure made up for the test")

        with monkeypatch.context() as patch, pytest.raises(
            surfaces_as, match="made up for the test"
        ):
            patch.setattr(Store, "commit", failing_commit)
            yield

    return inject_failure
