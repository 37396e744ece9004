"""Shared fixtures: Spark sessions, test datasets and DataFrame builders."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from cartlake.session import build_session
from cartlake.sources.files import FileSystemClient
from cartlake.sources.shop import Inputs
from cartlake.sources.store import Store
from tests.odd_shop import EdgeCaseShopGenerator, build_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled, as if both sides were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop(spark, data_root) -> Inputs:
    """Return the sample shop dataset with 1,000 customers."""
    return Inputs(spark, data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return EdgeCaseShopGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def odd_shop(spark, odd_tables, tmp_path_factory) -> Inputs:
    return Inputs(spark, write_tables(tmp_path_factory.mktemp("odd"), odd_tables))


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory) -> Inputs:
    return Inputs(spark, write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def rows_of(spark):
    """Return a factory for input table DataFrames. Unspecified columns are null."""

    def build_df(table: str, columns: str, *values: tuple):
        rows = [dict(zip(columns.split(), row, strict=True)) for row in values]
        return spark.createDataFrame(build_arrow_table(table, rows))

    return build_df


@pytest.fixture
def stopped_before(monkeypatch):
    """Return a context manager that fails the job just before it commits to the given table."""
    original_create_text = FileSystemClient.create_text

    @contextmanager
    def fail_before_commit(table: str):
        def create_text_or_fail(client, path, text):
            if f"/{table}/versions/" in path:
                raise OSError("stopped for the test")
            original_create_text(client, path, text)

        with monkeypatch.context() as patch:
            patch.setattr(FileSystemClient, "create_text", create_text_or_fail)
            with pytest.raises(Exception, match="stopped") as exc_info:
                yield exc_info

    return fail_before_commit
