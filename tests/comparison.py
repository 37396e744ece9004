"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cartlake.sources.shop import Inputs


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same schema and rows, ignoring row order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, inputs: Inputs) -> None:
    """Assert that schema and rows match the SQL result, in order if the SQL ends with ORDER BY."""
    ordered = sql.strip().splitlines()[-1].startswith("ORDER BY")
    assert_same_table(df.toArrow(), run_sql(sql, inputs.folder), ordered)


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    assert _schema_string(actual) == _schema_string(
        expected
    ), f"{_schema_string(actual)} is not {_schema_string(expected)}"
    actual_rows = _rows(actual, ordered)
    expected_rows = _rows(expected, ordered)
    for got, wanted in zip(actual_rows, expected_rows, strict=False):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _rows(table: pa.Table, ordered: bool) -> list[tuple]:
    rows = list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    if not ordered:
        rows.sort(
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            )
        )
    return rows


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-10)
    return got == wanted


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the query and return its uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value() if name == "Exchange" else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())
