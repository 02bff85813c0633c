"""Comparing query results with each other and with their SQL definitions."""

import csv
import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.sql_definitions import sql_definition


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB with the folder's tables as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def run_reference_sql(data_dir: str, name: str) -> pd.DataFrame:
    """The result of a SQL definition in pandas, with exact decimals and 64-bit integers."""
    return pd.DataFrame(run_sql(data_dir, sql_definition(name)).to_pydict())


def to_pandas(frame: DataFrame, *index: str) -> pd.DataFrame:
    """A DataFrame in pandas, with exact decimals and 64-bit integers."""
    table = pd.DataFrame(frame.toArrow().to_pydict())
    return table.set_index(list(index)) if index else table


def collect_rows(frame: DataFrame) -> list[dict]:
    """The rows of a DataFrame."""
    return frame.toArrow().to_pylist()


def read_exported_values(warehouse: str | Path, view: str, column: str) -> list[str]:
    """The sorted values that a plain CSV reader finds in a mart's export folder."""
    values = []
    for path in (Path(warehouse) / "exports" / view).rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            values += [row[column] for row in csv.DictReader(file)]
    return sorted(values)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Equal as multisets, exactly except for doubles, which may differ in their last digits."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_get_sort_key), sorted(expected, key=_get_sort_key)
    ):
        assert got.keys() == wanted.keys()
        assert all(
            _values_match(got[name], wanted[name]) for name in got
        ), f"{got} != {wanted}"


def assert_matches_reference_sql(actual: pa.Table, data_dir: str, name: str) -> None:
    """The same column names, types and rows as the SQL definition of that name."""
    expected = run_sql(data_dir, sql_definition(name))
    assert _get_schema_signature(actual) == _get_schema_signature(expected), (
        _get_schema_signature(actual),
        _get_schema_signature(expected),
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _format_type(field.type)) for field in table.schema]


def _format_type(arrow_type: pa.DataType) -> str:
    is_list = pa.types.is_list(arrow_type)
    return f"list of {arrow_type.value_type}" if is_list else str(arrow_type)


def _get_sort_key(row: dict) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
