"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(conn.sql(query))


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles match to 9 significant digits."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name
        for field in actual.schema
        if _normalize_type(field.type) not in ("double", "list")
    ]
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if _normalize_type(actual_col.type) == "double":
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, err_msg=name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], name


def _normalize_type(kind: pa.DataType) -> str:
    return "list" if pa.types.is_list(kind) else str(kind)
