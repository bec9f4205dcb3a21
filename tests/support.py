"""Helpers for collecting results and comparing them with DuckDB output."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from wakeline.operators.cuts import SLICE_ROWS_SETTING
from wakeline.operators.joins import BROADCAST_ROWS_SETTING

# Force the large-data code paths on small inputs: split groups into slices and disable broadcast joins.
LARGE_DATA_SETTINGS = {SLICE_ROWS_SETTING: 25, BROADCAST_ROWS_SETTING: 0}


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            pattern = table / "**" / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{pattern}', hive_partitioning = false)"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(f.name, "ascending") for f in sort_fields])
        for table in (actual, expected)
    )
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            tol = 1e-6 if field.type == pa.float32() else 1e-9
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tol,
                tol,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def column(df, name, order_by="seq"):
    """Collect the values of one column, sorted by another."""
    return df.toArrow().sort_by(order_by)[name].to_pylist()


def records(df, *order_by):
    """Collect all rows as dictionaries, with timestamps in UTC."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()
