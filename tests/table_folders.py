"""Folders of test tables, and DuckDB views of them."""

import os

import duckdb
import pytest

RAW_TABLES = ["raw_lines", "raw_deliveries", "ratings", "couriers", "products", "recipes", "ingredients", "prices",
              "arrivals"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


def data_dir(name: str) -> str:
    """A data folder under TEST_DATA_DIR; 'odd' is the sibling copy with nulls and repeats."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not present")
    return path


def duck_for(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con
