"""The landed tables as the tests see them: their folder, DuckDB views over them
and a comparison of rows.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import duckdb

TABLES = ["basic_stints", "advanced_stints", "salary_pages", "cap_history", "pages"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
    return con


def rows_equal(a, b, places: int = 9) -> bool:
    """Multiset equality of row tuples, floats compared to ``places`` decimals."""
    def norm(r):
        return tuple(round(v, places) + 0.0 if isinstance(v, float) else v for v in r)
    return sorted(map(norm, a), key=repr) == sorted(map(norm, b), key=repr)
