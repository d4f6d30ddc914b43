"""Reference SQL on DuckDB, and rows in a form that can be compared."""

from __future__ import annotations

import duckdb

TABLES = ["business", "review", "review_feed", "lang_sample", "stopword", "lemma"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalise(rows) -> list[tuple]:
    """Rows as sorted tuples; floats rounded, lists kept in order."""
    def cell(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, (list, tuple)):
            return tuple(cell(x) for x in v)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)
