"""Reference queries in DuckDB, and the comparison of their rows."""

import os

import duckdb


def duck(tables_dir: str):
    """A DuckDB connection with every table of the folder as a view."""
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    return con


def rows_close(got, want, tol=1e-6):
    """Compare two lists of tuples (sorted the same way) with float tolerance."""
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(a), abs(b)), (g, w)
            elif isinstance(a, (list, tuple)):
                rows_close([tuple(a)], [tuple(b)], tol)
            else:
                assert a == b, (g, w)


def sorted_rows(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple(str(x) for x in t))
