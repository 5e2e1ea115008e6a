"""Every job that has reference SQL returns what the SQL states."""

import os

import pytest
from table_checks import duck, rows_close, sorted_rows

from kestrel.plans import snapshot_jobs


def _folders(root):
    out = [os.path.join(root, "sf0.001")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


def test_large_side_path_matches_sql(spark, sf_small, monkeypatch):
    from kestrel.operators import factors as FX
    monkeypatch.setattr(FX, "BROADCAST_BYTES_LIMIT", 0)       # force the skew-split join
    monkeypatch.setattr(FX, "HOT_SHARE", 0.005)
    for job, sql in [(snapshot_jobs.predict_cells, snapshot_jobs.PREDICT_CELLS_SQL),
                     (snapshot_jobs.observed_sse, snapshot_jobs.OBSERVED_SSE_SQL)]:
        got = sorted_rows(job(spark, sf_small).collect())
        want = sorted_rows(duck(sf_small).sql(sql).fetchall())
        rows_close(got, want, tol=1e-7)
