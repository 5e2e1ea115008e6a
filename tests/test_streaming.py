"""Streaming jobs: exactly once across stops, restarts and replays."""

import os

import duckdb
import pyarrow.parquet as pq
from kestrel.streaming import aggregates, scoring


def _land(src_table, dest, key, values):
    """Write the rows of ``src_table`` whose ``key`` is in ``values`` as one landed file."""
    t = pq.read_table(src_table)
    import pyarrow.compute as pc
    part = t.filter(pc.is_in(t[key], value_set=__import__("pyarrow").array(values)))
    pq.write_table(part, dest)


def test_scores_once_per_point(spark, sf_small, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    t = pq.read_table(f"{sf_small}/points.parquet")
    pq.write_table(t, f"{landing}/points-0.parquet")
    pq.write_table(t, f"{landing}/points-1.parquet")          # every point delivered again
    w = [0.1] * 16 + [-0.2]
    src = scoring.point_stream(spark, landing, max_files_per_trigger=1)
    scoring.score_stream(src, w, f"{tmp_out}/scores", f"{tmp_out}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{tmp_out}/scores")
    assert got.count() == got.select("point_id").distinct().count()
    from kestrel.operators.points import valid_points
    assert got.count() == valid_points(spark.read.parquet(f"{sf_small}/points.parquet")).count()



def test_dsgd_updates_apply_each_batch_once(spark, sf_small, tmp_out):
    from kestrel.operators import factors as FX
    from kestrel.streaming import dsgd_updates
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    batches = [r[0] for r in duckdb.sql(
        f"SELECT DISTINCT batch_id FROM '{sf_small}/ratings.parquet' ORDER BY 1").fetchall()]
    halves = [batches[: len(batches) // 2], batches[len(batches) // 2:]]
    start = FX.snapshot_factors(spark.read.parquet(f"{sf_small}/factor_snapshots.parquet"), 7101, 5)

    def run(out, ckpt, files):
        for i, part in enumerate(files):
            path = f"{landing}-{out[-1]}/ratings-{i}.parquet"
            os.makedirs(os.path.dirname(path), exist_ok=True)
            if not os.path.exists(path):
                _land(f"{sf_small}/ratings.parquet", path, "batch_id", part)
            src = aggregates.rating_stream(spark, os.path.dirname(path), max_files_per_trigger=1)
            dsgd_updates.refine_stream(spark, src, start, out, ckpt, rank=8).awaitTermination()
        return {(r["side"], r["id"]): r["vec"] for r in dsgd_updates.latest_factors(spark, out).collect()}

    # a run stopped and restarted between the two deliveries ...
    a = run(f"{tmp_out}/a", f"{tmp_out}/ca", halves)
    # ... gives the same factors as a second, independent run
    b = run(f"{tmp_out}/b", f"{tmp_out}/cb", halves)
    assert a == b
    commits = spark.read.parquet(f"{tmp_out}/a/commits").orderBy("epoch").collect()
    assert [c["epoch"] for c in commits] == [0, 1]
    assert commits[-1]["n_done"] == len(duckdb.sql(f"""SELECT 1 FROM '{sf_small}/ratings.parquet'
        WHERE row_id >= 1 AND col_id >= 1 AND rating IS NOT NULL AND isfinite(rating)""").fetchall())


def test_scores_once_per_point_across_restart(spark, sf_small, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    t = pq.read_table(f"{sf_small}/points.parquet")
    half = t.num_rows // 2
    w = [0.05] * 16 + [0.1]
    out, ckpt = f"{tmp_out}/scores", f"{tmp_out}/ckpt"
    pq.write_table(t.slice(0, half + 10), f"{landing}/points-0.parquet")
    scoring.score_stream(scoring.point_stream(spark, landing), w, out, ckpt).awaitTermination()
    # restart: the second delivery overlaps the first by ten rows
    pq.write_table(t.slice(half), f"{landing}/points-1.parquet")
    scoring.score_stream(scoring.point_stream(spark, landing), w, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    from kestrel.operators.points import valid_points
    assert got.count() == got.select("point_id").distinct().count()
    assert got.count() == valid_points(spark.read.parquet(f"{sf_small}/points.parquet")).count()


def test_streams_read_tables_of_many_files_like_single_files(spark, sf_small, tmp_out):
    from kestrel.plans import stream_jobs as S
    for name in ("ratings", "rating_lines", "point_lines", "points", "svm_models"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_out}/{name}.parquet")
    for job in (S.stream_ingest_ratings, S.stream_ingest_points, S.stream_cells_upsert, S.stream_rating_counts, S.stream_score_points):
        one, many = job(spark, sf_small), job(spark, tmp_out, max_files_per_trigger=2)
        columns = [c for c in one.columns if c != "batch_id"]
        assert one.count() == many.count() > 0
        assert one.select(columns).exceptAll(many.select(columns)).isEmpty()
