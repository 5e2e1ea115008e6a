"""Best unrated movies of every user under a factor model.

Movies and users are dealt into blocks of bounded size.  One task scores one
block of users against one block of movies, leaves out what these users have
rated, and returns at most ``n`` movies a user; a window picks the best of these.
The ratings of a hot movie or a very active user spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.config import ship_package
from kestrel.operators.ratings import valid_ratings

#: Movies or users that a block holds on average.
BLOCK = 2048


def _best_of_block(n: int):
    def pick(table: pa.Table) -> pa.Table:
        is_movie, is_user = table["vec_of"].to_numpy() == 1, table["vec_of"].to_numpy() == 2
        found = {"col_id": np.zeros(0, np.int64), "row_id": np.zeros(0, np.int64), "prediction": np.zeros(0)}
        if is_movie.any() and is_user.any():
            movie_ids, user_ids = table["row_id"].to_numpy(), table["col_id"].to_numpy()

            def side(chosen, ids):
                own = ids[chosen].astype(np.int64)
                order = np.argsort(own)
                vectors = table["vec"].filter(pa.array(chosen)).combine_chunks().flatten().to_numpy()
                return own[order], vectors.reshape(len(own), -1)[order]

            (movies, W), (users, H) = side(is_movie, movie_ids), side(is_user, user_ids)
            scores = H @ W.T
            rated = ~(is_movie | is_user)
            r, c = movie_ids[rated].astype(np.int64), user_ids[rated].astype(np.int64)
            i, j = (np.minimum(np.searchsorted(own, ids), len(own) - 1) for own, ids in ((users, c), (movies, r)))
            known = (users[i] == c) & (movies[j] == r)
            scores[i[known], j[known]] = -np.inf
            k = min(n, len(movies))
            least = np.partition(scores, len(movies) - k, axis=1)[:, len(movies) - k]
            u, m = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            order = np.lexsort((m, -scores[u, m], u))
            u, m = u[order], m[order]
            first = np.arange(len(u)) - np.searchsorted(u, u) < n
            u, m = u[first], m[first]
            found = {"col_id": users[u], "row_id": movies[m], "prediction": scores[u, m]}
        return pa.table(found)

    return pick


def recommend_unrated(ratings: DataFrame, factors: DataFrame, n: int = 10, block: int = BLOCK) -> DataFrame:
    """``(col_id, rank, row_id, prediction)``: each user's ``n`` movies of highest ``w.h`` without a valid rating.

    ``factors`` is a table ``(side, id, vec)``.  Ties go to the smaller
    ``row_id``; users with fewer candidates get them all, and users without a
    vector get no rows.
    """
    ship_package(factors.sparkSession)
    sizes = {r["side"]: r["count"] for r in factors.groupBy("side").count().collect()}
    n_movies, n_users = (max(1, -(-sizes.get(side, 0) // block)) for side in ("row", "col"))
    block_of = lambda c, blocks: F.pmod(F.xxhash64(c), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    none = F.lit(None)
    movies = factors.where("side = 'row'").select(
        block_of("id", n_movies).alias("movies"), every(n_users).alias("users"), F.lit(1).alias("vec_of"),
        F.col("id").alias("row_id"), none.cast("long").alias("col_id"), "vec")
    users = factors.where("side = 'col'").select(
        every(n_movies).alias("movies"), block_of("id", n_users).alias("users"), F.lit(2).alias("vec_of"),
        none.cast("long").alias("row_id"), F.col("id").alias("col_id"), "vec")
    rated = valid_ratings(ratings).select("row_id", "col_id").distinct().select(
        block_of("row_id", n_movies).alias("movies"), block_of("col_id", n_users).alias("users"), F.lit(0).alias("vec_of"),
        "row_id", "col_id", none.cast("array<double>").alias("vec"))
    best = (movies.unionByName(users).unionByName(rated).groupBy("movies", "users")
            .applyInArrow(_best_of_block(n), "col_id long, row_id long, prediction double"))
    rank = F.row_number().over(Window.partitionBy("col_id").orderBy(F.desc("prediction"), "row_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= n).select("col_id", "rank", "row_id", "prediction")
