"""Exact top-k inner-product search by the threshold algorithm over sorted lists.

A list per dimension holds the vectors in order of that component.  A query
walks down all lists at once, from the end that its own component favours.  Every
vector met on the way is scored in full.  No vector further down can score more
than the sum of the query's products with the components at the present depth,
so the walk ends when that bound falls below the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarterline.llm.store import stored

#: Vectors and queries that meet in one task, on average.
BLOCK, QUERIES = 8192, 2048
#: Depths at which a walk may end: the first one, and how much deeper each next one is.
FIRST_DEPTH, DEEPER = 8, 4


def to_integers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null for vectors that are null or hold null or non-finite components."""
    x = F.transform(vector, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.when(F.coalesce(usable, F.lit(False)), F.transform(x, lambda v: F.floor(v * scale)))


class SortedLists:
    """The sorted lists of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(self.vectors, self.order, axis=0)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but the query's own, ties to the smaller id."""
        n = len(self.ids)
        dims = np.flatnonzero(query)
        up, down = dims[query[dims] < 0], dims[query[dims] > 0]
        seen = np.zeros(n, bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        done, depth = 0, min(n, FIRST_DEPTH)
        while True:
            if len(dims) and depth < n // 4:
                new = np.zeros(n, bool)
                new[self.order[done:depth, up]] = True
                new[self.order[n - depth:n - done, down]] = True
                new = np.flatnonzero(new & ~seen)
                bound = query[up] @ self.sorted[depth - 1, up] + query[down] @ self.sorted[n - depth, down]
            else:  # most of the block has been met by now, or no list tells vectors apart
                new, bound = np.flatnonzero(~seen), -np.inf
            seen[new] = True
            rows = np.concatenate([rows, new[self.ids[new] != query_id]])
            scores = np.concatenate([scores, self.vectors[new[self.ids[new] != query_id]] @ query])
            best = np.lexsort((rows, -scores))[:k] if len(rows) <= 4 * k else self._best(rows, scores, k)
            rows, scores = rows[best], scores[best]
            if bound == -np.inf or len(rows) == k and bound < scores[-1]:
                return self.ids[rows], scores
            done, depth = depth, min(n, depth * DEEPER)

    @staticmethod
    def _best(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        least = np.partition(scores, -k)[-k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((rows[near], -scores[near]))[:k]]


def _search(k: int):
    columns = ["query_id", "vec_id", "score"]

    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            # Sums of products of such integers are exact in doubles up to 2^53.
            lists = SortedLists(vectors["id"].to_numpy(), np.stack(vectors["vector"].to_numpy()).astype(np.float64))
            for query_id, query in zip(queries["id"].to_numpy(), np.stack(queries["vector"].to_numpy()).astype(np.float64)):
                ids, scores = lists.top(query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})

    return run


def top_k(vectors: DataFrame, queries: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row that ``queries`` selects, the k rows with the largest integer inner product.

    Vectors are dealt to blocks of bounded size, and queries as well; every pair
    of blocks is searched in a task of its own and the results are merged.  Fewer
    than k other vectors give fewer results.  Unusable vectors take no part, and
    vectors of different lengths meet only their own kind.  Rows that repeat an
    id are candidates for each other's place, not for their own query.

    Returns query_id, rank from 1, vec_id and score.
    """
    usable = vectors.select(F.col(vec_id).cast("long").alias("id"), to_integers(F.col(vector)).alias("vector"), queries.alias("query"))
    rows = stored(usable.filter(F.col("vector").isNotNull() & F.col("id").isNotNull()).withColumn("length", F.size("vector")), "vectors")
    n, asked = rows.agg(F.count("*"), F.count(F.when(F.col("query"), 1))).first()
    blocks, parts = max(1, -(-n // BLOCK)), max(1, -(-asked // QUERIES))
    place = F.xxhash64(F.monotonically_increasing_id())
    everywhere = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = rows.withColumn("block", F.pmod(place, F.lit(blocks)).cast("int")).withColumn("part", everywhere(parts))
    right = rows.filter("query").withColumn("part", F.pmod(place, F.lit(parts)).cast("int")).withColumn("block", everywhere(blocks))
    key = ["length", "block", "part"]
    found = (left.select(*key, "id", "vector").groupBy(*key).cogroup(right.select(*key, "id", "vector").groupBy(*key))
             .applyInPandas(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
