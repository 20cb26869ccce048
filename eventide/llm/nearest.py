"""Exact nearest vectors by inner product, by branch and bound.

Vectors are stored by column: one row per dimension. For each query, products
are summed some dimensions at a time; after each step, only the candidates
survive whose sum could still reach the query's best scores, given the length
of what remains of both vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import table

#: Dimensions summed between two prunings.
STEP = 16
#: Candidates and queries that meet in one task.
CANDIDATES, QUERIES = 8192, 1024


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, columns: np.ndarray, ids: np.ndarray,
                  k: int) -> list[tuple[int, int, int]]:
    """The ``k`` best (query id, id, score) per query in one block. ``columns``
    has a row per dimension and whole numbers; ties go to smaller ids."""
    starts = range(0, len(columns), STEP)
    rest = np.stack([np.sqrt((columns[s:] ** 2).sum(0)) for s in [*starts, len(columns)]])
    first = np.argsort(-rest[0], kind="stable")[:4 * k + 1]  # long vectors give a good first bound
    out = []
    for q, own in zip(queries, query_ids):
        seen = np.sort((q @ columns[:, first])[ids[first] != own])
        bound = seen[-k] if len(seen) >= k else -np.inf
        left, total = np.flatnonzero(ids != own), None
        total = np.zeros(len(left))
        for i, s in enumerate(starts):
            total = total + q[s:s + STEP] @ columns[s:s + STEP, left]
            reach = total + np.sqrt((q[s + STEP:] ** 2).sum()) * rest[i + 1, left]
            keep = reach * (1 + 1e-9 * np.sign(reach)) + 0.5 >= bound
            left, total = left[keep], total[keep]
        best = np.lexsort((ids[left], -total))[:k]
        out += [(int(own), int(i), int(t)) for i, t in zip(ids[left[best]], total[best])]
    return out


def _search(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, rows["v"]), default=0)
        matrix = np.zeros((len(rows), max(width, 1)))
        for i, v in enumerate(rows["v"]):
            matrix[i, :len(v)] = v
        ask, ids = rows["ask"].to_numpy(bool), rows["id"].to_numpy()
        found = best_of_block(matrix[ask], ids[ask], np.ascontiguousarray(matrix[~ask].T), ids[~ask], k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` highest inner products of every
    query with all other rows; ties to smaller ids.

    ``vectors`` has id and v, an array of whole numbers whose products stay
    below 2**53. Null ids and null vectors take no part, repeated rows count
    once, rows of a query's own id are not its neighbours, and a shorter vector
    is filled with zeros. Queries and candidates meet in blocks, every query
    block with every candidate block."""
    rows = vectors.where("id is not null and v is not null").distinct().withColumn("ask", is_query)
    size = rows.agg(F.count("*").alias("n"), F.count_if("ask").alias("q")).first()
    blocks, groups = -(-size["n"] // CANDIDATES) or 1, -(-size["q"] // QUERIES) or 1
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("ask").withColumn("g", own(groups)).withColumn("b", every(blocks))
    stored = rows.withColumn("ask", F.lit(False)).withColumn("b", own(blocks)).withColumn("g", every(groups))
    found = (asked.unionByName(stored).groupBy("g", "b")
             .applyInPandas(_search(k), "query_id long, vec_id long, score long").distinct())
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, on components scaled
    to whole numbers. Vectors with missing or infinite parts take no part."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, root, "embeddings", "vec_id", "embedding").where(sound)
    return nearest(vectors.select(F.col("vec_id").alias("id"), whole.alias("v")), F.col("id") % 50 == 0, 5)
