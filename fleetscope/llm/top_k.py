"""Exact nearest neighbours by inner product, accumulated one component at a time.

Vectors are turned into integers, which makes scores exact and ties real. The vectors
are indexed like texts: each component is a term, with a posting (vector, weight) for
every vector whose component is not zero. For a block of queries and a block of vectors,
each term's postings are multiplied by the queries' weights for it and added to a dense
array of scores; terms that a query lacks cost it nothing. The best of each block are
picked by partition selection and merged per query.

A query block meets every vector block, in tasks of their own, so neither side is ever
held as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.tables import stored

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
FOUND = "query_id long, vec_id long, score long"


def block_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products of two blocks of rows, term by term."""
    scores = np.zeros((len(queries), len(vectors)), np.int64)
    for term in range(queries.shape[1]):
        asking, posted = np.flatnonzero(queries[:, term]), np.flatnonzero(vectors[:, term])
        weights = vectors[posted, term]
        if len(posted) == len(vectors):
            for query in asking:
                scores[query] += queries[query, term] * weights
        else:
            for query in asking:
                scores[query, posted] += queries[query, term] * weights
    return scores


def best_of_row(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Places of the k highest scores but for the query's own row; ids rise, so of equal
    scores the first places are the smallest ids."""
    places = np.flatnonzero(ids != own)
    if len(places) > k:
        values = scores[places]
        least = np.partition(values, len(values) - k)[len(values) - k]
        above = places[values > least]
        places = np.concatenate([above, places[values == least][: k - len(above)]])
    return places


def _searched(k: int):
    def search(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("vec_id")
        queries, rows = cell[cell["asks"]], cell[~cell["asks"]]
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = rows["vec_id"].to_numpy()
        scores = block_scores(np.stack(queries["weights"].to_numpy()).astype(np.int64), np.stack(rows["weights"].to_numpy()).astype(np.int64))
        best = [(q, best_of_row(s, ids, q, k), s) for q, s in zip(queries["vec_id"], scores, strict=True)]
        return pd.DataFrame({"query_id": np.repeat([q for q, _, _ in best], [len(p) for _, p, _ in best]), "vec_id": np.concatenate([ids[p] for _, p, _ in best]), "score": np.concatenate([s[p] for _, p, s in best])})

    return search


def nearest_vectors(vectors: DataFrame, is_query: str = "vec_id % 100 = 0", k: int = 10, scale: int = 1024) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best vectors for each query.

    `vectors` has vec_id and embedding; queries are the rows for which the SQL condition
    `is_query` holds, candidates all rows but the query's own. Components become
    floor(scale * x), and scores are inner products of these. Ties go to the smaller
    vec_id. Rows take no part if their vec_id is null, or their vector is null, empty or
    holds a null or non-finite component. Of rows that repeat a vec_id, the one with the
    smallest vector counts. Queries with fewer than k candidates return all of them.
    Vectors of different lengths only meet their own kind.
    """
    fit = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    weights = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    rows = vectors.where(fit).select(F.col("vec_id").cast("long").alias("vec_id"), weights.alias("weights"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("weights").alias("weights")).withColumn("width", F.size("weights")), "vectors")
    queries = rows.where(is_query)
    total, asked = rows.count(), queries.count()
    row_blocks, query_blocks = -(-total // VECTORS_PER_BLOCK) or 1, -(-asked // QUERIES_PER_BLOCK) or 1
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    of = lambda blocks: F.expr(f"cast(pmod(xxhash64(vec_id), {blocks}) as int)")
    cells = queries.select("*", of(query_blocks).alias("i"), every(row_blocks).alias("j"), F.lit(True).alias("asks"))
    cells = cells.unionByName(rows.select("*", every(query_blocks).alias("i"), of(row_blocks).alias("j"), F.lit(False).alias("asks")))
    found = cells.groupBy("width", "i", "j").applyInPandas(_searched(k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
