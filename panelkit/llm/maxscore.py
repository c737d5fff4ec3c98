"""Exact top-k search by inner product with MaxScore.

A dimension and a sign make a term; its postings are the rows whose component has
that sign. A query's term can add no more to a score than its own weight times
the largest one in the postings. Terms whose bounds together stay below the k-th
best score so far are non-essential: a row found under none of the others cannot
be a result. The essential postings are traversed, then the remaining components
of a row are looked up for as long as it can still compete. Every task searches
one shard of the rows, and the shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.vectors import Size, against_queries, best, blocks, finite, matrix, ranked, size_of

#: Rows indexed at a time. The first, small index gives each query a first bound.
_FIRST, _INDEX = 256, 4096


class Postings:
    """The index of some rows: per dimension and sign, who has it and how much."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.columns = np.ascontiguousarray(vectors.T)
        #: At 0 the positive and at 1 the negative components of each dimension.
        self.lists = [[(np.flatnonzero(s * c > 0), np.abs(c[s * c > 0])) for c in self.columns] for s in (1, -1)]
        self.largest = np.array([[w.max(initial=0) for _, w in terms] for terms in self.lists], dtype=np.float64)

    def search(self, query: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may score ``least`` or more, with their exact scores; no
        other row does."""
        if least <= 0:  # also rows without any term of the query can be results
            return self.ids, query @ self.columns
        least -= least * 1e-12  # for rounding in the bounds
        sign, weight = (query < 0).astype(int), np.abs(query)
        bound = weight * self.largest[sign, np.arange(len(query))]
        order = np.argsort(bound)
        essential = np.zeros(len(query), bool)
        essential[order] = np.cumsum(bound[order]) >= least
        score = np.zeros(len(self.ids), np.int64)
        for d in np.flatnonzero(essential):
            rows, weights = self.lists[sign[d]][d]
            score[rows] += weight[d] * weights
        rest = bound[~essential].sum()
        rows = np.flatnonzero(score + rest >= least)
        score = score[rows]
        for d in order[::-1]:
            change = query[d] * self.columns[d][rows]
            if essential[d]:  # only what it takes away is still to be counted
                change = np.minimum(change, 0)
            else:
                rest -= bound[d]
            score = score + change
            competes = score + rest >= least
            rows, score = rows[competes], score[competes]
        return self.ids[rows], score


def _shard(size: Size, scale: int, k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        ids, own = (np.asarray(t["vec_id"]) for t in (rows, queries))
        vectors, wanted = (matrix(t["vector"], size.dimensions, scale).astype(np.int64) for t in (rows, queries))
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(own)
        parts = [slice(0, _FIRST), *(slice(p.start + _FIRST, p.stop + _FIRST) for p in blocks(max(0, len(ids) - _FIRST), _INDEX))]
        for part in parts:
            index = Postings(ids[part], vectors[part])
            for i, query in enumerate(wanted):
                found, score = index.search(query, top[i][1][-1] if len(top[i][1]) == k else 0)
                other = found != own[i]
                found, score = (np.concatenate(p) for p in zip(top[i], (found[other], score[other])))
                kept = best(np.zeros(len(found), np.int64), score, found, k)
                top[i] = found[kept], score[kept]
        return pa.table({"query_id": np.repeat(own, [len(t[0]) for t in top]),
                         **{c: np.concatenate([t[j] for t in top] or [own]) for j, c in enumerate(("vec_id", "score"))}})

    return run


def nearest(vectors: DataFrame, is_query: Column, scale: int = 1024, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner products for each query, in order:
    query_id, rank, vec_id and score.

    ``vectors`` has vec_id and vector; ``is_query`` is a condition on vec_id. All
    other rows are searched, and all are returned if there are fewer. Ties go to
    the smaller vec_id.

    Rows with a null id or vector, or a component that is null or not finite,
    take no part. Components that a shorter vector lacks count as 0. A row that is
    repeated is found as often as it stands there, but is one query. An empty
    table, or one without queries, gives an empty result."""
    rows = vectors.where(finite(F.col("vector")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), "vector")
    size = size_of(rows, scale, is_query)
    queries = rows.where(is_query).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    found = against_queries(rows, queries, size, _shard(size, scale, k), "query_id long, vec_id long, score long")
    return ranked(found, k, "query_id").select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings nearest to every hundredth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 100 == 0)
