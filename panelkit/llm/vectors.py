"""Rows of whole-number vectors compared with a query set, block by block.

Components are scaled and rounded down, so that inner products are whole numbers
and every machine gets the same ones. Blocks of rows meet blocks of queries in
one task each, which returns no more than the best rows of every query; the
partial results are merged by query. A missing component counts as 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components that a block of rows or of queries holds at most: 32 MB as doubles.
BLOCK_VALUES = 1 << 22
#: Scores have 64 bits.
MAX_SCORE = 2.0**62


class Size(NamedTuple):
    rows: int
    queries: int
    dimensions: int
    #: No inner product of two rows is further from 0.
    score: float


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    number = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & number, F.lit(False))


def size_of(rows: DataFrame, scale: int, is_query: Column) -> Size:
    """What the layout of blocks depends on, from one pass over ``rows``."""
    square = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + F.pow(F.floor(x.cast("double") * scale), F.lit(2.0)))
    found = rows.agg(F.count(F.lit(1)), F.count_if(is_query), F.max(F.size("vector")), F.max(square)).first()
    size = Size(found[0], found[1], found[2] or 0, found[3] or 0.0)
    if size.score >= MAX_SCORE:
        raise ValueError("inner products of these vectors do not fit in 64 bits; use a smaller scale")
    return size


def matrix(vectors: pa.ChunkedArray, dimensions: int, scale: int) -> np.ndarray:
    """One row of whole-number components (as doubles) per vector."""
    vectors = vectors.combine_chunks()
    filled = np.arange(dimensions) < np.asarray(pc.list_value_length(vectors))[:, None]
    out = np.zeros(filled.shape)
    out[filled] = np.floor(np.asarray(vectors.flatten(), dtype=np.float64) * scale)
    return out


def against_queries(rows: DataFrame, queries: DataFrame, size: Size,
                    compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` for every block of ``rows`` with every block of ``queries``.

    Rows are copied once per block of queries and queries once per block of
    rows, never once per pair."""
    block = max(1, BLOCK_VALUES // max(1, size.dimensions))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_blocks, query_blocks = max(math.ceil(size.rows / block), tasks), max(1, math.ceil(size.queries / block))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"),
                               other: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))})

    # New columns, so that queries taken from the rows are not mistaken for them.
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])
    left = dealt(rows, "row_block", row_blocks, "query_block", query_blocks)
    right = dealt(queries, "query_block", query_blocks, "row_block", row_blocks)
    cell = ["row_block", "query_block"]
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(compare, schema)


def blocks(n: int, step: int) -> Iterator[slice]:
    return (slice(i, min(n, i + step)) for i in range(0, n, step))


def best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of every group, in order; ties go
    to smaller ids."""
    order = np.lexsort((ids, -score, group))
    place = np.arange(len(order))
    first = np.r_[True, np.diff(group[order]) != 0][:len(order)]
    return order[place - np.maximum.accumulate(np.where(first, place, 0)) < k]


def ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` best of all blocks' results under each of ``keys``, with their
    rank from 1. Each block sends ``k`` rows a key at most."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
