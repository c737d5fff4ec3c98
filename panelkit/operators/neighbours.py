"""The rows most like given ones, by distance over numeric columns.

The search is exact, without comparing all pairs. Rows are dealt to cells of similar
ones, cut at medians of a sample. Each query first meets the rows of its own cell; the
distances found there rule out every cell that lies further away, and only the others
are searched. Large cells are dealt again over several tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.positions import materialize

#: Rows or queries that a task compares at most, and queries compared at a time.
BLOCK, _AT_ONCE = 50_000, 64
#: Rows in a cell, about; cells at most; and rows that the cuts are taken from.
CELL, _CELLS, _SAMPLE = 4_000, 4_096, 100_000


def _matrix(table: pa.Table | pa.RecordBatch, n_columns: int) -> np.ndarray:
    return np.array([np.asarray(table[f"c{i}"]) for i in range(n_columns)]).reshape(n_columns, table.num_rows).T


def _nearest(n_columns: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        x, q = (_matrix(t, n_columns) for t in (rows, queries))
        family, own = (np.asarray(t["family"]) for t in (rows, queries))
        ids, asked, found = np.asarray(rows["id"]), np.asarray(queries["id"]), []
        for at in range(0, len(q) if len(x) else 0, _AT_ONCE):
            part = slice(at, at + _AT_ONCE)
            distance = np.zeros((len(q[part]), len(x)))
            for i in range(n_columns):
                distance += (q[part, i, None] - x[None, :, i]) ** 2
            np.sqrt(distance, out=distance)
            distance[own[part, None] == family[None, :]] = np.inf
            last = np.partition(distance, min(k, len(x)) - 1, axis=1)[:, min(k, len(x)) - 1]
            query, row = np.nonzero((distance <= last[:, None]) & np.isfinite(distance))
            # Of equally distant rows those with the smallest ids.
            order = np.lexsort((ids[row], distance[query, row], query))
            query, row = query[order], row[order]
            first = np.arange(len(query)) - np.searchsorted(query, query) < k
            query, row = query[first], row[first]
            found.append((asked[part][query], ids[row], distance[query, row]))
        columns = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, t) for t in (np.int64, np.int64, np.float64))
        return pa.table(dict(zip(("query", "row", "distance"), columns)))

    return run


def _cuts(x: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The column and value at which each group of rows is halved, ``depth`` times;
    the halves of group i are groups 2i + 1 and 2i + 2."""
    groups, columns, values = [x], [], []
    for i in range(2**depth - 1):
        group = groups[i]
        column = int(group.std(axis=0).argmax()) if len(group) else 0
        value = float(np.median(group[:, column])) if len(group) else 0.0
        above = group[:, column] > value
        groups += [group[~above], group[above]]
        columns.append(column)
        values.append(value)
    return np.array(columns, np.int64), np.array(values)


def _own_cell(n_columns: int, depth: int, columns: np.ndarray, values: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, cell = _matrix(batch, n_columns), np.zeros(batch.num_rows, np.int64)
            for _ in range(depth):
                cell = 2 * cell + 1 + (x[np.arange(len(x)), columns[cell]] > values[cell])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], names=[*batch.schema.names, "cell"])

    return run


def _cells_within(n_columns: int, cells: np.ndarray, low: np.ndarray, high: np.ndarray):
    """Each query once for every other cell that reaches into its ``bound``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _AT_ONCE):
                part = batch.slice(at, _AT_ONCE)
                q, square = _matrix(part, n_columns), np.zeros((part.num_rows, len(cells)))
                for i in range(n_columns):
                    square += np.maximum(np.maximum(low[None, :, i] - q[:, i, None], q[:, i, None] - high[None, :, i]), 0) ** 2
                near = np.sqrt(square) <= np.asarray(part["bound"])[:, None]
                query, cell = np.nonzero(near & (cells[None, :] != np.asarray(part["cell"])[:, None]))
                kept = part.take(pa.array(query)).drop_columns(["cell", "bound"])
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(cells[cell])], names=[*kept.schema.names, "cell"])

    return run


def _compared(rows: DataFrame, queries: DataFrame, n_columns: int, k: int) -> DataFrame:
    """(query, row, distance) of the nearest rows in the cell that a query is sent to,
    ``k`` or more. Rows are copied once per block of queries, not once per pair."""
    row_blocks, query_blocks = (df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))
                                for df, name in ((rows, "row_blocks"), (queries, "query_blocks")))
    blocks = F.broadcast(row_blocks.join(query_blocks, "cell"))

    def dealt(df: DataFrame, own: str, other: str):
        block = df.join(blocks, "cell").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")))
        block = block.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))
        return block.select(*df.columns, "row_block", "query_block").groupBy("cell", "row_block", "query_block")

    return dealt(rows, "row_block", "query_block").cogroup(dealt(queries, "query_block", "row_block")).applyInArrow(
        _nearest(n_columns, k), "query long, row long, distance double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy("distance", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_rows(rows: DataFrame, queries: DataFrame, columns: Sequence[str], id: str, family: str, k: int) -> DataFrame:
    """(query, row, distance, rank) of the ``k`` rows nearest to each query, all if
    there are fewer; of equally distant ones those with the smallest ids. Rows of the
    query's own ``family`` are passed over. Both tables have a unique whole-number ``id``
    and finite ``columns``."""
    n, names = len(columns), [f"c{i}" for i in range(len(columns))]
    rows, queries = (df.select(F.col(id).cast("long").alias("id"), F.xxhash64(family).alias("family"),
                               *[F.col(c).cast("double").alias(x) for c, x in zip(columns, names)]) for df in (rows, queries))
    total = rows.count()
    depth = math.ceil(math.log2(min(_CELLS, max(1, total / CELL)))) if columns else 0
    sample = rows.select(*names).sample(min(1.0, _SAMPLE / total), seed=1).collect() if depth else []
    cut = _own_cell(n, depth, *_cuts(np.array(sample, float).reshape(len(sample), n), depth))
    fields = ", ".join(["id long", "family long", *[f"{x} double" for x in names], "cell long"])
    rows, queries = (materialize(df.mapInArrow(cut, fields)) for df in (rows, queries))

    near = materialize(_ranked(_compared(rows, queries, n, k), k))
    edges = rows.groupBy("cell").agg(*[f(x).alias(f"{f.__name__}_{x}") for f in (F.min, F.max) for x in names]).collect()  # one row per cell
    edges = np.array(edges, float).reshape(len(edges), 1 + 2 * n)
    within = _cells_within(n, edges[:, 0].astype(np.int64), edges[:, 1:1 + n], edges[:, 1 + n:])
    bounds = near.where(F.col("rank") == k).select(F.col("query").alias("id"), F.col("distance").alias("bound"))
    bounded = queries.join(bounds, "id", "left").select(*queries.columns, F.coalesce("bound", F.lit(float("inf"))).alias("bound"))
    others = materialize(bounded.mapInArrow(within, fields))
    return _ranked(near.drop("rank").union(_compared(rows, others, n, k)), k)
