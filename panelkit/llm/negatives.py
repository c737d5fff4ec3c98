"""Hard negatives for contrastive training, by exact inner products.

An anchor's positives are the rows of its own label that are nearest to it. Its
hard negatives are rows of other labels that score just below a positive, inside
a window: close enough to teach something, not so close that they may be
mislabelled. All rows are scored twice, once for the positives and once for the
windows under them, as products modulo small primes (:mod:`panelkit.llm.residues`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.residues import primes_for, product, residues
from panelkit.llm.vectors import Size, against_queries, best, blocks, finite, matrix, ranked, size_of
from panelkit.operators.positions import materialize

#: Rows and anchors whose scores are in memory at a time: 8 MB a matrix.
_ROWS, _ANCHORS = 2048, 512


def _scored(rows: pa.Table, anchors: pa.Table, size: Size, scale: int):
    """The scores of all rows for all anchors, part by part: the parts' places
    and a matrix of scores with one row per anchor."""
    primes = primes_for(size.score)
    x, q = (residues(matrix(t["vector"], size.dimensions, scale), primes) for t in (rows, anchors))
    for a in blocks(anchors.num_rows, _ANCHORS):
        for r in blocks(rows.num_rows, _ROWS):
            yield a, r, product([m[a] for m in q], [m[r] for m in x], primes)


class _Best:
    """The best rows so far of every group, and the score that a further row
    needs to be among them."""

    def __init__(self, groups: int, k: int):
        self.k, self.least = k, np.full(groups, np.iinfo(np.int64).min)
        self.group = self.score = self.ids = np.zeros(0, np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        group, score, ids = (np.concatenate(p) for p in ((self.group, group), (self.score, score), (self.ids, ids)))
        kept = best(group, score, ids, self.k)
        self.group, self.score, self.ids = group[kept], score[kept], ids[kept]
        last = self.group[self.k - 1:]
        full = last == self.group[:len(last)]
        self.least[last[full]] = self.score[self.k - 1:][full]


def _positives(size: Size, scale: int, k: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels = (np.asarray(rows[c]) for c in ("vec_id", "label"))
        own, label = (np.asarray(anchors[c]) for c in ("vec_id", "label"))
        top = _Best(len(own), k)
        for a, r, score in _scored(rows, anchors, size, scale):
            fits = (labels[r] == label[a, None]) & (ids[r] != own[a, None]) & (score >= top.least[a, None])
            i, j = np.nonzero(fits)
            top.add(i + a.start, score[i, j], ids[r][j])
        return pa.table({"anchor_id": own[top.group], "vec_id": top.ids, "score": top.score})

    return run


def _negatives(size: Size, scale: int, k: int, percent: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels = (np.asarray(rows[c]) for c in ("vec_id", "label"))
        own, label = (np.asarray(anchors[c]) for c in ("vec_id", "label"))
        counts = [len(p) for p in anchors["positives"].to_pylist()]
        n = max(counts, default=0)
        # One window a positive: from ``percent`` of its score to the score itself.
        high, low = np.full((len(own), n), -1), np.zeros((len(own), n), np.int64)
        high[np.arange(n) < np.array(counts)[:, None]] = [p["score"] for ps in anchors["positives"].to_pylist() for p in ps]
        hundreds, rest = np.divmod(high, 100)
        low = hundreds * percent - (-rest * percent) // 100
        top = _Best(len(own) * n, k)
        for a, r, score in _scored(rows, anchors, size, scale):
            other = labels[r] != label[a, None]
            for p in range(n):
                group = np.arange(a.start, a.stop) * n + p
                least = np.maximum(low[a, p], top.least[group])
                i, j = np.nonzero(other & (score <= high[a, p, None]) & (score >= least[:, None]))
                top.add(group[i], score[i, j], ids[r][j])
        return pa.table({"anchor_id": own[top.group // n] if n else own[:0], "place": (top.group % n if n else top.group) + 1,
                         "vec_id": top.ids, "score": top.score})

    return run


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5,
                   negatives: int = 5, percent: int = 80) -> DataFrame:
    """Per anchor and positive, the hard negatives in order: anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and vector; ``is_anchor`` is a condition on
    vec_id. A negative scores between ``percent`` per cent of the positive's score
    and that score; a positive with a negative score has none. Ties go to the
    smaller vec_id.

    Rows with a null id, label or vector, or a component that is null or not
    finite, take no part. Components that a shorter vector lacks count as 0. A row
    that is repeated is found as often as it stands there, but is one anchor. An
    empty table, or one without anchors, gives an empty result."""
    rows = vectors.where(finite(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector")
    size = size_of(rows, scale, is_anchor)
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("row")).select(
        "vec_id", "row.label", "row.vector")
    near = ranked(against_queries(rows, anchors, size, _positives(size, scale, positives),
                                  "anchor_id long, vec_id long, score long"), positives, "anchor_id")
    near = materialize(near)
    # Few per anchor, so that they travel with it.
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("positives"))
    targets = anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", "positives")
    below = ranked(against_queries(rows, targets, size, _negatives(size, scale, negatives, percent),
                                   "anchor_id long, place long, vec_id long, score long"),
                   negatives, "anchor_id", "place")
    p, n = near.alias("p"), below.alias("n")
    return n.join(p, (F.col("n.anchor_id") == F.col("p.anchor_id")) & (F.col("n.place") == F.col("p.rank"))).select(
        "n.anchor_id", F.col("p.vec_id").alias("positive_id"), F.col("n.rank").cast("int").alias("rank"),
        F.col("n.vec_id").alias("negative_id"), F.col("p.score").alias("positive_score"),
        F.col("n.score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. A seventh of the labels is
    moved on by one: the wrong labels that such a search has to cope with."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        "vec_id", label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
