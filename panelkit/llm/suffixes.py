"""Passages that documents share word for word, by a sparse suffix array.

Suffixes start at words chosen by content: the smallest hash of twelve words in
every window of 32 such runs. Equal passages choose equal places, so each passage
of at least ``MIN_WORDS`` words has one. Suffixes whose first twelve words occur
in a single document are dropped. The others are sorted over the whole cluster;
each is compared with its nearest neighbours from other documents, and the match
is extended to the left and to the right. Longer passages have a suffix every few
words, whose matches overlap and are joined.

Sorting is by range with the document as the last key, so suffixes of a passage
that a third of all documents share are spread over many tasks. What lies at the
borders of the ranges is compared in a second, tiny step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.shingles import shingle_hashes, word_hashes
from panelkit.operators.positions import materialize

#: Words of the shortest passage that counts.
MIN_WORDS = 50
#: Words that choose a suffix, and runs of them among which the smallest is chosen.
RUN, WINDOW = 12, 32
#: Words kept on either side of a suffix's start: with them every match of
#: MIN_WORDS is seen whole from one of its suffixes.
LEFT, RIGHT = MIN_WORDS - RUN, MIN_WORDS

_SUFFIX = "doc_id long, at long, left binary, right binary"
_FOUND = "doc_id long, start long, stop long, other_id long, at long, left binary, right binary"


def _rolling(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The best of each ``size`` (a power of two) values in a row, by doubling."""
    step = 1
    while step < size:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def chosen_places(runs: np.ndarray) -> np.ndarray:
    """Where a text's suffixes start, given the hashes of its runs."""
    if len(runs) < WINDOW:
        return np.zeros(0, np.int64)
    smallest = _rolling(runs, WINDOW, np.minimum)
    padding = np.zeros(WINDOW - 1, np.uint64)
    return np.flatnonzero(_rolling(np.concatenate([padding, smallest, padding]), WINDOW, np.maximum) == runs)


def _indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its words as 16-bit numbers and its suffixes."""
    for batch in batches:
        hashes, lengths = word_hashes(batch.column(1))
        of, runs = shingle_hashes(hashes, lengths, RUN)
        ends, cuts = np.cumsum(lengths), np.searchsorted(of, np.arange(len(lengths) + 1))
        short = (hashes >> np.uint64(48)).astype(">u2")
        places = [chosen_places(runs[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays([
            batch.column(0),
            pa.array([short[e - n:e].tobytes() for e, n in zip(ends, lengths)], pa.binary()),
            pa.array(places, pa.list_(pa.int64())),
            pa.array([runs[a:b][p].view(np.int64) for a, b, p in zip(cuts[:-1], cuts[1:], places)], pa.list_(pa.int64())),
        ], names=["doc_id", "words", "places", "keys"])


def _contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes with the words on both sides; the left ones nearest first."""
    for batch in batches:
        rows: list[tuple] = []
        for doc, words, places in zip(*(c.to_pylist() for c in batch.columns)):
            back = np.frombuffer(words, ">u2")[::-1].tobytes()
            for at in places:
                before = len(back) - 2 * at
                rows.append((doc, at, back[before:before + 2 * LEFT], words[2 * at:2 * (at + RIGHT)]))
            if len(rows) > 50_000:
                yield _suffix_batch(rows)
                rows = []
        yield _suffix_batch(rows)


def _suffix_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                      names=[c.split()[0] for c in _SUFFIX.split(", ")])


def _matrix(column: list[bytes], width: int, fill: int) -> np.ndarray:
    """Words by row; where a text ends, ``fill``, which equals nothing else."""
    data = np.frombuffer(b"".join(x.ljust(2 * width, b"\0") for x in column), ">u2").reshape(len(column), width).astype(np.int32)
    lengths = np.array([len(x) // 2 for x in column])
    return np.where(np.arange(width) < lengths[:, None], data, fill)


def _common(left_a, left_b, right_a, right_b) -> tuple[np.ndarray, np.ndarray]:
    """Equal words to the left and to the right."""
    first = lambda a, b: np.where((different := a != b).any(axis=1), different.argmax(axis=1), a.shape[1])
    return first(left_a, left_b), first(right_a, right_b)


def _neighbours(edges: bool):
    """Compare sorted suffixes; ``edges`` also hands on those at either end of
    the task's range, which have neighbours elsewhere."""

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        fresh = edges
        for batch in batches:
            rows = held + list(zip(*(c.to_pylist() for c in batch.columns)))
            if not rows:
                continue
            docs = np.array([r[0] for r in rows])
            change = np.flatnonzero(docs[1:] != docs[:-1]) + 1
            if fresh and len(change):
                yield _edge_batch(rows[:change[0] + 1])
                fresh = False
            yield _matches(rows, docs, change)
            # The last document's rows are still without a neighbour behind them.
            held = rows[max(0, (change[-1] if len(change) else 0) - 1):]
        if edges and held:
            yield _edge_batch(held)

    return compared


def _edge_batch(rows: list[tuple]) -> pa.RecordBatch:
    suffixes = _suffix_batch(rows)
    none = pa.nulls(len(rows), pa.int64())
    return pa.RecordBatch.from_arrays([suffixes[0], none, none, none, *suffixes.columns[1:]],
                                      names=[c.split()[0] for c in _FOUND.split(", ")])


def _matches(rows: list[tuple], docs: np.ndarray, change: np.ndarray) -> pa.RecordBatch:
    n = len(rows)
    at = np.array([r[1] for r in rows])
    left, right = _matrix([r[2] for r in rows], LEFT, 0), _matrix([r[3] for r in rows], RIGHT, 0)
    ended = np.array([len(r[2]) // 2 for r in rows]), np.array([len(r[3]) // 2 for r in rows])
    block = np.searchsorted(change, np.arange(n), side="right")
    starts, stops = np.concatenate([[0], change]), np.concatenate([change, [n]])
    out = []
    for other, has in ((starts[block] - 1, block > 0), (stops[block], block < len(change))):
        own, other = np.flatnonzero(has), other[has]
        back, ahead = _common(left[own], left[other], right[own], right[other])
        back = np.minimum(back, np.minimum(ended[0][own], ended[0][other]))
        ahead = np.minimum(ahead, np.minimum(ended[1][own], ended[1][other]))
        good = back + ahead >= MIN_WORDS
        own, other, back, ahead = own[good], other[good], back[good], ahead[good]
        out.append((docs[own], at[own] - back, at[own] + ahead, docs[other]))
    found = [np.concatenate(x) for x in zip(*out)]
    none = [pa.nulls(len(found[0]), k) for k in (pa.int64(), pa.binary(), pa.binary())]
    return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in found), *none],
                                      names=[c.split()[0] for c in _FOUND.split(", ")])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, start, stop and other_id: the words [start, stop) of a document,
    at least 50, that other_id, among other documents, has too.

    Words are split at white space and compared in lower case. Null texts are
    empty and share nothing. Rows without an id are left out, as no result could
    name them; rows of one id count as one document."""
    named = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").where("doc_id is not null")
    indexed = materialize(named.mapInArrow(_indexed, "doc_id long, words binary, places array<long>, keys array<long>"))
    suffixes = indexed.select("doc_id", F.explode(F.arrays_zip("places", "keys")).alias("s")).select("doc_id", "s.places", "s.keys")
    shared = suffixes.groupBy(F.col("keys").alias("key")).agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    shared = shared.where("a < b").select("key")
    places = suffixes.join(shared, F.col("keys") == F.col("key"), "left_semi").groupBy(F.col("doc_id").alias("d")).agg(
        F.collect_set("places").alias("shared_places"))
    rows = indexed.select("doc_id", "words").join(places, F.col("doc_id") == F.col("d"))
    rows = materialize(rows.select("doc_id", "words", "shared_places").mapInArrow(_contexts, _SUFFIX))

    order = ["right", "doc_id", "at"]
    compared = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours(True), _FOUND))
    # A few rows per range.
    borders = compared.where("at is not null").select("doc_id", "at", "left", "right").distinct()
    borders = borders.coalesce(1).sortWithinPartitions(*order).mapInArrow(_neighbours(False), _FOUND)
    matches = compared.where("at is null").union(borders).select("doc_id", "start", "stop", "other_id")
    return joined_spans(matches)


def joined_spans(matches: DataFrame) -> DataFrame:
    """Overlapping matches of a document as one, with the smallest other_id."""
    spans = F.array_sort(F.collect_set(F.struct("start", "stop", "other_id")))
    first = F.array(F.element_at("spans", 1))
    grown = F.aggregate(
        F.slice("spans", 2, F.greatest(F.size("spans") - 1, F.lit(0))), first,
        lambda done, s: F.when(
            s["start"] <= done[F.size(done) - 1]["stop"],
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                done[F.size(done) - 1]["start"].alias("start"),
                F.greatest(done[F.size(done) - 1]["stop"], s["stop"]).alias("stop"),
                F.least(done[F.size(done) - 1]["other_id"], s["other_id"]).alias("other_id")))),
        ).otherwise(F.concat(done, F.array(s))))
    out = matches.groupBy("doc_id").agg(spans.alias("spans")).select("doc_id", F.explode(grown).alias("span"))
    return out.select("doc_id", "span.start", "span.stop", "span.other_id")


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with another."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
