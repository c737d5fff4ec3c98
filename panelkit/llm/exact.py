"""Exact deduplication with an extendible-hash index on shared files.

Texts are equal when they have the same bytes after lower-casing A to Z. The
index is built in three steps:

1. Every document becomes an entry with a 64-bit key taken from the digest of
   its text. Copies that arrive in one Arrow batch share one stored text. The
   entries are written to the shared folder.
2. A directory maps key prefixes to buckets. It starts with one bucket and
   doubles for as long as a bucket holds more text than fits.
3. Each owner task takes a contiguous range of buckets, reads their entries in
   key order, chains the texts that collide on a key and compares their bytes.

The driver sees one number per key prefix, never keys or documents. A text that
makes up much of the corpus reaches its owner once per batch, not once per copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.stages import without
from panelkit.operators.positions import materialize

#: Text bytes that a bucket holds before it is split.
BUCKET_BYTES = 64 << 20
#: Longest key prefix that the directory tells apart.
MAX_DEPTH = 20

_ENTRY = ("doc_id long, text_sha256 string, key long, n_bytes long, "
          "text binary, copies long, last_id long")
_GROUP = "text_sha256 string, keep_id long, group_size long"


def normalised_bytes(texts: pa.Array) -> list[bytes]:
    """Texts in UTF-8 with A to Z in lower case; null becomes empty."""
    return pc.fill_null(pc.ascii_lower(texts), "").cast(pa.binary()).to_pylist()


def _later(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def _entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of a batch; the first of equal texts carries the text, the
    number of its copies in the batch and their largest id."""
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), normalised_bytes(batch.column(1))
        digests = [hashlib.sha256(t).digest() for t in texts]
        keys = [int.from_bytes(d[:8], "big") >> 1 for d in digests]
        chains: dict[int, list[int]] = {}
        copies, last = [0] * len(ids), list(ids)
        for i, key in enumerate(keys):
            chain = chains.setdefault(key, [])
            head = next((h for h in chain if texts[h] == texts[i]), None)
            if head is None:
                chain.append(head := i)
            copies[head] += 1
            last[head] = _later(last[head], ids[i])
        yield pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()),
            pa.array([d.hex() for d in digests]),
            pa.array(keys, pa.int64()),
            pa.array(map(len, texts), pa.int64()),
            pa.array([t if n else None for t, n in zip(texts, copies)], pa.binary()),
            pa.array(copies, pa.int64()),
            pa.array(last, pa.int64()),
        ], names=[c.split()[0] for c in _ENTRY.split(", ")])


def directory(cells: dict[int, int], depth: int, capacity: int) -> list[tuple[int, int]]:
    """Split buckets until each fits: (first cell, bytes) per bucket, in order.

    ``cells`` has the bytes under each prefix of ``depth`` bits. A bucket covers
    a range of cells that share a shorter prefix; an overfull one is halved by
    its next bit. A single cell cannot be split and keeps its overflow."""
    sums = {depth: cells}
    for d in range(depth, 0, -1):
        sums[d - 1] = {}
        for cell, n in sums[d].items():
            sums[d - 1][cell >> 1] = sums[d - 1].get(cell >> 1, 0) + n
    buckets, level = [], [0]
    for d in range(depth + 1):
        doubled = []
        for prefix in level:
            n = sums[d].get(prefix, 0)
            if n > capacity and d < depth:
                doubled += [2 * prefix, 2 * prefix + 1]
            else:
                buckets.append((prefix << (depth - d), n))
        level = doubled
    return sorted(buckets)


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal texts among entries in key order. Only the distinct
    texts of one key are in memory."""
    key, chain, done = None, [], []

    def flushed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([g[i] for g in done], t) for i, t in ((1, pa.string()), (2, pa.int64()), (3, pa.int64()))],
            names=[c.split()[0] for c in _GROUP.split(", ")])

    for batch in batches:
        for k, text, digest, last, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if k != key:
                done += (g for g in chain if g[3] > 1)
                key, chain = k, []
            same = next((g for g in chain if g[0] == text), None)
            if same is None:
                chain.append([text, digest, last, copies])
            else:
                same[2], same[3] = _later(same[2], last), same[3] + copies
        yield flushed()
        done = []
    done += (g for g in chain if g[3] > 1)
    yield flushed()


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index entries of all documents."""
    return materialize(docs.select("doc_id", "text").mapInArrow(_entries, _ENTRY))


def equal_groups(entries: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Each text that occurs more than once: digest, largest id and copies."""
    spark = entries.sparkSession
    stored = entries.where("copies > 0")
    total = stored.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(MAX_DEPTH, max(1, (total // bucket_bytes).bit_length() + 4))
    cell = F.shiftright("key", 63 - depth).cast("int")
    # At most 2 ** MAX_DEPTH rows, whatever the size of the corpus.
    cells = {r.cell: r.n for r in stored.groupBy(cell.alias("cell")).agg(F.sum("n_bytes").alias("n")).toLocalIterator()}
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share, owners, seen = max(1, total) / tasks, [], 0
    for first, n in directory(cells, depth, min(bucket_bytes, max(1, int(share / 4)))):
        owners.append((first, min(tasks - 1, int(seen / share))))
        seen += n
    return (
        stored.repartitionById(tasks, _owner(cell, owners))
        .sortWithinPartitions("key", "n_bytes")
        .select("key", "text", "text_sha256", "last_id", "copies")
        .mapInArrow(_compare, _GROUP)
    )


def _owner(cell, owners: list[tuple[int, int]]):
    """The owner task of a cell: the number of owners whose range starts at or
    before it, less one; found by position in a short sorted array."""
    starts = [first for i, (first, owner) in enumerate(owners) if i == 0 or owner != owners[i - 1][1]]
    ids = [owner for i, (_, owner) in enumerate(owners) if i == 0 or owner != owners[i - 1][1]]
    at = F.size(F.filter(F.lit(starts), lambda s: s <= cell))
    return F.element_at(F.lit(ids), at)


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Per document: doc_id, text_sha256, keep_id, group_size and kept.

    Of equal texts the row with the largest doc_id stays. Null texts count as
    empty. Rows without an id go behind all others; if no row of a group has
    one, keep_id is null and they stay. Rows that repeat both id and text are
    one document under one id: all have the same result. An empty table gives
    an empty result."""
    entries = build_index(docs)
    groups = equal_groups(entries, bucket_bytes).withColumnRenamed("text_sha256", "digest")
    out = entries.select("doc_id", "text_sha256").join(groups, F.col("text_sha256") == F.col("digest"), "left")
    alone = F.col("digest").isNull()
    keep = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return out.select(
        "doc_id", keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The documents without those of which a copy with a larger id stays."""
    return without(docs, exact_duplicates(docs).where("not kept"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
