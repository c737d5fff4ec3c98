"""Near-duplicate documents by ProbMinHash, banding and exact verification.

Documents are sets of word shingles, weighted by how often they occur. Documents
with the same set are one class from the start. Classes that share a band of
their sketches are candidates, and candidates whose sets have a Jaccard
similarity of at least the threshold are linked.

Every class is compared with one hub of each of its buckets, the member that meets
most others, so a bucket takes as many comparisons as it has members. That connects
most copies of one text. What is left are similar classes of which one at least is
not similar to the hub. They are nearer to each other than to the hub, and so share
some of the shingles in which they differ from it. Each such shingle becomes a new,
smaller bucket, compared pair by pair or with a hub of its own. The rarest shingles of each class are enough:
changes that no other copy has need no comparison. Buckets whose classes are all
connected already are left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.pieces import text_pieces
from panelkit.llm.components import connected_components
from panelkit.llm.probminhash import band_keys, sketch
from panelkit.llm.shingles import mixed, shingle_hashes, word_hashes
from panelkit.llm.stages import without
from panelkit.operators.positions import materialize

WORDS = 5
SIMILARITY = 0.8
#: 25 bands of 5 registers find 99.99 % of the pairs at a similarity of 0.8.
REGISTERS, BAND = 125, 5
#: Classes up to which a new bucket is compared pair by pair.
BUCKET = 16
#: Bits that mark the classes with company, 64 to a row: 16 MB however many classes there are.
_MARKS = 1 << 26
#: Bytes of text split into words at a time, and shingles sketched at a time.
_BYTES, _PART = 4 << 20, 400_000


def _sketches(words: int):
    def sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(*piece) for b in batches for piece in text_pieces(b.column(1), _BYTES)):
            hashes, lengths = word_hashes(batch.column(1))
            ends, at, done = np.cumsum(lengths), 0, 0
            while at < len(lengths):
                to = max(at + 1, int(np.searchsorted(ends, done + _PART, side="right")))
                to = min(to, at + 0xFFFF)
                yield _sketched(batch.column(0).slice(at, to - at), hashes[done:ends[to - 1]], lengths[at:to], words)
                at, done = to, int(ends[to - 1])

    return sketched


def _sketched(ids: pa.Array, hashes: np.ndarray, lengths: np.ndarray, words: int) -> pa.RecordBatch:
    n = len(lengths)
    of, shingles = shingle_hashes(hashes, lengths, words)
    # Set number above, 48 bits of the shingle below: one sort makes all sets distinct.
    keys, counts = np.unique((of.astype(np.uint64) << np.uint64(48)) | (shingles >> np.uint64(16)), return_counts=True)
    of, shingles = (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1)
    sizes = np.bincount(of, minlength=n)
    some = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[some]
    digest = np.zeros(n, np.uint64)
    digest[some] = np.add.reduceat(mixed(shingles), starts) if len(starts) else 0
    registers = sketch(of, shingles, 1 + np.log(counts), n, REGISTERS)
    short = shingles.astype(np.uint32)
    cuts = np.cumsum(sizes)
    return pa.RecordBatch.from_arrays([
        ids, pa.array(sizes.astype(np.int64)), pa.array(digest.view(np.int64)),
        pa.array(list(band_keys(registers, BAND)), pa.list_(pa.int64())),
        pa.array([np.sort(short[b - s:b]).tobytes() for s, b in zip(sizes, cuts)], pa.binary()),
    ], names=["id", "n", "digest", "bands", "shingles"])


def _similar(least: float):
    """The pairs of sets with at least that similarity: (a, b, similarity, apart, n_a, n_b)
    with the shingles that only one of them has, and their sizes."""
    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Candidates are about as large as each other, so one side tells the size of both.
        for batch in (b.slice(*piece) for b in batches for piece in text_pieces(b.column(2), _BYTES)):
            share, sizes, apart = np.zeros(len(batch)), np.zeros((2, len(batch)), np.int64), []
            for i, pair in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                a, b = (np.frombuffer(x, np.uint32) for x in pair)
                apart.append(np.setxor1d(a, b))
                sizes[:, i] = len(a), len(b)
                both = (len(a) + len(b) - len(apart[-1])) / 2
                share[i] = both / (len(a) + len(b) - both)
            ends = np.cumsum([0, *map(len, apart)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint32), *apart]).view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(share), lists, pa.array(sizes[0]), pa.array(sizes[1])],
                names=["a", "b", "similarity", "apart", "n_a", "n_b"],
            ).filter(pa.array(share >= least))

    return kept


def connecting_links(members: DataFrame, table: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b, similarity) that connect all classes which chains of similar
    ones connect. ``members`` has the id and key of each class in a bucket."""
    shared = _shared(members)
    table = materialize(_marked(table.select("id", "n", "digest", "shingles"), shared).dropDuplicates(["id", "n", "digest"]))
    # Buckets with the same hub are one group at first; later each is a group, so groups only get smaller.
    spokes, links, seen = _spokes(shared), None, None
    while True:
        compared = materialize(_compared(spokes, table))
        found = compared.where(F.col("similarity") >= similarity).select("a", "b", "similarity")
        links = found if links is None else links.union(found)
        parts = materialize(connected_components(links).select(F.col("id").alias("linked"), F.col("component").alias("part")))
        members = materialize(_split(_in_parts(spokes, parts), compared, similarity))
        buckets = members.groupBy("key").agg(
            F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("all"), F.min("part").alias("low"), F.max("part").alias("high"),
            F.min("times").alias("times"), F.min(F.when(F.col("near"), F.struct("distance", "id")))["id"].alias("hub")).where("low < high and hub is not null")
        # Neighbouring shingles change together, and their buckets have the same members. The
        # first in the order of ``_split`` stays: ``_pairs`` compares classes where they first meet.
        buckets = buckets.groupBy("n", "all").agg(F.min(F.struct("times", "key", "hub")).alias("first")).select("n", "all", "first.key", "first.hub")
        if seen is not None:
            buckets = buckets.join(seen, ["n", "all"], "left_anti")
        buckets = materialize(buckets)
        if buckets.isEmpty():
            return links
        seen = buckets.select("n", "all") if seen is None else seen.union(buckets.select("n", "all"))
        members = members.join(buckets.select("key", "hub", "n"), "key")
        large = members.where((F.col("n") > BUCKET) & (F.col("id") != F.col("hub"))).select("id", "hub", F.col("key").alias("group"))
        spokes = materialize(large.union(_pairs(members.where(F.col("n") <= BUCKET), similarity)))


def _shared(members: DataFrame) -> DataFrame:
    """(key, id, n) of the distinct members that are not alone in their bucket of n."""
    members = members.repartition("key").distinct()  # what follows finds each bucket together
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return materialize(members.join(sizes, "key"))


def _marked(table: DataFrame, shared: DataFrame) -> DataFrame:
    """The rows of ``table`` whose id is in ``shared``, and a few others. Most classes
    are alone, and their sets stay where they are: only marks of the ids are sent out."""
    place = F.pmod(F.xxhash64("id"), F.lit(_MARKS))
    placed = {"cell": F.shiftright(place, 6), "bit": (place % 64).cast("int")}
    marks = shared.select("id").withColumns(placed).groupBy("cell").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("marks"))
    return table.withColumns(placed).join(F.broadcast(marks), "cell").where("getbit(marks, bit) = 1").select(table.columns)


def _spokes(shared: DataFrame) -> DataFrame:
    """(id, hub, group) of each class and the busiest member of each of its buckets: the one
    that meets most others in all its buckets together. Copies of one text have few
    different ones, the original as a rule."""
    met = shared.groupBy("id").agg(F.sum("n").alias("met"))
    hubs = shared.join(met, "id").groupBy("key").agg(F.max(F.struct("met", "id"))["id"].alias("hub"))
    return materialize(shared.join(hubs, "key").where("id <> hub").select("id", "hub", F.col("hub").alias("group")).distinct())


def _pairs(members: DataFrame, similarity: float) -> DataFrame:
    """The pairs in small buckets that may be similar and connect two parts, as spokes without a group.

    Similar classes of sizes m and n differ in (m + n) * (1 - similarity) / (1 + similarity)
    shingles at most, which tells how many of those that set them apart from their hub they
    share. Where they first meet, that many must still be to come in the order of both."""
    columns = ("id", "part", "near", "size", "distance", "place")
    a, b = (members.select("key", *[F.col(c).alias(f"{c}_{side}") for c in columns]) for side in "ab")
    shared = (F.col("distance_a") + F.col("distance_b") - (F.col("size_a") + F.col("size_b")) * (1 - similarity) / (1 + similarity)) / 2
    left = F.least(*[F.col(f"distance_{side}") - F.col(f"place_{side}") for side in "ab"]) + 1
    apart = (a["key"] == b["key"]) & F.expr("id_a < id_b and part_a <> part_b and (near_a or near_b)") & (left >= shared - 1e-6)
    return a.join(b, apart).select("id_a", "id_b", F.lit(None).cast("long")).distinct()


def _in_parts(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """``rows`` with the part that links have connected their id to so far."""
    return rows.join(parts, F.col("id") == F.col("linked"), "left").withColumn("part", F.coalesce("part", "id")).drop("linked")


def _compared(spokes: DataFrame, table: DataFrame) -> DataFrame:
    """Each class ``a`` beside its hub ``b``, as ``_similar`` describes them. Later rounds
    compare few classes, and only their sets are shuffled."""
    table = _marked(table, spokes.select("id").union(spokes.select("hub")))
    a, b = (table.select(F.col("id").alias(c), F.col("shingles").alias(f"of_{c}")) for c in ("a", "b"))
    pairs = spokes.select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    return pairs.join(a, "a").join(b, "b").select("a", "b", "of_a", "of_b").mapInArrow(
        _similar(0), "a long, b long, similarity double, apart array<int>, n_a long, n_b long")


def _split(spokes: DataFrame, compared: DataFrame, similarity: float) -> DataFrame:
    """New buckets (id, part, key, near, distance, size, place, times) for groups whose classes are not all connected.

    Let x and y be similar, and x not similar to the hub. Then x and y differ in fewer
    shingles than x and the hub, so they share over half of the shingles in which y
    differs from the hub. In one order for the whole group, here the rarest first, the
    first half of those of y and the first few of x, one more than similar sets can
    differ in, have one in common (prefix filtering). Of the one that is nearer to the hub,
    half of those few are enough. ``near`` marks what is in both halves: a bucket without
    such a member has nothing to compare."""
    still = spokes.groupBy("group").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("group")
    rows = spokes.join(still, "group").join(compared, (F.col("id") == F.col("a")) & (F.col("hub") == F.col("b")))
    distance = F.size("apart")
    few = F.floor(F.col("n_a") * (1 - similarity) / similarity + 1e-9) + 1
    # A class larger than the hub may be that much further from another one.
    more = F.greatest(F.lit(0), F.col("n_a") - F.col("n_b")) * (1 - similarity) / (1 + similarity)
    half = F.least(few, F.ceil((distance + more) / 2))
    nearer = F.floor(F.col("n_a") * (1 - similarity) / similarity / 2 + 1e-9) + 1
    most = F.when(F.col("similarity") >= similarity, half).otherwise(few)
    rows = rows.select("id", "part", "group", F.xxhash64("id", "group", "apart").alias("own"), distance.alias("distance"), F.least(half, nearer).alias("half"),
                       most.alias("most"), F.col("n_a").alias("size"), F.explode("apart").alias("shingle"))
    rows = rows.withColumn("key", F.xxhash64("group", "shingle")).drop("group", "shingle")
    counts = rows.groupBy("key").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    # Shingles that no other class has come first in the order, and need no bucket.
    own = Window.partitionBy("own")
    rows = rows.join(counts, "key").withColumn(
        "place", F.col("distance") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("times", "key")))
    return rows.where("place <= most").select("id", "part", "key", (F.col("place") <= F.col("half")).alias("near"), "distance", "size", "place", "times")


def near_links(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """The classes of equal shingle sets (id, class), and links that connect
    the similar ones (a, b, similarity)."""
    named = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").where("doc_id is not null")
    table = materialize(named.mapInArrow(
        _sketches(words), "id long, n long, digest long, bands array<long>, shingles binary")).where("n > 0")
    firsts = materialize(table.groupBy("n", "digest").agg(F.min("id").alias("class")))
    classes = table.select("id", "n", "digest").join(firsts, ["n", "digest"]).select("id", "class")
    members = table.join(firsts.select(F.col("class").alias("id")), "id", "left_semi").select("id", F.explode("bands").alias("key"))
    links = connecting_links(members, table, similarity)
    return classes, links


def near_duplicates(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Per document: doc_id, class_id (the smallest id among the documents that
    chains of links connect it with) and kept (whether it is that one).

    Texts without a word, null ones among them, are a class each. Rows without
    an id have no class and are kept. Texts of fewer words than a shingle are
    compared whole."""
    classes, links = near_links(docs, words, similarity)
    joined = connected_components(links).select(F.col("id").alias("class"), "component")
    named = classes.join(joined, "class", "left").groupBy(F.col("id").alias("named_id")).agg(
        F.min(F.coalesce("component", "class")).alias("component"))
    ids = docs.select(docs["doc_id"].cast("long").alias("doc_id"))
    out = ids.join(named, F.col("doc_id") == F.col("named_id"), "left")
    name = F.coalesce("component", "doc_id")
    return out.select("doc_id", name.alias("class_id"), F.col("doc_id").eqNullSafe(name).alias("kept"))


def documents_without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class."""
    return without(docs, near_duplicates(docs).where("not kept"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
