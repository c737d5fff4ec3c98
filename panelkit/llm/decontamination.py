"""Find benchmark items in documents, reworded ones included.

1. One pass over all documents writes their words as numbers of benchmark terms
   and sums up what the latent space needs: the term counts of all passages, and
   the product of their matrix and its transpose with a random one. From these
   sums, a randomised singular value decomposition of the TF-IDF matrix takes a
   small computation on the driver, whatever the number of documents.
2. A text is a walk through that space: the vector of any passage is the
   difference of two running sums. Each benchmark item is compared by cosine with
   the passages of about its own length.
3. Near passages are confirmed word by word: the longest common subsequence must
   hold most of the item; if it holds less, as in a paraphrase, the item's answer
   (its last sentence) must be there in full.

Benchmark items are taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.pieces import text_pieces
from panelkit.llm.stages import without
from panelkit.operators.positions import materialize

#: Dimensions of the latent space, and extra ones while it is computed.
RANK, EXTRA = 32, 8
#: Benchmark items that are compared with all documents in one go.
BLOCK = 1_000
#: Words between the starts of compared passages.
STRIDE = 4
#: Cosine from which a passage is compared with an item word by word. Of items with a
#: fifth to two fifths of their words replaced, 95 % reach it.
COSINE = 0.5
#: Shares of an item's words that its common subsequence with a passage needs:
#: alone, and where the answer is complete.
VERBATIM, REWORDED = 0.8, 0.6
#: Words in a row of the TF-IDF matrix.
PASSAGE = 32
#: Bytes of text, or of its words as numbers, taken at a time, and words searched at a time.
_BYTES, _PART = 4 << 20, 100_000
#: Cosines held at a time.
_COSINES = 8_000_000

_NUMBERED = "doc_id long, words binary, term long, sums array<double>"


@dataclass
class Item:
    id: int
    words: list[str]
    answer: list[str]


def plain(words: pa.Array) -> pa.Array:
    """Words in lower case without anything but letters and digits."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")


def plain_words(text: str | None) -> list[str]:
    return [w for w in plain(pa.array((text or "").split(), pa.string())).to_pylist() if w]


def read_item(item_id: int | None, text: str) -> Item:
    """An item with its answer: the last sentence, if it has several."""
    words = text.split()
    ends = [i for i, w in enumerate(words[:-1]) if w[-1] in ".!?"]
    return Item(item_id, plain_words(text), plain_words(" ".join(words[ends[-1] + 1:])) if ends else [])


def term_numbers(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word of the texts among ``terms``, their count for
    all other words; and the words per text."""
    lists = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    words = lists.flatten().dictionary_encode()
    if not len(words):
        return np.zeros(0, np.int32), lengths
    known = pc.fill_null(pc.index_in(plain(words.dictionary), terms), len(terms)).to_numpy(zero_copy_only=False)
    return known.astype(np.int32)[words.indices.to_numpy(zero_copy_only=False)], lengths


def passage_sums(numbers: np.ndarray, lengths: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Terms x (1 + width): in how many passages each term is, and the product
    of the passages' transposed count matrix, that matrix and ``start``. The
    last row, for all other words, has the number of passages."""
    n_terms, width = len(start), start.shape[1]
    nth = np.arange(len(numbers)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    of = np.cumsum(nth % PASSAGE == 0) - 1
    out = np.zeros((n_terms + 1, 1 + width))
    out[-1, 0] = of[-1] + 1 if len(of) else 0
    known = numbers < n_terms
    numbers, of = numbers[known], of[known]
    if not len(numbers):
        return out
    opens = np.diff(of, prepend=-1) > 0
    rows = np.add.reduceat(start[numbers], np.flatnonzero(opens), axis=0)
    of = np.cumsum(opens) - 1
    order = np.argsort(numbers.astype(np.uint16) if n_terms < 1 << 16 else numbers, kind="stable")
    by_term, of = numbers[order], of[order]
    first = np.flatnonzero(np.diff(by_term, prepend=-1))
    out[by_term[first], 1:] = np.add.reduceat(rows[of], first, axis=0)
    fresh = np.ones(len(of), bool)
    fresh[1:] = (by_term[1:] != by_term[:-1]) | (of[1:] != of[:-1])
    out[:n_terms, 0] = np.bincount(by_term[fresh], minlength=n_terms)
    return out


def _numbers(terms: pa.Array, start: np.ndarray):
    names = [c.split()[0] for c in _NUMBERED.split(", ")]
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.float64())]

    def numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(terms) + 1, 1 + start.shape[1]))
        for batch in (b.slice(*piece) for b in batches for piece in text_pieces(b.column(1), _BYTES)):
            numbers, lengths = term_numbers(batch.column(1), terms)
            ends = np.cumsum(lengths)
            for at in range(0, len(lengths), 256):
                to = min(at + 256, len(lengths))
                total += passage_sums(numbers[ends[at] - lengths[at]:ends[to - 1]], lengths[at:to], start)
            words = [numbers[e - n:e].tobytes() for e, n in zip(ends, lengths)]
            none = [None] * len(words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, kinds[1]), pa.array(none, kinds[2]), pa.array(none, kinds[3])], names=names)
        rows = np.flatnonzero(total.any(axis=1))
        none = [None] * len(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(none, kinds[0]), pa.array(none, kinds[1]), pa.array(rows, kinds[2]), pa.array(list(total[rows]), kinds[3])],
            names=names)

    return numbered


def number_documents(docs: DataFrame, terms: pa.Array, start: np.ndarray) -> DataFrame:
    """Stored rows of two kinds: a document's words as numbers, and per task and
    term the sums of its passages."""
    return materialize(docs.mapInArrow(_numbers(terms, start), _NUMBERED))


def latent_terms(numbered: DataFrame, start: np.ndarray, rank: int) -> np.ndarray:
    """Each term's vector: its IDF weight times its row of the right singular
    vectors of the TF-IDF matrix of all passages, over the singular values, which
    keeps the commonest words from ruling every comparison. A row of zeros
    follows, for all other words."""
    n_terms, width = start.shape
    sums = numbered.where("term is not null").groupBy("term").agg(
        *[F.sum(F.col("sums")[i]).alias(f"c{i}") for i in range(1 + width)])
    table = np.zeros((n_terms + 1, 1 + width))
    for row in sums.toLocalIterator():  # a row per term of the block
        table[row[0]] = row[1:]
    idf = np.log((1 + table[-1, 0]) / (1 + table[:-1, 0])) + 1
    # With weights D and counts C, table holds C'C start. As (DC'CD)(start / D) = D C'C start,
    # it is the image of a random matrix under the TF-IDF matrix's Gram matrix.
    image = idf[:, None] * table[:-1, 1:]
    inner = start.T @ table[:-1, 1:]
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    usable = values > 1e-9 * max(values.max(), 1e-30)
    vectors, sizes, _ = np.linalg.svd(image @ turn[:, usable] / np.sqrt(values[usable]), full_matrices=False)
    folded = idf[:, None] * vectors[:, :rank] / np.maximum(sizes[:rank], 1e-9)
    return np.vstack([folded, np.zeros((1, folded.shape[1]))]).astype(np.float32)


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, with a row of the table in the
    bits of one number."""
    places: dict = {}
    for i, w in enumerate(a):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for w in b:
        match = row & places.get(w, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


class Search:
    """Compares the items of a block with texts given as term numbers."""

    def __init__(self, items: list[Item], terms: list[str], vectors: np.ndarray):
        number = {t: i for i, t in enumerate(terms)}
        self.ids = [item.id for item in items]
        self.words = [[number[w] for w in item.words] for item in items]
        self.answers = [[number[w] for w in item.answer] for item in items]
        self.sizes = np.array([len(w) for w in self.words])
        self.vectors, self.other = vectors, len(terms)
        self.holds = np.zeros((len(items), len(terms) + 1), bool)
        for i, w in enumerate(self.words):
            self.holds[i, w] = True
        rows = np.stack([vectors[w].sum(axis=0) for w in self.words])
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
        strides = np.maximum(1, np.round(self.sizes / STRIDE)).astype(int)
        self.groups = [(s, m := np.flatnonzero(strides == s), rows[m].T.copy()) for s in np.unique(strides)]

    def near(self, numbers: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, first word, item) of passages near an item."""
        strides = -(-lengths // STRIDE)
        begin = np.cumsum(strides) - strides
        place = np.repeat(begin * STRIDE - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(numbers))
        padded = np.full(int(strides.sum()) * STRIDE, self.other, np.int32)
        padded[place] = numbers
        of = np.repeat(np.arange(len(lengths)), strides)
        last = (begin + strides)[of]
        steps = self.vectors[padded[::STRIDE]]
        for i in range(1, STRIDE):
            steps += self.vectors[padded[i::STRIDE]]
        running = np.zeros((len(of) + 1, steps.shape[1]), np.float32)
        np.cumsum(steps, axis=0, out=running[1:])
        known = np.concatenate([[0], np.cumsum((padded != self.other).reshape(-1, STRIDE).sum(axis=1))])
        out = []
        for size, members, rows in self.groups:
            # Longer passages may be further apart: they still overlap by seven eighths.
            apart = max(1, size // 4)
            at = np.arange(0, len(of), apart)
            to = np.minimum(at + size, last[at])
            # A passage with fewer benchmark words than the item needs cannot hold it.
            enough = known[to] - known[at] >= REWORDED * self.sizes[members].min() - apart * STRIDE
            at, to = at[enough], to[enough]
            passages = running[to] - running[at]
            passages /= np.maximum(np.sqrt(np.einsum("ij,ij->i", passages, passages)), 1e-6)[:, None]
            first = np.maximum(at - apart, begin[of[at]])
            stop = np.minimum(first + size + 2 * apart, last[at])
            some = max(1, _COSINES // len(members))
            for i in range(0, len(at), some):
                hit, which = np.nonzero(passages[i:i + some] @ rows >= COSINE)
                hit, which = hit + i, members[which]
                # The words around a passage that are in the item: no fewer than the common subsequence.
                counts = np.zeros(len(hit), np.int32)
                for k in range((size + 2 * apart) * STRIDE):
                    word = first[hit] * STRIDE + k
                    inside = word < stop[hit] * STRIDE
                    counts += inside & self.holds[which, padded[np.where(inside, word, 0)]]
                good = counts >= REWORDED * self.sizes[which]
                hit = at[hit[good]]
                out.append((of[hit], (hit - begin[of[hit]]) * STRIDE, which[good]))
        return tuple(np.concatenate(x) for x in zip(*out))

    def share(self, which: int, passage: list[int]) -> float:
        """The share of the item that the passage has in order; 0 if that is too
        little, or if it is a paraphrase without the whole answer."""
        item, answer = self.words[which], self.answers[which]
        share = common_subsequence(item, passage) / len(item)
        if share >= VERBATIM:
            return share
        reworded = share >= REWORDED and answer and common_subsequence(answer, passage) == len(answer)
        return share if reworded else 0.0

    def leaks(self, texts: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """(text, item id, share) of confirmed items, the best passage of each."""
        words = [np.frombuffer(t, np.int32) for t in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        ends, at, done = np.cumsum(lengths), 0, 0
        while at < len(words):
            to = max(at + 1, int(np.searchsorted(ends, done + _PART, side="right")))
            if ends[to - 1] > done:
                best: dict[tuple[int, int], float] = {}
                found = self.near(np.concatenate(words[at:to]), lengths[at:to])
                for text, start, which in zip(*(x.tolist() for x in found)):
                    if best.get((text, which), 0) < 1:
                        room = STRIDE + len(self.words[which]) // 4
                        passage = words[at + text][max(0, start - room):start + len(self.words[which]) + room].tolist()
                        best[text, which] = max(self.share(which, passage), best.get((text, which), 0))
                yield from ((at + text, self.ids[which], share) for (text, which), share in best.items() if share)
            at, done = to, int(ends[to - 1])


def _block_leaks(docs: DataFrame, block: list[Item], rank: int) -> DataFrame:
    terms = sorted({w for item in block for w in item.words})
    start = np.random.default_rng(3).normal(size=(len(terms), min(rank + EXTRA, len(terms))))
    numbered = number_documents(docs, pa.array(terms), start.astype(np.float32))
    vectors = latent_terms(numbered, start, rank)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Search(block, terms, vectors)
        for batch in (b.slice(*piece) for b in batches for piece in text_pieces(b.column(1), _BYTES)):
            ids = batch.column(0).to_pylist()
            rows = [(ids[t], i, s) for t, i, s in finder.leaks(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                names=["doc_id", "item_id", "share"])

    return materialize(numbered.where("words is not null").select("doc_id", "words").mapInArrow(
        search, "doc_id long, item_id long, share double"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = RANK) -> DataFrame:
    """doc_id, item_id and share (of the item's words) for every benchmark item
    that a document holds.

    Null texts count as empty and match nothing, as do items without a word.
    Items under one id are found each on its own. Documents without an id are
    reported under a null id."""
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    found, block = [], []
    for row in benchmark.select(benchmark["item_id"].cast("long"), "text").where("text is not null").toLocalIterator():
        item = read_item(*row)
        if item.words:
            block.append(item)
        if len(block) == BLOCK:
            found.append(_block_leaks(docs, block, rank))
            block = []
    if block:
        found.append(_block_leaks(docs, block, rank))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, share double")
    every = found[0]
    for part in found[1:]:
        every = every.union(part)
    return every.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def documents_without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return without(docs, find_leaks(docs, benchmark))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
