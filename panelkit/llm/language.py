"""Language of documents, from the languages of their words.

A conditional random field labels every word of a text, so that passages in
another language are told apart from the main one. A document's language is the
one with the largest share of its letters. The field is trained on a bounded
sample of labelled documents; training sequences join texts of different
languages, which is where it learns how often the language changes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.pieces import text_pieces
from panelkit.llm import crf

UNKNOWN = "und"
#: Languages that a model tells apart at most.
LANGUAGES = 500
#: Bytes of text split into words at a time, and words labelled at a time.
_BYTES, _WORDS = 8 << 20, 1_000_000


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the word at each position, and the words per text. A word
    is a run of letters, in lower case."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    lists = pc.split_pattern(pc.utf8_trim(pc.replace_substring_regex(lower, r"[^\pL\pM]+", " "), " "), " ")
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    words = lists.flatten().dictionary_encode()
    index = words.indices.to_numpy(zero_copy_only=False)
    distinct = words.dictionary.to_pylist()
    # Marks alone are no word, nor is what a text without letters is split into.
    spelt = np.array([any(map(str.isalpha, w)) for w in distinct], dtype=bool)
    if not spelt.all():
        kept = spelt[index]
        lengths = np.bincount(np.repeat(np.arange(len(lengths)), lengths)[kept], minlength=len(lengths))
        index = index[kept]
    return distinct, index, lengths


def training_sample(docs: DataFrame, per_language: int, max_chars: int, seed: int) -> list:
    """About ``per_language`` labelled texts of each language, of up to
    ``max_chars`` characters, picked by a hash of their ids. The ``LANGUAGES`` with most
    texts are learnt."""
    usable = docs.select("doc_id", "lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.length("text") <= max_chars))
    counts = usable.groupBy(F.col("lang").alias("l")).agg(F.count(F.lit(1)).alias("n"))
    counts = F.broadcast(counts.orderBy(F.col("n").desc(), "l").limit(LANGUAGES))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) / 1_000_000
    rows = usable.join(counts, F.col("lang") == F.col("l")).where(draw < per_language / F.col("n"))
    return sorted(rows.select(draw.alias("draw"), "lang", "text").collect())


def train_language_model(docs: DataFrame, per_language: int = 200, max_chars: int = 20_000, seed: int = 5) -> crf.Model | None:
    """A model of the languages of ``docs`` (doc_id, text, lang), or None if no
    text has a language."""
    rows = training_sample(docs, per_language, max_chars, seed)
    words, index, lengths = split_words(pa.array([r.text for r in rows], pa.string()))
    labels = sorted({r.lang for r in rows})
    if not len(index):
        return None
    truth = np.repeat(np.array([labels.index(r.lang) for r in rows]), lengths)
    # Four texts in a row are one sequence.
    joined = np.add.reduceat(lengths, np.arange(0, len(lengths), 4))
    return crf.train(words, index, joined[joined > 0], labels, truth)


def label_texts(model: crf.Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, each language's share of the letters; and the letters."""
    words, index, lengths = split_words(texts)
    scores = crf.word_scores(words, model.weights)
    letters = np.array([len(w) for w in words], dtype=np.float32)
    shares = np.zeros((len(lengths), len(model.labels)))
    totals = np.zeros(len(lengths))
    ends = np.cumsum(lengths)
    at = done = 0
    while at < len(lengths):
        # At least one text; more while they fit.
        to = max(at + 1, int(np.searchsorted(ends, done + _WORDS, side="right")))
        own = np.flatnonzero(lengths[at:to]) + at
        if len(own):
            part = index[done:ends[to - 1]]
            chance, _, _ = crf.forward_backward(scores[part], lengths[own], model.transitions)
            weight = letters[part]
            first = ends[own] - lengths[own] - done
            shares[own] = np.add.reduceat(chance * weight[:, None], first, axis=0)
            totals[own] = np.add.reduceat(weight, first)
        at, done = to, int(ends[to - 1])
    return shares / np.maximum(totals, 1)[:, None], totals


def predict_languages(docs: DataFrame, model: crf.Model | None) -> DataFrame:
    """doc_id, lang_pred and score, the language's share of the letters, of each
    text. Texts that are null or have no letter are ``und`` with score 0, as are
    all texts if there is no model."""

    def predicted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(*piece) for b in batches for piece in text_pieces(b.column(1), _BYTES)):
            names, best = _languages(model, batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(best, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        predicted, "doc_id long, lang_pred string, score double")


def _languages(model: crf.Model | None, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The main language of each text and its share of the letters."""
    names, best = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
    if model is not None and len(texts):
        shares, letters = label_texts(model, texts)
        some = letters > 0
        names[some] = np.array(model.labels, dtype=object)[shares[some].argmax(axis=1)]
        best[some] = np.clip(shares[some].max(axis=1), 0, 1)
    return names, best


def is_held_out() -> "F.Column":
    """Documents that training never sees: a quarter, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred and score. The model learns
    from the labelled documents that are not held out."""
    model = train_language_model(docs.where(~is_held_out()))
    return predict_languages(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def documents_with_language(docs: DataFrame, min_score: float = 0.3) -> DataFrame:
    """The documents whose language is known: those with letters, of which no
    less than ``min_score`` are in one language. Every row is judged by its own text
    where it lies, whatever its id and other columns."""
    model, place = train_language_model(docs.where(~is_held_out())), docs.columns.index("text")

    def known(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(*piece) for b in batches for piece in text_pieces(b.column(place), _BYTES)):
            names, best = _languages(model, batch.column(place))
            yield batch.filter(pa.array((names != UNKNOWN) & (best >= min_score)))

    return docs.mapInArrow(known, docs.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
