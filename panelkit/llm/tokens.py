"""Exact token counts of whole texts, however long.

Tokens never cross an isolated space (one with other characters on both sides):
tokenizers split there before they merge, and what follows is encoded without
regard to what came before. Two things rest on that:

* A huge text is encoded in chunks that overlap, with the offsets of their
  tokens. An isolated space in the overlap at which both encodings start a token
  is a proven common boundary: tokens before it count from the earlier chunk,
  those after it from the later one. Where an overlap has none, it is widened.
* Other texts are looked up span by span between isolated spaces, so that a task
  encodes each distinct span once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: An isolated space. ``\s`` covers every character that a tokenizer takes for white space.
BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
_TWO_SPACES = re.compile(r"\s\s")
CHUNK = 65_536
OVERLAP = 256
#: Where byte-level tokenizers also split: between a sign and a letter, but for the
#: apostrophe of "it's". Texts in scripts without spaces are spliced there.
SIGN_BOUNDARY = re.compile(r"(?<=\S) (?=\S)|(?<=[^\w\s'’])(?=[^\W\d_])")
#: Characters whose spans are encoded in one call, whatever the size of a batch.
PART = 1_000_000
#: Spans remembered by a task, and the longest one that is.
REMEMBERED, LONGEST = 200_000, 64


class JsonVocabulary:
    """A file of the tokenizers library; no begin, end or other added tokens."""

    #: The space before a word belongs to the word's tokens.
    lead = " "

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()
        splitter = json.loads(self.model.to_str())["pre_tokenizer"] or {}
        self.boundary = SIGN_BOUNDARY if splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) else BOUNDARY

    def counts(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def starts(self, text: str) -> np.ndarray:
        offsets = self.model.encode(text, add_special_tokens=False).offsets
        return np.array([start for start, _ in offsets], dtype=np.int64)


class PieceVocabulary:
    """A sentencepiece model, which puts a space before every text itself."""

    lead = ""
    boundary = BOUNDARY

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)

    def counts(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.model.encode(texts, num_threads=1)]

    def starts(self, text: str) -> np.ndarray:
        pieces = self.model.encode(text, return_type="proto").pieces
        # Offsets are in bytes; a character starts at every byte but the continuing ones.
        data = np.frombuffer(text.encode() + b" ", dtype=np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return character[np.array([piece.begin for piece in pieces], dtype=np.int64)]


class TokenCounter:
    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.vocabulary = (PieceVocabulary if path.endswith(".model") else JsonVocabulary)(path)
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {}

    def spans(self, text: str) -> list[str]:
        """The text cut at its isolated spaces."""
        lead = self.vocabulary.lead
        plain = not (_TWO_SPACES.search(text) or text[:1] == " " or text[-1:] == " ")
        first, *rest = text.split(" ") if plain else BOUNDARY.split(text)
        return [first, *(map(lead.__add__, rest) if lead else rest)]

    def count_short(self, texts: list[str]) -> list[int]:
        groups, known = [self.spans(t) for t in texts], self.known
        if new := {s for g in groups for s in g if s not in known}:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = {s for g in groups for s in g}
            ordered = list(new)
            known.update(zip(ordered, self.vocabulary.counts(ordered)))
        counts = [sum(map(known.__getitem__, g)) for g in groups]
        for long in (s for s in new if len(s) > LONGEST):
            del known[long]
        return counts

    def count_long(self, text: str) -> int:
        """Tokens of a text, spliced from overlapping chunks."""
        total = begin = splice = 0
        end = self.chunk
        here = self.vocabulary.starts(text[:end])
        while end < len(text):
            overlap, common = self.overlap, None
            while common is None:
                start = max(splice, end - overlap)
                stop = min(len(text), end + self.chunk)
                after = self.vocabulary.starts(text[start:stop]) + start
                common = self.common_boundary(text, here, after, start, end, self.vocabulary.boundary)
                if common is None and start == splice:
                    # Not one boundary since the last splice: take it all as one chunk.
                    here, end = after, stop
                    break
                overlap *= 2
            if common is not None:
                total += int(np.count_nonzero((here >= splice) & (here < common)))
                splice, here, end = common, after, stop
        return total + int(np.count_nonzero(here >= splice))

    @staticmethod
    def common_boundary(text: str, here: np.ndarray, after: np.ndarray, start: int, end: int,
                        boundary: re.Pattern = BOUNDARY) -> int | None:
        """The last boundary in text[start:end] at which both encodings start a
        token, at its space itself or right behind it."""
        shared = set(np.intersect1d(here, after).tolist())
        found = None
        for m in boundary.finditer(text, start + 1, end):
            if m.start() in shared or m.end() in shared:
                found = m.start()
        return found

    def count(self, texts: list[str]) -> list[int]:
        out, part, size = [0] * len(texts), [], 0
        for i, text in enumerate(texts):
            if len(text) > self.chunk:
                out[i] = self.count_long(text)
                continue
            part.append(i)
            size += len(text)
            if size > PART:
                self._count_part(texts, part, out)
                part, size = [], 0
        self._count_part(texts, part, out)
        return out

    def _count_part(self, texts: list[str], part: list[int], out: list[int]) -> None:
        for i, n in zip(part, self.count_short([texts[i] for i in part])):
            out[i] = n


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of every text.

    Null and empty texts have no tokens; ids, which may repeat or be null, are
    passed on as they are."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer, chunk, overlap)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            n = counter.count(texts)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                pa.array(n, pa.int64()), pa.array([x > limit for x in n], pa.bool_()),
            ], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents in the vocabulary of 50,257 byte pairs."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
