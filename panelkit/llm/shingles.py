"""Word shingles of whole texts as numbers, a batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD],
                dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over all bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each lower-cased word of the texts, one text after
    another; and the words per text. Null counts as empty."""
    lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    words = lists.flatten().dictionary_encode()
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words.dictionary.to_pylist()], dtype=np.uint64)
    index = words.indices.to_numpy(zero_copy_only=False)
    blank = np.flatnonzero(lengths == 1)
    blank = blank[pc.equal(pc.utf8_trim_whitespace(pc.fill_null(texts, "")), "").to_numpy(zero_copy_only=False)[blank]]
    if len(blank):  # an empty text is split into one empty word
        index = np.delete(index, (np.cumsum(lengths) - lengths)[blank])
        lengths[blank] = 0
    return hashes[index], lengths


def shingle_hashes(words: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every run of ``size`` words; a shorter text is one run."""
    ends = np.cumsum(lengths)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    of = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(ends, lengths) - np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for i in range(size):
        part = padded[i:i + len(words)] * (_ODD[i % len(_ODD)] + np.uint64(2 * (i // len(_ODD))))
        total += part if i == 0 else np.where(left > i, part, np.uint64(0))
    first = np.zeros(len(words), bool)
    first[(ends - lengths)[lengths > 0]] = True
    whole = (left >= size) | first
    return of[whole], mixed(total[whole])
