"""A linear-chain conditional random field over words, in numpy.

A word's scores are sums of hashed features: its letter pairs and triples with
marks for its ends (which makes the outer ones affixes), its first and last four
letters, and the word itself, which has a weight only if training texts held it
(the lexicon). Scores of neighbouring words are tied by learned transitions, and
forward-backward gives each word's probability of each label.

Sequences are cut into short pieces that advance side by side. The transfer
matrix of each piece carries the chain across the cuts, so results are those of
the whole sequence, whatever its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Letters of a word that features see; longer words keep their first and last half of it.
LETTERS = 20
#: Size of the feature table, as a power of two.
TABLE_BITS = 16
#: Words that a piece of a sequence holds.
PIECE = 64

_PRIMES = np.array([2654435761, 2246822519, 3266489917, 668265263], dtype=np.uint32)


@dataclass
class Model:
    labels: list[str]
    weights: np.ndarray  # features x labels
    transitions: np.ndarray  # labels x labels, from one word to the next


def features(words: list[str]) -> np.ndarray:
    """Feature numbers of each word; 0 stands for none."""
    half = LETTERS // 2
    kept = [w if len(w) <= LETTERS else w[:half] + w[-half:] for w in words]
    letters = np.array(kept, dtype=f"U{LETTERS}").view(np.uint32).reshape(len(kept), LETTERS)
    n = (letters != 0).sum(axis=1)
    marked = np.zeros((len(kept), LETTERS + 2), dtype=np.uint32)
    marked[:, 1:-1] = letters
    marked[:, 0] = 1
    marked[np.arange(len(kept)), n + 1] = 2

    def hashed(parts: list[np.ndarray], kind: int) -> np.ndarray:
        h = np.full(parts[0].shape, kind * 40503, dtype=np.uint32)
        for p, prime in zip(parts, _PRIMES):
            h = (h ^ (p * prime)) * np.uint32(16777619)
            h ^= h >> np.uint32(15)
        return np.maximum(h >> np.uint32(32 - TABLE_BITS), 1).astype(np.int32)

    out = []
    for size in (2, 3):
        width = LETTERS + 3 - size
        grams = hashed([marked[:, i:i + width] for i in range(size)], size)
        grams[np.arange(width) > (n + 2 - size)[:, None]] = 0
        out.append(grams)
    ends = np.clip(n[:, None] - 4 + np.arange(4), 0, LETTERS - 1)
    tail = np.take_along_axis(letters, ends, axis=1)
    whole = (letters * (np.uint32(31) ** np.arange(LETTERS, dtype=np.uint32) | np.uint32(1))).sum(axis=1, dtype=np.uint32)
    out += [hashed([letters[:, i] for i in range(4)], 4)[:, None], hashed([tail[:, i] for i in range(4)], 5)[:, None],
            hashed([whole, n.astype(np.uint32)], 6)[:, None]]
    return np.concatenate(out, axis=1)


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Label scores of each word, a bounded number of words at a time."""
    out = np.empty((len(words), weights.shape[1]), dtype=np.float32)
    for at in range(0, len(words), 16_384):
        numbers = features(words[at:at + 16_384])
        total = np.zeros((len(numbers), weights.shape[1]), dtype=np.float32)
        for column in numbers.T:
            total += weights[column]
        out[at:at + len(numbers)] = total
    return out


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: its label probabilities, the forward state before it, and the
    backward message behind it times its own factor. ``lengths`` are the word
    counts of the sequences that follow each other in ``scores``."""
    n_labels = scores.shape[1]
    step = np.exp(transitions).astype(np.float32)
    factor = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)
    pieces = -(-lengths // PIECE)
    of = np.repeat(np.arange(len(lengths)), pieces)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = (np.cumsum(lengths) - lengths)[of] + nth * PIECE
    size = np.minimum(lengths[of] - nth * PIECE, PIECE)

    # Longest pieces first: those that still have a word are always the first ones.
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    alive = [int(np.searchsorted(-size, -t, side="left")) for t in range(PIECE)]

    transfer = np.tile(np.eye(n_labels, dtype=np.float32), (len(size), 1, 1))
    for t, k in enumerate(alive):
        if not k:
            break
        moved = (transfer[:k].reshape(-1, n_labels) @ step).reshape(k, n_labels, n_labels)
        moved *= factor[start[:k] + t][:, None, :]
        if t % 4 == 3:
            moved /= moved.max(axis=(1, 2), keepdims=True)
        transfer[:k] = moved

    # Across the pieces of each sequence, the sequences side by side.
    by_count = np.argsort(-pieces, kind="stable")
    first = (np.cumsum(pieces) - pieces)[by_count]
    counts = pieces[by_count]
    before = np.full((len(size), n_labels), 1 / n_labels, dtype=np.float32)
    behind = np.ones((len(size), n_labels), dtype=np.float32)
    state = np.full((len(counts), n_labels), 1 / n_labels, dtype=np.float32)
    longest = int(counts[0]) if len(counts) else 0
    for j in range(longest):
        k = int(np.searchsorted(-counts, -j, side="left"))
        at = place[first[:k] + j]
        before[at] = state[:k]
        state[:k] = np.einsum("ki,kij->kj", state[:k], transfer[at])
        state[:k] /= state[:k].sum(axis=1, keepdims=True)
    state[:] = 1
    for j in range(longest - 1, -1, -1):
        k = int(np.searchsorted(-counts, -j, side="left"))
        at = place[first[:k] + j]
        behind[at] = state[:k]
        state[:k] = np.einsum("kij,kj->ki", transfer[at], state[:k])
        state[:k] /= state[:k].sum(axis=1, keepdims=True)

    past = np.empty_like(factor)
    coming = np.empty_like(factor)
    for t, k in enumerate(alive):
        if not k:
            break
        here = start[:k] + t
        past[here] = before[:k]
        state = (before[:k] @ step) * factor[here]
        before[:k] = state / state.sum(axis=1, keepdims=True)
    for t in range(PIECE - 1, -1, -1):
        if k := alive[t]:
            here = start[:k] + t
            coming[here] = own = factor[here] * behind[:k]
            state = own @ step.T
            behind[:k] = state / state.sum(axis=1, keepdims=True)
    probability = (past @ step) * coming
    probability /= probability.sum(axis=1, keepdims=True)
    return probability, past, coming


def train(words: list[str], index: np.ndarray, lengths: np.ndarray, labels: list[str], truth: np.ndarray,
          rounds: int = 24, rate: float = 0.15, decay: float = 1e-4) -> Model:
    """Fit by gradient steps on the likelihood of whole label sequences.

    ``index`` gives each position's word, ``truth`` its label."""
    n = len(labels)
    numbers = features(words)
    weights = np.zeros((1 << TABLE_BITS, n), dtype=np.float32)
    transitions = np.zeros((n, n), dtype=np.float32)
    opening = np.zeros(len(truth), dtype=bool)
    opening[np.cumsum(lengths) - lengths] = True
    joined = ~opening[1:]
    seen = np.zeros((n, n))
    np.add.at(seen, (truth[:-1][joined], truth[1:][joined]), 1)
    moments = [np.zeros_like(weights), np.zeros_like(transitions)]
    for _ in range(rounds):
        scores = np.zeros((len(words), n), dtype=np.float32)
        for column in numbers.T:
            scores += weights[column]
        probability, past, coming = forward_backward(scores[index], lengths, transitions)
        missing = -probability
        missing[np.arange(len(truth)), truth] += 1
        by_word = np.stack([np.bincount(index, missing[:, j], len(words)) for j in range(n)], axis=1)
        slope = np.stack([
            sum(np.bincount(column, by_word[:, j], 1 << TABLE_BITS) for column in numbers.T) for j in range(n)], axis=1)
        slope[0] = 0
        pair = past[~opening].T @ (coming[~opening] / ((past @ np.exp(transitions)) * coming).sum(axis=1, keepdims=True)[~opening])
        tied = seen - pair * np.exp(transitions)
        for value, gradient, moment in ((weights, slope, moments[0]), (transitions, tied, moments[1])):
            gradient = gradient / len(truth) - decay * value
            moment += gradient ** 2
            value += rate * gradient / np.sqrt(moment + 1e-12)
    return Model(labels, weights, transitions)
