"""ProbMinHash sketches of weighted shingle sets.

Every shingle sends arrivals, a Poisson process whose rate is its weight, into
the sketch; each arrival goes to a random register, which keeps the shingle of
its earliest arrival. Arrival times and registers depend on the shingle alone,
so two sketches agree in a register with the probability Jaccard similarity of
their sets. Once all registers are filled, arrivals later than the last of them
cannot change the sketch, and the processes end there.
"""

from __future__ import annotations

import numpy as np

from panelkit.llm.shingles import mixed


def sketch(of: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n_sets: int, registers: int) -> np.ndarray:
    """Sketches (sets x registers, 32-bit) of the distinct ``shingles`` of each
    set ``of``. An empty set has zeros."""
    rate = np.bincount(of, weights, n_sets)
    held = np.full(n_sets * registers, np.iinfo(np.uint64).max, dtype=np.uint64)
    # By this time all registers are filled with a probability of 95 %.
    horizon = registers * (np.log(registers) + 3) / np.maximum(rate, 1e-9)
    todo = np.unique(of)
    while len(todo):
        wanted = np.zeros(n_sets, bool)
        wanted[todo] = True
        at = np.flatnonzero(wanted[of])
        time = np.zeros(len(at))
        state = shingles[at].copy()
        while len(at):
            state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / weights[at]
            near = time <= horizon[of[at]]
            at, time, state = at[near], time[near], state[near]
            register = (mixed(state) % np.uint64(registers)).astype(np.int64)
            # The earliest time wins; the shingle's own bits ride along below it.
            value = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (shingles[at] & np.uint64(0xFFFFFFFF))
            np.minimum.at(held, of[at] * registers + register, value)
        empty = (held.reshape(n_sets, registers) == np.iinfo(np.uint64).max).any(axis=1)
        todo = todo[empty[todo]]
        horizon[todo] *= 2
    out = (held & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(n_sets, registers)
    out[rate == 0] = 0
    return out


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One key per band of ``rows`` registers."""
    bands = sketches.shape[1] // rows
    keys = np.repeat(np.arange(bands, dtype=np.uint64)[None, :], len(sketches), axis=0)
    for i in range(rows):
        keys = mixed(keys * np.uint64(31) + sketches[:, i:bands * rows:rows])
    return keys.view(np.int64)
