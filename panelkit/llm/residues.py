"""Exact whole-number matrix products from single-precision ones.

Both matrices are reduced modulo several small primes. The products of the
residues are exact in single precision, which the hardware multiplies fastest,
and the residues of each score determine it by the Chinese remainder theorem.
"""

from __future__ import annotations

import numpy as np

#: Nine primes under 2**8; their product exceeds 2**69.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
#: Products of this many residues, at most 125 from 0, sum up to less than 2**24.
_STRIP = 1024


def primes_for(bound: float) -> tuple[int, ...]:
    """The primes that tell all whole numbers from -``bound`` to ``bound`` apart."""
    product = 1
    for n, p in enumerate(PRIMES):
        product *= p
        if product > 2 * bound * (1 + 1e-9) + 1:
            return PRIMES[:n + 1]
    raise ValueError("scores do not fit in 64 bits")


def balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues from -(prime - 1) / 2 to (prime - 1) / 2 of numbers under 2**53."""
    return values - prime * np.rint(values / prime)


def residues(matrix: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """The component matrix modulo each prime, in single precision."""
    return [balanced(np.fmod(matrix, p), p).astype(np.float32) for p in primes]


def product(a: list[np.ndarray], b: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """``a @ b.T`` of the whole-number matrices with these residues.

    The score is written in the mixed base of the primes, with digits on both
    sides of 0, so that its sign needs no further test."""
    digits: list[np.ndarray] = []
    for left, right, p in zip(a, b, primes):
        rest = np.zeros((len(left), len(right)))
        for i in range(0, left.shape[1], _STRIP):
            rest += left[:, i:i + _STRIP] @ right[:, i:i + _STRIP].T
        for digit, q in zip(digits, primes):
            rest = balanced(rest - digit, p) * pow(q, -1, p)
        digits.append(balanced(rest, p))
    score = np.zeros(digits[0].shape, np.int64)
    for digit, p in zip(reversed(digits), reversed(primes)):
        score = score * p + digit.astype(np.int64)
    return score
