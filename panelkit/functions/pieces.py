"""Arrow batches of whole texts, taken a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_pieces(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """(offset, length) of successive runs of texts that hold up to ``size`` bytes. A
    larger text is a run by itself. Null counts as empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = done = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield at, to - at
        at, done = to, int(ends[to - 1])
