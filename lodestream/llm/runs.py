"""Rows taken apart in small runs, so that a task uses the same little memory again and again.

Tasks on executors use these functions, so this module imports nothing from the library.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters or bytes of text that a task takes apart at once.
AT_ONCE = 400_000


def parts(sizes: np.ndarray, most: int = AT_ONCE) -> list[tuple[int, int]]:
    """Cut rows of these sizes into runs (begin, end) of about ``most``; a longer row is never cut."""
    run = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(sizes)] if len(sizes) else [0]
    return list(zip(cuts, cuts[1:]))


def small_batches(batches: Iterator[pa.RecordBatch], text: int, most: int = AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes in column ``text``, which has no nulls."""
    for b in batches:
        for begin, end in parts(pc.binary_length(b.column(text)).to_numpy(zero_copy_only=False), most):
            yield b.slice(begin, end - begin)
