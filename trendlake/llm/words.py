"""Words of UTF-8 texts, and 64-bit codes of words and of windows of words.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, which is how ``bytes.split`` cuts a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_STEP = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    for text in column.cast(pa.binary()):
        yield text.as_py() or b""


def word_codes(words: list[bytes]) -> np.ndarray:
    """One code per word.

    Spark fixes Python's hash seed for its workers, so equal words have equal
    codes on every executor.
    """
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """One code for each window of ``size`` consecutive words, in the order of their first words.

    Windows are built by doubling: the codes of windows of 1, 2, 4, ... words
    are joined to those that add up to ``size``.
    """
    count = len(codes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    joined, length = None, 0
    part, width = codes, 1
    while True:
        if size & width:
            if joined is None:
                joined = part
            else:
                more = part[length:]
                joined = joined[: len(more)] * np.uint64(pow(_STEP, width, 1 << 64)) + more
            length += width
        if length == size:
            break
        part = part[:-width] * np.uint64(pow(_STEP, width, 1 << 64)) + part[width:]
        width *= 2
    joined = joined[:count]
    joined = (joined ^ (joined >> np.uint64(31))) * _MIX
    return joined ^ (joined >> np.uint64(29))
