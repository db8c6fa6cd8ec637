"""Vectorised access to the UTF-8 bytes of Arrow string columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled together up to this many bytes; a longer text is handled alone.
SLICE_BYTES = 1 << 19

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
#: One odd 64-bit number per byte value, the alphabet of the rolling hash.
_CODES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)

#: True for the white space that separates words: space and U+0009 to U+000D.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_slices(column: pa.Array, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into runs of rows of at most ``limit`` bytes.

    Yields ``(first_row, data, bounds)``: the bytes of the run, and where each
    of its texts begins, followed by the end.  A null text is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type)
                                  or pa.types.is_large_binary(column.type) else "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RollingHash:
    """Polynomial hashes of any substring of ``data``, from one running sum."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._back = _powers(_STEP_INVERSE, n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[data] * _powers(_STEP, n), out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each ``data[start:end]``, equal for equal bytes."""
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every ``data[i:i + width]``."""
        return mix((self._sums[width:] - self._sums[:-width])
                   * self._back[:len(self._sums) - width])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a slice start and end; no word crosses two texts."""
    inside = ~IS_SPACE[data]
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    before[inner] = False
    after[inner - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
