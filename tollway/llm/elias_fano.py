"""Elias-Fano coding of a non-decreasing sequence of whole numbers.

Each number is split in two. The low bits lie side by side in a packed array; the
high parts are a bit string with a one for each number and a zero for each step,
so ``n`` numbers below ``u`` take about ``2 + log2(u / n)`` bits each. The number
at an index is found from the position of a one, and every 256th position is
stored so that a look-up scans a short stretch only.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<qqBq")
SAMPLE = 256


def _pack(values: np.ndarray, width: int) -> bytes:
    if not width:
        return b""
    out = []
    for at in range(0, len(values), 1 << 16):
        part = np.ascontiguousarray(values[at : at + (1 << 16)], "<u8")
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :width]
        out.append(np.packbits(bits.ravel(), bitorder="little").tobytes())
    return b"".join(out)


def encode(values: np.ndarray) -> bytes:
    """The code of ``values`` (int64, non-decreasing, possibly empty or negative)."""
    n = len(values)
    if not n:
        return _HEAD.pack(0, 0, 0, 0)
    base = int(values[0])
    rest = np.asarray(values, np.int64).view(np.uint64) - np.uint64(base & (2**64 - 1))
    width = max(0, (int(rest[-1]) // n).bit_length() - 1)
    places = (rest >> np.uint64(width)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(places[-1]) + 1, np.uint8)
    high[places] = 1
    samples = places[::SAMPLE].astype("<u4") if places[-1] < 2**32 else places[::SAMPLE].astype("<u8")
    packed = np.packbits(high, bitorder="little").tobytes()
    return _HEAD.pack(n, base, width, len(packed)) + packed + _pack(rest, width) + samples.tobytes()


class EliasFano:
    """A coded sequence: ``len``, one number by index, or all of them."""

    def __init__(self, data: bytes):
        self._n, self._base, self._width, high = _HEAD.unpack_from(data)
        at = _HEAD.size
        self._high = np.frombuffer(data, np.uint8, high, at)
        low = (self._n * self._width + 7) // 8
        # Values are packed in runs of 65536, a whole number of bytes each.
        self._low = np.frombuffer(data, np.uint8, low, at + high)
        count = -(-self._n // SAMPLE)
        kind = np.dtype("<u4") if high * 8 <= 2**32 else np.dtype("<u8")
        self._samples = np.frombuffer(data, kind, count, at + high + low)

    def __len__(self) -> int:
        return self._n

    def _lows(self, start: int, stop: int) -> np.ndarray:
        if not self._width:
            return np.zeros(stop - start, np.uint64)
        first, last = start * self._width, stop * self._width
        bits = np.unpackbits(self._low[first // 8 : (last + 7) // 8], bitorder="little")[first % 8 :][: last - first]
        wide = np.zeros((stop - start, 64), np.uint8)
        wide[:, : self._width] = bits.reshape(-1, self._width)
        return np.packbits(wide, axis=1, bitorder="little").view("<u8").ravel()

    def slice(self, start: int, stop: int) -> np.ndarray:
        """The numbers from index ``start`` up to ``stop``."""
        if not 0 <= start < stop <= self._n:
            return np.zeros(0, np.int64)
        at = int(self._samples[start // SAMPLE])
        until = -(-stop // SAMPLE)
        end = int(self._samples[until]) if until < len(self._samples) else len(self._high) * 8
        bits = np.unpackbits(self._high[at // 8 : end // 8 + 1], bitorder="little")
        bits[: at % 8] = 0
        ones = np.flatnonzero(bits)[start % SAMPLE :][: stop - start] + at // 8 * 8
        high = (ones - np.arange(start, stop)).astype(np.uint64)
        rest = (high << np.uint64(self._width)) | self._lows(start, stop)
        return (rest + np.uint64(self._base & (2**64 - 1))).view(np.int64)

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self._n:
            raise IndexError(index)
        return int(self.slice(index, index + 1)[0])
