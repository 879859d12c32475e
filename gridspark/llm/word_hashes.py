"""Hashes of words and word runs for whole Arrow batches at once.

Python loops over words would dominate every operator that compares texts. Here a batch of texts is one array of bytes; word
borders, word hashes and hashes of word runs come from a few array operations over it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in groups of about this many bytes, which bounds the memory of the arrays below.
GROUP_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that each depends on all."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combined(hashes: np.ndarray) -> np.ndarray:
    """One hash, as an array of one, for a short sequence of hashes."""
    return mixed((hashes * _powers(_BASE, 1024)[: len(hashes)]).sum(keepdims=True, dtype=np.uint64))


@dataclass
class Words:
    """The words of several texts. ``first[i]`` to ``first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def runs(self, size: int) -> np.ndarray:
        """A hash for each run of ``size`` words, at the place of its first word. Runs that leave their text mean nothing."""
        count = max(0, len(self.hashes) - size + 1)
        total = np.zeros(count, np.uint64)
        for k in range(size):
            total = total * np.uint64(_BASE) + self.hashes[k : k + count]
        return mixed(total)


def text_groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``GROUP_BYTES`` each; a longer text makes a range of its own."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    begin, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > GROUP_BYTES:
            yield begin, i
            begin, held = i, 0
        held += int(size)
    if begin < len(sizes):
        yield begin, len(sizes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text starts and the last ends. Null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    held = int(borders[-1] - borders[0])
    values = np.frombuffer(data, np.uint8, held, int(borders[0])) if held else np.empty(0, np.uint8)
    return values, borders - borders[0]


def words_of(texts: pa.Array) -> Words:
    """Words are what ASCII white space separates; equal words have equal hashes on every machine."""
    data, borders = text_bytes(texts)
    letter = ~_SPACE[data]
    joined = np.empty_like(letter)  # the byte before belongs to the same word
    joined[:1] = False
    joined[1:] = letter[:-1]
    inner = borders[:-1][borders[:-1] < len(data)]
    joined[inner] = False
    starts = np.flatnonzero(letter & ~joined)
    following = np.zeros_like(letter)
    following[:-1] = letter[1:] & joined[1:]
    ends = np.flatnonzero(letter & ~following) + 1
    size = 1 << max(16, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, size)[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, borders))
