"""Word shingles of many texts at once, as 64-bit hashes.

A whole block of texts is hashed with a few array operations over its bytes.
The hash of a word is a polynomial over its bytes, summed over all words at
once, so no word is cut out as a string."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WIDTH = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEPS = np.random.default_rng(5).integers(1, 2**63, WIDTH, dtype="uint64") * np.uint64(2) + np.uint64(1)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _byte_values() -> np.ndarray:
    """A random odd number for each byte; A-Z share those of a-z."""
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype="uint64") * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text, ascending.

    Words are runs of characters other than ASCII blanks, with A-Z lowered. A
    text of one to four words has its whole sequence as only shingle; a text
    without words, or null, has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], "int64")[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return [np.empty(0, "int64") for _ in range(len(texts))]
    data = np.frombuffer(texts.buffers()[2], "uint8")[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    # A word starts after a blank or at the start of a text.
    at = np.flatnonzero(~_BLANK[data])
    opens = np.empty(len(at), bool)
    opens[:1] = True
    opens[1:] = np.diff(at) > 1
    opens[np.searchsorted(at, offsets[:-1][offsets[:-1] <= (at[-1] if len(at) else -1)])] = True
    first = np.flatnonzero(opens)
    if not len(first):
        return [np.empty(0, "int64") for _ in range(len(texts))]
    starts, lengths = at[first], np.diff(np.append(first, len(at)))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    sums = np.add.reduceat(_VALUES[data[at]] * np.cumprod(powers)[place], first)
    words = _mixed(sums + lengths.astype("uint64"))

    bounds = np.searchsorted(starts, offsets)
    counts = np.diff(bounds)
    left = np.repeat(bounds[1:], counts) - np.arange(len(words))  # words from here to the end
    padded = np.append(words, np.zeros(WIDTH, "uint64"))
    joined = np.zeros(len(words), "uint64")
    for i in range(WIDTH):
        joined += np.where(left > i, padded[i : i + len(words)] * _STEPS[i], np.uint64(0))
    hashed = _mixed(joined).view("int64")
    return [np.unique(hashed[b : b + max(n - WIDTH + 1, min(n, 1))]) for b, n in zip(bounds, counts)]


def text_blocks(texts: pa.Array, size: int = 1_000_000) -> list[pa.Array]:
    """Slices of about ``size`` bytes, at least one text each."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths, dtype="int64") // size
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]
