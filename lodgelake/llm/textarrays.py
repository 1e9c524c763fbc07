"""Byte-level views of Arrow string columns.

Tasks that hash or count n-grams read the column's own buffers, a block of documents at a time,
so the work runs on whole numpy arrays and memory follows the block, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
SPACES = (9, 10, 11, 12, 13, 32)

_rng = np.random.Generator(np.random.PCG64(20110101))
_FACTOR = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_MIX = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[list(SPACES)] = 0
_BYTE[65:91] = _BYTE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, offsets, bytes) for runs of texts of about ``max_bytes``; a longer text comes alone.

    Null texts count as empty. ``offsets`` has one entry more than the block has rows.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order and low bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to at least ``n`` of an odd factor and of its inverse, modulo 2^64.

    They hash any stretch of a sequence from running sums, whatever its place.
    """
    size = max(BLOCK_BYTES, 1 << int(n).bit_length())
    if size not in _powers:
        _powers.clear()
        tables = []
        for base in (_FACTOR, _INVERSE):
            table = np.full(size + 1, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The lowest or highest of every ``width`` consecutive values."""
    out = values[: len(values) - width + 1].copy()
    for i in range(1, width):
        pick(out, values[i : i + len(out)], out=out)
    return out


def low_points(values: np.ndarray, groups: np.ndarray, width: int) -> np.ndarray:
    """Places whose value is the lowest of some ``width`` consecutive values of one group.

    They depend on nearby values alone, and any ``width`` values of a group hold at least one.
    """
    if len(values) < width:
        return np.zeros(0, np.int64)
    inside = groups[width - 1 :] == groups[: len(groups) - width + 1]
    lows = np.where(inside, _slide(np.minimum, values, width), np.uint64(0))
    return np.flatnonzero(_slide(np.maximum, np.pad(lows, width - 1), width) == values)


def _parts_of_long_words(starts: np.ndarray, data: np.ndarray, longest: int) -> np.ndarray:
    """Where words of over ``longest`` bytes are cut: at characters that are low points by their hash."""
    space = np.append(np.flatnonzero(_IS_SPACE[data]), len(data))
    ends = np.minimum(space[np.searchsorted(space, starts)], np.append(starts[1:], len(data)))
    long = np.flatnonzero(ends - starts > longest)
    if not len(long):
        return np.zeros(0, np.int64)
    sizes = (ends - starts)[long]
    at = np.arange(sizes.sum()) + np.repeat(starts[long] - np.cumsum(sizes) + sizes, sizes)
    first = np.flatnonzero((data[at] & 0xC0) != 0x80)
    place = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
    characters = mix(np.add.reduceat(mix(_BYTE[data[at]] + place.astype(np.uint64)), first))
    return at[first[low_points(characters, np.repeat(long, sizes)[first], 8)]]


def words(offsets: np.ndarray, data: np.ndarray, longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of a block, A-Z read as a-z, and the byte at which each begins.

    Words of over ``longest`` bytes, as in scripts without spaces, count as several of up to 8 characters.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    space = _IS_SPACE[data]
    begins = np.ones(len(data), bool)
    begins[1:] = space[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & ~space)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    if longest is not None:
        starts = np.union1d(starts, _parts_of_long_words(starts, data, longest))
    up, down = power_tables(len(data))
    values = np.add.reduceat(_BYTE[data] * up[: len(data)], starts) * down[starts]
    return mix(values), starts


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes as in ``words`` and, for each document and the end, how many words come before it."""
    hashes, starts = words(offsets, data)
    return hashes, np.searchsorted(starts, offsets)


def word_ngrams(offsets: np.ndarray, data: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words; a document of fewer words has its whole sequence as one.

    Returns the hashes in text order and where each document's hashes begin.
    """
    words, first = word_hashes(offsets, data)
    counts = np.diff(first)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(sizes)])
    begin = np.repeat(first[:-1] - out_first[:-1], sizes) + np.arange(out_first[-1])
    length = np.repeat(np.minimum(counts, n), sizes)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    total = length.astype(np.uint64) * _MIX[-1]
    for i in range(n):
        total += np.where(i < length, padded[begin + i], np.uint64(0)) * _MIX[i]
    return mix(total), out_first
