"""Stretches of words that repeat themselves over and over, and texts with one round of each.

Texts are searched at scales 1, 2, 4 and so on. At scale B the words are cut into blocks of B. A
number-theoretic transform gives, for every block and every distance from B to 2B - 1, the sum
of squared differences between the block and the words that far behind it, modulo a prime. Sums
of zero mark distances at which the block may recur; they are compared word by word and extended
to both sides. A run of four periods or more holds a whole block with its next occurrence at the
scale of its period, so none is missed.

Two shortcuts leave the result as it is: a block can't recur if one of its words doesn't come
again within the window, and distances that are multiples of the period of a run already found
around the block only find that run again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PRIME = np.uint64(15 * 2**27 + 1)
"""A prime whose multiplicative group, generated by 31, has elements of every order 2^k up to 2^27."""
_CELLS = 1 << 19
_LEAST_WORDS, _LEAST_ROUNDS = 6, 4


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``, as a column."""
    prime = int(_PRIME)
    root = pow(31, (prime - 1) // size, prime)
    root = pow(root, -1, prime) if inverse else root
    powers = np.ones(max(1, size // 2), np.uint64)
    done = 1
    while done < len(powers):
        more = powers[:done] * np.uint64(pow(root, done, prime)) % _PRIME
        powers[done : 2 * done] = more
        done *= 2
    return powers[:, None]


def _transform(x: np.ndarray) -> None:
    """Transform every column of ``x`` in place; the result is in bit-reversed order."""
    size = len(x)
    while size > 1:
        parts = x.reshape(-1, size, x.shape[1])
        low, high = parts[:, : size // 2], parts[:, size // 2 :]
        difference = (low + (_PRIME - high)) * _roots(size, False) % _PRIME
        low[...] = (low + high) % _PRIME
        high[...] = difference
        size //= 2


def _transform_back(x: np.ndarray) -> None:
    """Undo ``_transform`` in place."""
    size = 2
    while size <= len(x):
        parts = x.reshape(-1, size, x.shape[1])
        low, high = parts[:, : size // 2], parts[:, size // 2 :]
        turned = high * _roots(size, True) % _PRIME
        high[...] = (low + (_PRIME - turned)) % _PRIME
        low[...] = (low + turned) % _PRIME
        size *= 2
    x *= np.uint64(pow(len(x), -1, int(_PRIME)))
    x %= _PRIME


def recurrences(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words at ``starts`` and distances from ``size`` to 2 ``size`` - 1 at which
    the squared differences to ``words`` add up to zero, modulo the prime.

    ``words`` reaches at least 3 ``size`` beyond every start.
    """
    found = []
    step = max(1, _CELLS // size)
    for i in range(0, len(starts), step):
        some = starts[i : i + step]
        block = np.zeros((2 * size, len(some)), np.uint64)
        block[:size] = words[some + np.arange(size - 1, -1, -1)[:, None]]
        window = words[some + np.arange(size, 3 * size)[:, None]]
        squares = np.cumsum(window * window % _PRIME, axis=0)
        squares = squares[size - 1 : 2 * size - 1] - np.concatenate([np.zeros_like(squares[:1]), squares[: size - 1]])
        own = (block * block % _PRIME).sum(axis=0)
        _transform(block)
        _transform(window)
        block = block * window % _PRIME
        _transform_back(block)
        products = block[size - 1 : 2 * size - 1]
        distance, at = np.nonzero((own + squares) % _PRIME == 2 * products % _PRIME)
        found.append((some[at], distance + size))
    starts, distances = zip(*found) if found else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
    return np.concatenate(starts), np.concatenate(distances)


def _stretches(words: np.ndarray, first: np.ndarray, last: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of stretches that equal themselves one distance on, between ``first`` and ``last``."""
    sizes = last - first + 1  # one place more, which ends the last stretch
    group = np.repeat(np.arange(len(first)), sizes)
    at = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
    same = (words[at] == words[at + distances[group]]) & (at < last[group])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
    begin, end = edges[::2], edges[1::2]
    periods = distances[group[begin]]
    return at[begin], end - begin + periods, periods


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text of word numbers: rows of start, length and smallest period.

    A run is a stretch of at least six words and four periods that no neighbouring word extends.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    ends = np.cumsum(sizes + 1)
    begins = ends - sizes - 1
    total = int(ends[-1]) if len(ends) else 0
    longest = int(sizes[0]) if len(sizes) else 0
    words = np.zeros(total + 3 * longest + 8, np.uint64)
    for i, begin in zip(order, begins):
        words[begin : begin + len(texts[i])] = texts[i]
    highest = int(words.max()) + 1
    words[ends - 1] = highest + 1 + np.arange(len(ends), dtype=np.uint64)  # no run crosses the end of a text
    words[total:] = highest
    by_word = np.argsort(words[:total], kind="stable")
    again = np.full(total, np.iinfo(np.int64).max)
    follows = words[by_word[1:]] == words[by_word[:-1]]
    again[by_word[:-1][follows]] = np.diff(by_word)[follows]

    runs, owner, known = [np.zeros((0, 3), np.int64)], np.full(total, -1), np.zeros((0, 3), np.int64)
    size = 1
    while 4 * size <= longest:
        covered = int(ends[np.searchsorted(-sizes, -4 * size, "right") - 1])  # long texts come first
        blocks = np.flatnonzero(again[: covered // size * size].reshape(-1, size).max(axis=1) < 2 * size) * size
        starts, distances = recurrences(words, blocks, size)
        order_ = np.lexsort((starts, distances))
        starts, distances = starts[order_], distances[order_]
        breaks = np.flatnonzero((np.diff(starts) != size) | (np.diff(distances) != 0)) + 1
        first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(starts)]]) - 1
        if len(starts):
            begin, end, distance = starts[first], starts[last], distances[first]
            run = known[owner[begin]] if len(known) else np.zeros((len(begin), 3), np.int64)
            found_before = (owner[begin] >= 0) & (run[:, 0] + run[:, 1] >= begin + size + distance) & (distance % np.maximum(run[:, 2], 1) == 0)
            begin, end, distance = (x[~found_before] for x in (begin, end, distance))
            new = np.stack(_stretches(words, np.maximum(begin - size, 0), end + 2 * size, distance), axis=1)
            new = new[new[:, 1] >= np.maximum(_LEAST_WORDS, _LEAST_ROUNDS * new[:, 2])]
            for i, (start, length, _) in enumerate(new.tolist(), len(known)):
                owner[start : start + length] = i
            known = np.concatenate([known, new])
            runs.append(new)
        size *= 2

    found = np.concatenate(runs)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    repeated = np.zeros(len(found), bool)  # a stretch with a smaller period as well
    repeated[1:] = (found[1:, :2] == found[:-1, :2]).all(axis=1)
    found = found[~repeated]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    out: list[np.ndarray] = [found[:0]] * len(texts)
    text = np.searchsorted(ends, found[:, 0], "right")
    for i in np.unique(text):
        out[order[i]] = found[text == i] - [begins[i], 0, 0]
    return out


def collapse_runs(docs: DataFrame, block_words: int = 1 << 19) -> DataFrame:
    """(doc_id, n_words, runs, text) of every row of ``docs`` (doc_id, text).

    Words end at ASCII white space. ``runs`` lists start, length and period, in words, of each
    run, by start and period. ``text`` has the words left, joined by one space, when each run keeps
    its first period only. Null and empty texts have no words, no runs and an empty text. Repeated
    rows and null doc_ids stay as they are; other columns are not read. Texts are searched in
    groups of about ``block_words``, which the result does not depend on.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(doc_ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        found = find_runs([np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words)) for words in texts])
        left = []
        for words, runs in zip(texts, found):
            if len(runs):
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            left.append(b" ".join(words).decode())
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        flat = np.concatenate(found)
        runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(run)))
        sizes = pa.array([len(words) for words in texts], pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), sizes, runs, pa.array(left, pa.string())], ["doc_id", "n_words", "runs", "text"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(doc_id.as_py())
                texts.append((text.as_py() or "").encode().split())
                size += len(texts[-1]) + 10
                if size >= block_words:
                    yield collapse(doc_ids, texts)
                    doc_ids, texts, size = [], [], 0
        if doc_ids:
            yield collapse(doc_ids, texts)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(search, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")
