"""Blocks of documents as numbers into their own distinct words, for steps that treat each word once.

A block is a run of documents of one task. Its text is stored as numbers, and its distinct keys
are dealt over buckets by their hash, so that all copies of a key in the corpus meet in one
bucket, at most once per block. What a step finds out about the keys of a bucket returns to the
blocks in the order of the keys. Only distinct keys are shuffled, not the words of running text,
and a word as frequent as "the" is one entry per block.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelake.llm.tables import store

TEXT = -1
"""The bucket of the row that holds a block's text; its keys are in the buckets from 0."""


_LARGE = 65535
_LEVEL = 9
_BUCKET_BYTES = 8 << 20


def _compress(data: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=_LEVEL).compress(data, asbytes=True)


def pack(numbers: np.ndarray) -> bytes:
    """Compress whole numbers below 2^32: two bytes for each, and those from 65,535 apart, byte by byte of equal weight."""
    small = _compress(np.minimum(numbers, _LARGE).astype("<u2").tobytes())
    large = numbers[numbers >= _LARGE].astype("<u4")
    planes = np.ascontiguousarray(large.view(np.uint8).reshape(-1, 4).T)
    return np.array([len(numbers), len(small), len(large)], "<i8").tobytes() + small + _compress(planes.tobytes())


def unpack(data: bytes) -> np.ndarray:
    n, size, n_large = np.frombuffer(data[:24], "<i8").tolist()
    numbers = np.frombuffer(pa.decompress(data[24 : 24 + size], 2 * n, "zstd"), "<u2").astype("<u4")
    planes = np.frombuffer(pa.decompress(data[24 + size :], 4 * n_large, "zstd"), np.uint8).reshape(4, n_large)
    numbers[numbers == _LARGE] = np.ascontiguousarray(planes.T).view("<u4").ravel()
    return numbers


def pack_text(numbers: np.ndarray) -> bytes:
    """Compress word numbers that were given from 1 in the order of the text; first occurrences need none."""
    before = np.maximum.accumulate(np.concatenate([[0], numbers]))[:-1]
    return pack(np.where(numbers > before, 0, numbers.astype(np.int64) + 1))


def unpack_text(data: bytes) -> np.ndarray:
    numbers = unpack(data)
    first = numbers == 0
    numbers -= 1
    numbers[first] = np.arange(1, np.count_nonzero(first) + 1)
    return numbers


def pack_keys(keys: list[bytes]) -> bytes:
    joined = b" ".join(keys)
    return len(joined).to_bytes(8, "little") + _compress(joined)


def unpack_keys(data: bytes) -> list[str]:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True).decode().split(" ")


def bucket_count(df: DataFrame) -> int:
    """Buckets in proportion to the bytes of ``text``, so that one bucket's keys stay as many at any size."""
    size = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(64, size // _BUCKET_BYTES)


class _Numbers(dict):
    """Gives every new word the next number."""

    def __init__(self, next_number: Callable[[], int], separator: bytes | None):
        super().__init__({separator: 0})
        self._next = next_number

    def __missing__(self, word: bytes) -> int:
        number = self[word] = self._next()
        return number


def number_words(
    docs: DataFrame, split: Callable[[str], list[bytes]], separator: bytes | None = None, counted: bool = False,
    block_bytes: int = 16 << 20, buckets: int | None = None,
) -> DataFrame:
    """Store ``docs`` (doc_id, text, kind) as blocks of word numbers from 1; ``separator`` is 0.

    ``split`` gives the words of a text, free of spaces. Equal words of documents of different
    ``kind``, which may hold no space, are different keys: the kind, a tab and the word. Without a
    kind, the key is the word. A null text has no words. ``buckets`` defaults to ``bucket_count``.

    Rows hold a block's text (doc_ids, sizes in words, numbers, and the bucket of each key), or the
    keys in one of its buckets (``unpack_keys``) and, if ``counted``, how often
    the block has each.
    """
    buckets = buckets or bucket_count(docs)
    schema = "block long, bucket int, doc_ids array<long>, sizes array<int>, numbers binary, placed binary, keys binary, counts array<long>"
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())]

    def rows(block: int, doc_ids: list, texts: list[np.ndarray], words: dict[str, _Numbers]) -> Iterator[pa.RecordBatch]:
        keys = np.empty(sum(len(w) - 1 for w in words.values()) + 1, object)
        for kind, numbered in words.items():
            own = list(numbered) if kind is None else [kind.encode() + b"\t" + (w or b"") for w in numbered]
            keys[np.fromiter(numbered.values(), np.int64, len(numbered))] = own
            numbered.clear()
        sizes, numbers = [len(t) for t in texts], np.concatenate(texts)
        texts.clear()
        counts, keys = np.bincount(numbers, minlength=len(keys))[1:], keys[1:]
        placed = np.fromiter((zlib.crc32(k) % buckets for k in keys), np.int64, len(keys))
        found = [(block, TEXT, doc_ids, sizes, pack_text(numbers), pack(placed), None, None)]
        order = np.argsort(placed, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(placed[order])) + 1):
            if len(own):
                found.append((block, int(placed[own[0]]), None, None, None, None, pack_keys(keys[own].tolist()), counts[own] if counted else None))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, size = count(TaskContext.get().partitionId() << 32), 0
        for batch in batches:
            for doc_id, text, kind in zip(*(batch[c] for c in ("doc_id", "text", "kind"))):
                if not size:
                    next_number = count(1).__next__
                    words, doc_ids, texts = defaultdict(lambda: _Numbers(next_number, separator)), [], []
                found = split(text.as_py() or "")
                doc_ids.append(doc_id.as_py())
                texts.append(np.fromiter(map(words[kind.as_py()].__getitem__, found), np.uint32, len(found)))
                size += 100 + 4 * len(found)
                if size >= block_bytes:
                    yield from rows(next(blocks), doc_ids, texts, words)
                    size = 0
        if size:
            yield from rows(next(blocks), doc_ids, texts, words)

    return store(docs.select("doc_id", "text", "kind").mapInArrow(number, schema), "word-blocks")


def by_key(placed: bytes, values: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Put the ``values`` that each bucket has for its keys in the order of the block's key numbers."""
    buckets = unpack(placed)
    out = np.empty(len(buckets), values[0][1].dtype if values else np.int64)
    if len(buckets):
        out[np.argsort(buckets, kind="stable")] = np.concatenate([v for _, v in sorted(values, key=lambda x: x[0])])
    return out


def text_rows(blocks: DataFrame, *columns: str) -> DataFrame:
    return blocks.where(F.col("bucket") == TEXT).select("block", "bucket", *columns)


def key_rows(blocks: DataFrame, *columns: str) -> DataFrame:
    return blocks.where(F.col("bucket") != TEXT).select("block", "bucket", *columns)
