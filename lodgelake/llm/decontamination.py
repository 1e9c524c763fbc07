"""Benchmark passages inside documents, found by the q-gram lemma and banded alignment.

Texts are compared by their letters and digits alone. If a passage of m characters occurs with at
most e edits, at least m - q + 1 - q e of its q-grams occur unchanged, all within e diagonals of one
another. Tasks look every q-gram of their documents up in the benchmark's, count the hits in
overlapping bands of diagonals, and align only bands that reach that number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelake.llm.textarrays import blocks

Q = 8
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_KEPT = np.zeros(256, bool)
_KEPT[48:58] = _KEPT[65:91] = _KEPT[97:123] = _KEPT[128:] = True
_SLOT_BITS = 22
_MATCHES = 1 << 20


def letters_only(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop ASCII spaces and marks from a block, and lower the case of ASCII and Latin-1 letters."""
    kept = _KEPT[data]
    starts = np.concatenate([[0], np.cumsum(kept)])[offsets]
    folded = _FOLD[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1  # UTF-8 of U+00C0..U+00DE and, 32 higher, its small letters
    capital = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    folded[capital] += 32
    return starts, folded[kept]


def qgrams(data: np.ndarray) -> np.ndarray:
    """Every Q consecutive bytes as one 64-bit number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(Q, np.uint8)])
    out = np.empty(len(data) - Q + 1, np.uint64)
    for shift in range(Q):
        whole = padded[shift : shift + (len(data) - shift) // Q * Q].view(np.uint64)
        out[shift::Q] = whole[: len(out[shift::Q])]
    return out


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)


def edits_in(item: np.ndarray, text: np.ndarray, most: int) -> int:
    """Fewest edits that turn ``item`` into some part of ``text``, or ``most`` + 1 if there are more.

    ``text`` starts at most 3 ``most`` characters before the item does, so only that band is filled.
    Places before and after the text match nothing.
    """
    width = 5 * most + 1
    places = np.arange(width)
    padded = np.concatenate([np.full(most, -1, np.int16), text.astype(np.int16), np.full(len(item) + width, -1, np.int16)])
    row = np.zeros(width, np.int64)
    for i, character in enumerate(item):
        change = row + (padded[i : i + width] != character)
        skip = np.append(row[1:], most + 1) + 1
        row = np.minimum(change, skip)
        row = np.minimum.accumulate(row - places) + places
        if row.min() > most:
            return most + 1
    return int(row.min())


class PassageIndex:
    """The q-grams of benchmark passages, for lookup by whole arrays."""

    def __init__(self, ids: list, texts: list[str], edit_rate: float, min_characters: int, min_inside: int):
        self.ids, self.items, self.most, self.whole = [], [], [], {}
        for item_id, text in zip(ids, texts):
            data = np.frombuffer((text or "").encode(), np.uint8)
            item = letters_only(np.array([0, len(data)]), data)[1]
            if not len(item):
                continue
            if len(item) < max(min_inside, Q):
                self.whole.setdefault(item.tobytes(), []).append(len(self.ids))
            self.ids.append(item_id)
            self.items.append(item if len(item) >= max(min_inside, Q) else item[:0])
            self.most.append(int(len(item) * edit_rate) if len(item) >= min_characters else 0)
        self.longest_whole = max(map(len, self.whole), default=0)
        grams = [qgrams(item) for item in self.items]
        sizes = [len(g) for g in grams]
        every = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.most = np.array(self.most, np.int64)
        self.item = np.repeat(np.arange(len(grams)), sizes)[order]
        self.place = np.concatenate([np.arange(n) for n in sizes] or [np.zeros(0, np.int64)])[order]
        every = every[order]
        # Of the places of one q-gram that lie within e of each other, the first and last reach
        # every band that those between them do. A text of equal letters has few such places.
        near = self.place // np.maximum(self.most[self.item], 1) if len(every) else self.place
        same = (every[1:] == every[:-1]) & (self.item[1:] == self.item[:-1]) & (near[1:] == near[:-1])
        needless = np.zeros(len(every), bool)
        needless[1:-1] = same[1:] & same[:-1]
        every, self.item, self.place = every[~needless], self.item[~needless], self.place[~needless]
        self.grams, self.first, self.count = np.unique(every, return_index=True, return_counts=True)
        self.slots = np.zeros(1 << _SLOT_BITS, bool)
        self.slots[_slot(self.grams)] = True
        self.needed = np.maximum(np.array(sizes, np.int64) - Q * self.most, 1)

    def search(self, starts: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (document, item, edits) for each item that a document of the block holds."""
        if self.whole:
            sizes = np.diff(starts)
            for doc in np.flatnonzero((sizes > 0) & (sizes <= self.longest_whole)).tolist():
                yield from ((doc, item, 0) for item in self.whole.get(data[starts[doc] : starts[doc + 1]].tobytes(), []))
        if not len(self.grams):
            return
        grams = qgrams(data)
        at = np.flatnonzero(self.slots[_slot(grams)])
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[found] == grams[at]
        at, found = at[same], found[same]
        docs = np.searchsorted(starts, at, "right") - 1
        inside = at + Q <= starts[docs + 1]
        at, found, docs = at[inside], found[inside], docs[inside]
        pair, band, hits = self._band_hits(at, found, docs, len(data))
        item = pair % max(1, len(self.items))
        strong = np.flatnonzero(hits >= self.needed[item])
        # q-grams that are missing from a band tell how many edits it has at least.
        sizes = (self.needed + Q * self.most)[item[strong]]
        fewest = np.maximum(0, -((hits[strong] - sizes) // Q))
        order = np.argsort(fewest, kind="stable")
        best: dict[int, int] = {}
        for key, b, fewest_here in zip(pair[strong][order].tolist(), band[strong][order].tolist(), fewest[order].tolist()):
            doc, item = divmod(key, len(self.items))
            most = int(self.most[item])
            if best.get(key, most + 1) <= fewest_here:
                continue
            low = b * max(most, 1) - len(data) - most
            text = data[max(low, starts[doc]) : min(low + len(self.items[item]) + 4 * most + 1, starts[doc + 1])]
            edits = 0 if self.items[item].tobytes() in text.tobytes() else edits_in(self.items[item], text, most) if most else 1
            if edits <= most:
                best[key] = min(edits, best.get(key, edits))
        for key, edits in best.items():
            yield (*divmod(key, len(self.items)), edits)

    def _band_hits(self, at: np.ndarray, found: np.ndarray, docs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many q-grams each (document and item, band of diagonals) has in common.

        Bands are 2e wide and begin every e diagonals, so any e + 1 neighbouring diagonals share
        one. Matches are counted some at a time, since repetitive texts have very many.
        """
        repeats = self.count[found]
        ends = np.cumsum(repeats)
        counted = []
        first = 0
        while first < len(at):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] - repeats[first] + _MATCHES, "right")))
            own = slice(first, last)
            n = repeats[own]
            entry = np.repeat(self.first[found[own]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            item = self.item[entry]
            band = (np.repeat(at[own], n) - self.place[entry] + size) // np.maximum(self.most[item], 1)
            pair = np.repeat(docs[own], n) * len(self.items) + item
            counted.append(_summed(np.concatenate([pair, pair]), np.concatenate([band, band - 1]), np.ones(2 * len(pair), np.int64)))
            first = last
        if not counted:
            return (np.zeros(0, np.int64),) * 3
        return counted[0] if len(counted) == 1 else _summed(*(np.concatenate(c) for c in zip(*counted)))


def _summed(pair: np.ndarray, band: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((band, pair))
    pair, band, hits = pair[order], band[order], hits[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(pair) != 0) | (np.diff(band) != 0)]))
    return pair[first], band[first], np.add.reduceat(hits, first)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, min_characters: int = 40, min_inside: int = 20,
    block_characters: int = 4_000_000,
) -> DataFrame:
    """(doc_id, item_id, edits) for every benchmark text (item_id, text) that a document holds whole.

    Up to ``edit_rate`` edits a character are allowed; case, spaces and marks don't count. Items of
    fewer than ``min_characters`` letters must occur without an edit, and those of fewer than
    ``min_inside``, which common phrases may hold by chance, must be all that a document says.
    Null texts hold nothing, and items without a letter are held by nothing. Repeated rows are
    reported alike. Tasks receive the benchmark in parts
    of about ``block_characters``, one pass over the documents for each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    parts = 1 + int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_characters)
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id", "text").toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            PassageIndex(own["item_id"].to_pylist(), own["text"].to_pylist(), edit_rate, min_characters, min_inside))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(batch["doc_id"][first + doc].as_py(), index.value.ids[item], edits)
                        for first, offsets, data in blocks(batch["text"])
                        for doc, item, edits in index.value.search(*letters_only(offsets, data))]
                if hits:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*hits)], names=["doc_id", "item_id", "edits"])

        hits = rows.mapInArrow(search, "doc_id long, item_id long, edits long")
        found = hits if found is None else found.union(hits)
    return found
