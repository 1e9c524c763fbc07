"""Removal of passages that repeat across documents, by hashes of runs of sentences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelake.llm.tables import store
from lodgelake.llm.textarrays import blocks, low_points, mix, power_tables, words

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?"]] = True
LONG_SENTENCE = 15
LONG_WORD = 48


def sentences(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, number of words and first byte of each sentence of a block, and where documents begin.

    A sentence ends at a line end or at white space after a full stop, exclamation or question mark.
    One of more than LONG_SENTENCE words, as in tables and lists, is cut further after words that
    their hash picks, so that equal stretches are cut alike wherever they begin. Where few words are
    picked, as in one word repeated, words of locally lowest hash end a piece too, so none is longer.
    """
    hashes, starts = words(offsets, data, LONG_WORD)
    if not len(starts):
        return hashes, starts, starts, np.zeros(len(offsets), np.int64)
    ends = _SPACE[data]
    ends[1:] &= (data[1:] == 10) | _STOP[data[:-1]]
    before = np.cumsum(ends)[starts] + np.searchsorted(offsets, starts, "right") * len(data)
    first = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
    counts = np.diff(np.append(first, len(starts)))
    picked = (hashes[:-1] % np.uint64(8) == 0) & np.repeat(counts > LONG_SENTENCE, counts)[:-1]
    first = np.union1d(first, np.flatnonzero(picked) + 1)
    counts = np.diff(np.append(first, len(starts)))
    long = np.flatnonzero(np.repeat(counts > LONG_SENTENCE, counts))
    after = long[low_points(hashes[long], np.repeat(np.arange(len(first)), counts)[long], LONG_SENTENCE)] + 1
    first = np.union1d(first, after[after < len(starts)])
    counts = np.diff(np.append(first, len(starts)))
    place = (np.arange(len(starts)) - np.repeat(first, counts)).astype(np.uint64)
    return np.add.reduceat(mix(hashes + place * np.uint64(0x9E3779B97F4A7C15)), first), counts, starts[first], np.searchsorted(starts[first], offsets)


def repeated_sentences(docs: DataFrame, run: int, min_words: int) -> DataFrame:
    """(doc_id, version, covered): sentences covered by a run of sentences that occurred before.

    From every sentence, onward and back, a run takes ``run`` sentences, or more until it has
    ``min_words`` words. Runs that go back reach the last sentences of a passage.
    ``docs`` has doc_id, text and version, a hash of the text. Occurrences are ordered by doc_id,
    version and place; null ids come first.
    """

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in blocks(batch["text"]):
                hashes, counts, _, begins = sentences(offsets, data)
                doc = np.repeat(np.arange(len(offsets) - 1), np.diff(begins))
                start = np.arange(len(hashes))
                words_before = np.concatenate([[0], np.cumsum(counts)])
                stop = np.maximum(start + run, np.searchsorted(words_before, words_before[start] + min_words))
                onward = stop <= begins[doc + 1]
                end = start + 1
                begin = np.minimum(end - run, np.searchsorted(words_before, words_before[end] - min_words, "right") - 1)
                back = begin >= begins[doc]
                pairs = np.unique(np.concatenate([start[onward] * (len(hashes) + 1) + stop[onward], begin[back] * (len(hashes) + 1) + end[back]]))
                start, stop = np.divmod(pairs, len(hashes) + 1)
                up, down = power_tables(len(hashes))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])])
                span = mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))
                rows = pa.array(first + doc[start])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span.view(np.int64)), batch["doc_id"].take(rows), batch["version"].take(rows),
                     pa.array((start - begins[doc[start]]).astype(np.int32)), pa.array((stop - start).astype(np.int32))],
                    names=["span", "doc_id", "version", "at", "size"])

    found = docs.select("doc_id", "version", "text").mapInArrow(spans, "span long, doc_id long, version long, at int, size int")
    repeated = store(found.groupBy("span").count().where("count > 1").select("span"), "repeated-spans")
    places = store(found.join(repeated, "span"), "span-places")
    here = F.struct("doc_id", "version", "at")
    firsts = places.groupBy("span").agg(F.min(here).alias("first"))
    later = places.join(firsts, "span").where(~here.eqNullSafe(F.col("first")))
    covered = later.select("doc_id", "version", F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("sentence"))
    return covered.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("sentence")).alias("covered"))


def remove_repeated_spans(docs: DataFrame, run: int = 3, min_words: int = 20) -> DataFrame:
    """(doc_id, text, removed): each text without the sentences that a repeated run covers.

    From every sentence of every document, onward and back, a run of ``run`` consecutive sentences
    counts, or of more until it has ``min_words`` words; its first occurrence stays and the sentences of all others go. ``removed`` lists
    their places in the text, from 0. Case and white space don't matter. Rows repeating doc_id and
    text are one document, so all or none of them lose a sentence. Null texts stay null, and texts
    of fewer sentences than a run stay whole.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("version", F.xxhash64("text"))
    covered = store(repeated_sentences(rows, run, min_words), "covered-sentences")
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.version") == F.col("c.version"))
    marked = rows.alias("d").join(covered.alias("c"), same, "left").select("d.doc_id", "d.text", "c.covered")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changed: dict[int, str] = {}
            gone = batch["covered"]
            for first, offsets, data in blocks(batch["text"]):
                if gone.slice(first, len(offsets) - 1).null_count == len(offsets) - 1:
                    continue
                _, _, starts, begins = sentences(offsets, data)
                for i in range(len(offsets) - 1):
                    if gone[first + i].is_valid:
                        bounds = np.append(starts[begins[i] : begins[i + 1]], offsets[i + 1])
                        bounds[0] = offsets[i]
                        kept = np.ones(len(bounds) - 1, bool)
                        kept[gone[first + i].values.to_numpy()] = False
                        changed[first + i] = b"".join(data[bounds[j] : bounds[j + 1]].tobytes() for j in np.flatnonzero(kept)).decode()
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                texts = [changed.get(low + i, t.as_py()) for i, t in enumerate(part["text"])] if changed else part["text"]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.string()) if changed else texts, part["covered"]], names=["doc_id", "text", "removed"])

    return marked.mapInArrow(cut, "doc_id long, text string, removed array<int>")
