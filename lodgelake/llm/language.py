"""Language identification by the nearest centroid of TF-IDF character n-gram vectors.

A few thousand labelled texts fit the model: each language's normalised vectors are clustered into
several centroids. A text gets the language of the centroid with the highest cosine, and is
rejected if even that one is farther away than from 199 of 200 labelled texts cut to about its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelake.llm.tables import broadcast_ids, store
from lodgelake.llm.textarrays import blocks

DIMENSIONS = 4096
LENGTHS = 2 ** np.arange(2, 10)
_ROWS = 256
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[*range(65), *range(91, 97), *range(123, 128)]] = 32


def ngram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (first row, counts) for runs of texts: how often each hashed byte trigram occurs.

    Digits, marks and white space between words count as one space, as they say more about a text's
    style than about its language.
    """
    for first, offsets, data in blocks(texts):
        for low in range(0, len(offsets) - 1, _ROWS):
            ends = offsets[low : low + _ROWS + 1]
            codes = _LOWER[data[ends[0] : ends[-1]]]
            rows = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            kept = np.ones(len(codes), bool)
            kept[1:] = (codes[1:] != 32) | (codes[:-1] != 32) | (rows[1:] != rows[:-1])
            codes, rows = codes[kept], rows[kept]
            if len(codes) < 3:
                yield first + low, np.zeros((len(ends) - 1, DIMENSIONS), np.float32)
                continue
            grams = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B) ^ codes[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F) >> np.uint32(20)
            inside = rows[:-2] == rows[2:]
            counts = np.bincount(rows[:-2][inside] * DIMENSIONS + grams[inside], minlength=(len(ends) - 1) * DIMENSIONS)
            yield first + low, counts.reshape(-1, DIMENSIONS).astype(np.float32)


@dataclass
class LanguageModel:
    """Centroids as rows, the language of each, term weights, and the lowest cosine that is accepted
    for texts of at least as many bytes as each of LENGTHS."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    min_cosines: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)

    def accepted_from(self, sizes: np.ndarray) -> np.ndarray:
        """The lowest accepted cosine of texts of ``sizes`` bytes; shorter than LENGTHS, any will do."""
        return np.append(0.0, self.min_cosines)[np.searchsorted(LENGTHS, sizes, "right")]


def cluster(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by cosine k-means; starts from the means of equal shares of them.

    Such a start leaves no centroid to a few odd texts, which texts of other languages may resemble.
    """
    centroids = np.stack([vectors[i::count].mean(axis=0) for i in range(min(count, len(vectors)))])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def lowest_cosines(model: LanguageModel, beginnings: list[bytes], share: float = 0.005) -> np.ndarray:
    """For each of LENGTHS, the cosine that all but ``share`` of the texts reach when cut to that length.

    Short texts have low cosines in any language. Cutting longer ones gives every length enough
    texts, so that no single odd text sets its limit.
    """
    limits = [0.0]
    for size in LENGTHS:
        cut = pa.array([b[:size].decode(errors="ignore") for b in beginnings if len(b) >= size], pa.string())
        cosines = [(model.vectors(counts) @ model.centroids.T).max(axis=1) for _, counts in ngram_counts(cut)]
        limits.append(float(np.quantile(np.concatenate(cosines), share)) if cosines else limits[-1])
    return np.array(limits[1:])


def fit_language_model(labelled: DataFrame, texts_per_language: int = 1000, centroids: int = 4) -> LanguageModel:
    """Fit on at most ``texts_per_language`` distinct texts of each ``lang``, drawn by a hash of the text.

    Repeated texts count once, so a language whose rows are mostly copies is learned from what it
    has. Rows with null text or lang are left out. Without labelled rows the model knows no language.
    """
    known = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("draw"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = known.select("lang", "draw").distinct().withColumn("place", place).where(F.col("place") <= texts_per_language)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts in ngram_counts(batch["text"]):
                packed = [row.astype(np.uint16).tobytes() for row in np.minimum(counts, 65535)]
                lang, beginning = (batch[c][first : first + len(counts)] for c in ("lang", "beginning"))
                yield pa.RecordBatch.from_arrays([lang, beginning, pa.array(packed, pa.binary())], names=["lang", "beginning", "counts"])

    drawn = broadcast_ids(store(drawn.select("lang", "draw"), "drawn-texts"))
    one_each = known.join(drawn, ["lang", "draw"]).groupBy("lang", "draw").agg(F.first("text").alias("text"))
    sample = one_each.select("lang", "text", F.substring(F.col("text").cast("binary"), 1, int(LENGTHS[-1])).alias("beginning"))
    rows = sample.mapInArrow(counted, "lang string, beginning binary, counts binary").toArrow()
    langs = np.array(rows["lang"].to_pylist(), object)
    counts = np.zeros((len(langs), DIMENSIONS), np.uint16)
    for row, packed in zip(counts, rows["counts"]):
        row[:] = np.frombuffer(packed.as_py(), np.uint16)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    model = LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), idf, np.zeros(len(LENGTHS)))
    for lang in sorted(set(langs)):
        own = cluster(model.vectors(counts[langs == lang].astype(np.float32)), centroids)
        model.centroids = np.vstack([model.centroids, own])
        model.languages += [lang] * len(own)
    if len(counts):
        model.min_cosines = lowest_cosines(model, rows["beginning"].to_pylist())
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with lang_pred, score (the cosine, 0 to 1) and rejected.

    Texts that are null or hold no letter get ``und``, score 0, and are rejected. Any other text
    gets the nearest language, even if it is rejected for its distance; of languages equally near,
    the first in the alphabet. Repeated rows are treated alike. ``keep`` may not hold lang_pred,
    score or rejected.
    """
    if clash := {"lang_pred", "score", "rejected"} & set(keep):
        raise ValueError(f"columns of these names are added: {', '.join(sorted(clash))}")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # Tasks send only the text to Python; Spark keeps the other columns and can spill them.
    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        model = shared.value
        for texts, has_letter in batches:
            best, place = np.zeros(len(texts)), np.full(len(texts), -1)
            if model.languages:
                for first, counts in ngram_counts(texts):
                    cosines = model.vectors(counts) @ model.centroids.T
                    place[first : first + len(counts)] = cosines.argmax(axis=1)
                    best[first : first + len(counts)] = np.clip(cosines.max(axis=1), 0, 1)
            place[~has_letter.to_numpy(zero_copy_only=False)] = -1
            best[place < 0] = 0
            least = model.accepted_from(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
            yield pa.StructArray.from_arrays([
                pa.array([model.languages[i] if i >= 0 else "und" for i in place], pa.string()),
                pa.array(best), pa.array((place < 0) | (best < least))], names=["lang_pred", "score", "rejected"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    # Marked as not repeatable, so that a filter on the result doesn't evaluate it a second time.
    found = identify.asNondeterministic()(F.col("text").cast("string"), has_letter)
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), found.alias("found")).select("row.*", "found.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(True))
