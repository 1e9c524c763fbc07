"""Document quality scores: kernel ridge regression on document statistics, then calibration.

Random Fourier features turn the Gaussian kernel over a document's statistics into a plain linear
model. Each partition sums its share of the normal equations, so fitting needs one small matrix per
partition. Isotonic regression on rows kept from the fit turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelake.llm.textarrays import blocks, word_hashes

STATISTICS = (
    "log length", "letters", "capitals", "digits", "spaces", "line ends", "sentence ends", "commas", "other marks",
    "bytes above ASCII", "bytes a word", "distinct words", "most frequent word", "distinct bytes",
)
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 1, 2, 3, 8
_CLASS[[9, 11, 12, 13, 32]], _CLASS[10], _CLASS[[ord(c) for c in ".!?"]], _CLASS[[44, 59, 58]] = 4, 5, 6, 7


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text; a null or empty text has zeros."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for first, offsets, data in blocks(texts):
        rows, sizes = len(offsets) - 1, np.diff(offsets)
        owner = np.repeat(np.arange(rows), sizes)
        classes = np.bincount(owner * 9 + _CLASS[data], minlength=rows * 9).reshape(-1, 9) / np.maximum(sizes, 1)[:, None]
        hashes, begins = word_hashes(offsets, data)
        counts = np.diff(begins)
        mine = out[first : first + rows]
        mine[:, 0] = np.log1p(sizes)
        mine[:, 1], mine[:, 2], mine[:, 3], mine[:, 4], mine[:, 5], mine[:, 6], mine[:, 7], mine[:, 8], mine[:, 9] = (
            classes[:, 1] + classes[:, 2] + classes[:, 8], *(classes[:, i] for i in (2, 3, 4, 5, 6, 7, 0, 8)))
        mine[:, 10] = np.log1p(sizes / np.maximum(counts, 1))
        for i in np.flatnonzero(counts):
            repeats = np.unique(hashes[begins[i] : begins[i + 1]], return_counts=True)[1]
            mine[i, 11], mine[i, 12] = len(repeats) / counts[i], repeats.max() / counts[i]
            mine[i, 13] = np.count_nonzero(np.bincount(data[offsets[i] : offsets[i + 1]])) / 64
    return out


@dataclass
class QualityModel:
    center: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    values: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features: cosines of random projections, whose products approximate the kernel."""
        waves = np.cos((stats - self.center) / self.spread @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(stats), 1))])

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.steps, self.values)


def isotonic(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step function of ``raw`` closest to ``labels``, by pooling adjacent violators."""
    order = np.argsort(raw, kind="stable")
    pools: list[list[float]] = []  # sum of labels, count, sum of raw scores
    for x, y in zip(raw[order], labels[order]):
        pools.append([y, 1, x])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums = np.array(pools)
    return sums[:, 2] / sums[:, 1], sums[:, 0] / sums[:, 1]


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) for every row of ``docs``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(list(statistics(batch["text"])), pa.list_(pa.float64()))], names=["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        measure, "doc_id long, stats array<double>")


def _stacked(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def fit_quality_model(
    labelled: DataFrame, max_rows: int = 200_000, features: int = 300, ridge: float = 1e-3, partitions: int = 16, seed: int = 7
) -> QualityModel:
    """Fit on about ``max_rows`` rows (all, if fewer) of ``labelled``: stats and label, 0 or 1.

    Null labels are left out. A quarter of the rows calibrates the scores of a model fitted on the
    rest. Without rows every score is 0.5.
    """
    known = labelled.where("label is not null and stats is not null").select("stats", F.col("label").cast("double").alias("label"))
    draw = F.pmod(F.xxhash64("stats"), F.lit(1_000_000))
    total = known.count()
    known = known.where(draw < int(1_000_000 * min(1.0, max_rows / max(total, 1)))).withColumn("calibrates", draw % 4 == 0)
    size = len(STATISTICS)
    moments = known.select(*(F.avg(F.col("stats")[i]) for i in range(size)), *(F.stddev_pop(F.col("stats")[i]) for i in range(size))).first()
    random = np.random.default_rng(seed)
    model = QualityModel(
        np.array([m or 0.0 for m in moments[:size]]), np.array([s or 1.0 for s in moments[size:]]),
        random.normal(0, 1 / np.sqrt(size), (size, features)), random.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1), np.array([0.0]), np.array([0.5]))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            x = model.features(_stacked(batch["stats"]))
            total += x.T @ np.hstack([x, batch["label"].to_numpy()[:, None]])
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    spread = known.repartition(partitions)
    parts = spread.where("not calibrates").mapInArrow(sums, "sums binary").collect()
    both = sum((np.frombuffer(p["sums"]).reshape(features + 1, -1) for p in parts), np.zeros((features + 1, features + 2)))
    gram = both[:, :-1]
    model.weights = np.linalg.solve(gram + ridge * max(gram[-1, -1], 1) * np.eye(features + 1), both[:, -1])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.features(_stacked(batch["stats"])) @ model.weights), batch["label"]], names=["raw", "label"])

    kept = spread.where("calibrates").mapInArrow(raw, "raw double, label double").toArrow()
    if len(kept):
        model.steps, model.values = isotonic(kept["raw"].to_numpy(), kept["label"].to_numpy())
    return model


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row of ``measured``; the score estimates the share of label 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.clip(model.scores(_stacked(batch["stats"])), 0, 1))], names=["doc_id", "score"])

    return measured.select("doc_id", "stats").mapInArrow(score, "doc_id long, score double")
