"""Packing of tokenized documents into fixed-length training sequences by length patterns.

Only the histogram of piece lengths reaches the driver; it has at most one entry per possible
length. Patterns of up to three lengths that fill a sequence exactly get repeat counts by
non-negative least squares against that histogram. Rounded down, they place nearly every piece;
what is left is packed best-fit, again on the histogram. Each piece then finds its place from its
rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelake.llm.tables import store
from lodgelake.llm.tokens import encoder

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOTS = "length long, first_rank long, last_rank long, sequence long, offset long"


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int) -> DataFrame:
    """Encode each text, end it with ``end_id`` and cut documents longer than ``max_tokens``.

    Pieces of a cut document are full but for the first. A null text counts as empty and gives one
    piece holding the end id; repeated rows give repeated pieces.
    """
    names = [field.split()[0] for field in _PIECES.split(", ")]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                first = len(ids) % max_tokens or max_tokens
                cuts = [0, *range(first, len(ids) + 1, max_tokens)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        encoder(tokenizer).forget()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(pieces, _PIECES)


def full_patterns(lengths: np.ndarray, max_tokens: int) -> np.ndarray:
    """All combinations of one to three of ``lengths`` that add up to ``max_tokens``, padded with 0."""
    have = np.zeros(max_tokens + 1, bool)
    have[lengths] = True
    have[0] = True
    a, b = np.meshgrid(np.flatnonzero(have), np.flatnonzero(have), indexing="ij")
    a, b = a.ravel(), b.ravel()
    keep = (a <= b) & (max_tokens - a - b >= b)
    a, b = a[keep], b[keep]
    c = max_tokens - a - b
    return np.stack([a, b, c], 1)[have[c]]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 1500) -> np.ndarray:
    """Repeat counts x >= 0 that minimise ||A x - histogram||, where A counts lengths in patterns.

    Accelerated projected gradient steps; A is never built, since each pattern has three entries.
    """
    target = histogram.astype(float)
    target[0] = 0
    used = patterns > 0
    uses = np.bincount(patterns.ravel(), used.ravel().astype(float), len(target))
    # Each pattern steps by the inverse of the uses its lengths have over all patterns.
    step = 1.0 / np.maximum((uses[patterns] * used).sum(1), 1)
    x = y = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(rounds):
        residual = target - np.bincount(patterns.ravel(), np.repeat(y, 3) * used.ravel(), len(target))
        new = np.maximum(0, y + step * (residual[patterns] * used).sum(1))
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y = new + (momentum - 1) / after * (new - x)
        x, momentum = new, after
    return x


def pack_histogram(counts: dict[int, int], max_tokens: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths and how often to use each; together they use every piece once."""
    left = np.zeros(max_tokens + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan: list[tuple[tuple[int, ...], int]] = []
    if left.any():
        patterns = full_patterns(np.flatnonzero(left), max_tokens)
        repeats = np.floor(fit_repeats(patterns, left) + 0.5).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            if not repeats[i]:
                break
            need = Counter(int(length) for length in patterns[i] if length)
            times = min(int(repeats[i]), *(int(left[length]) // n for length, n in need.items()))
            if times > 0:
                plan.append((tuple(need.elements()), times))
                for length, n in need.items():
                    left[length] -= n * times
    # Best fit for the rest, longest first: the fullest open sequence that still has room.
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            room = next((r for r in range(length, max_tokens) if open_by_room.get(r)), None)
            if room is None:
                fits = max_tokens // length
                whole, rest = divmod(count, fits)
                if whole:
                    open_by_room[max_tokens - fits * length].append(((length,) * fits, whole))
                if rest:
                    open_by_room[max_tokens - rest * length].append(((length,) * rest, 1))
                break
            pattern, times = open_by_room[room].pop()
            take = min(times, count)
            if times > take:
                open_by_room[room].append((pattern, times - take))
            open_by_room[room - length].append(((*pattern, length), take))
            count -= take
    return plan + [entry for entries in open_by_room.values() for entry in entries]


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each length, which ranks go to which sequences and where in them."""
    rows, ranks, sequence = [], defaultdict(int), 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            rows.append((length, ranks[length], ranks[length] + times - 1, sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return rows


def pack_pieces(pieces: DataFrame, max_tokens: int, spread: int = 256) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces of 1 to ``max_tokens`` tokens.

    Ranks within a length are counted in ``spread`` parts, so a length that most pieces share is
    not ranked in one task. The table of places has a few rows per possible length.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(_slots(pack_histogram(counts, max_tokens)), _SLOTS)
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(spread)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parted.groupBy("length", "part").count()
    starts = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ranked_before"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = parted.withColumn("rank", F.row_number().over(inside) - 1).join(starts, ["length", "part"])
    rank = F.col("ranked_before") + F.col("rank")
    placed = ranked.withColumn("rank", rank).join(F.broadcast(slots.withColumnRenamed("length", "slot_length")), (
        F.col("length") == F.col("slot_length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
    return placed.select(*pieces.columns, (F.col("sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int = 1024) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them: one row per piece with its sequence and place."""
    return pack_pieces(store(tokenized_pieces(docs, tokenizer, end_id, max_tokens), "pieces"), max_tokens)
