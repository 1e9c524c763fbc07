"""Listings that show the same flat under two ids, by probabilistic record linkage.

Hosts list a flat again to shed bad reviews or to show it twice. Such a pair lies within the distance
by which published positions are moved, and agrees in more than neighbours agree by chance. How often
different flats agree is measured on pairs of listings two kilometres apart; how often the same flat
agrees with itself is stated in FIELDS. The share of true pairs follows from the two.

All pairs nearby are compared, in blocks inside the tasks, so their number grows with the square of how
densely flats stand. Only the count of each pattern of agreement and the pairs found leave a task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelake.config import shared_root

RADIUS_M = 150
_ROW_DEGREES = RADIUS_M / 111_195
_FAR_ROWS = 13

# For each field, how often two listings of one flat differ, agree in part, and agree.
FIELDS = {
    "name": (0.4, 0.2, 0.4),
    "description": (0.1, 0.2, 0.7),
    "property_type": (0.05, 0.0, 0.95),
    "accommodates": (0.1, 0.0, 0.9),
    "bedrooms": (0.05, 0.0, 0.95),
    "host_id": (0.4, 0.0, 0.6),
    "near": (0.4, 0.0, 0.6),
}

# Tenths of the words or sentences of both sides that they must share to agree in part, and to agree.
_SHARED_TENTHS = {"name": (5, 10), "description": (4, 8)}
_UNKNOWN = 3  # the level of a field that one side lacks
_PATTERNS = 4 ** len(FIELDS)
_BLOCK = 256  # flats on each side that are compared at once
_GROUP = 2000  # flats that one group of cells holds on average


def _parts(text: str, pattern: str) -> Column:
    """Hashes of the distinct words or sentences, which are compared and moved faster than text."""
    return F.array_distinct(F.transform(F.filter(F.split(F.lower(F.trim(text)), pattern), lambda w: w != ""), lambda w: F.xxhash64(w)))


class _Side:
    """One side of a comparison: flats as arrays, ordered by cell and id."""

    def __init__(self, flats: pa.Table):
        flats = flats.sort_by([("row", "ascending"), ("column", "ascending"), ("id", "ascending")])
        self.cell = flats["row"].to_numpy() * (1 << 32) + flats["column"].to_numpy()
        self.id, self.latitude, self.longitude, self.cosine = (flats[c].to_numpy() for c in ("id", "latitude", "longitude", "cosine"))
        self.values = {f: flats[f].combine_chunks() for f in FIELDS if f != "near"}
        self.sizes = {f: pc.fill_null(pc.list_value_length(self.values[f]), 0).to_numpy() for f in _SHARED_TENTHS}
        self.ends = {f: np.concatenate([[0], np.cumsum(n)]) for f, n in self.sizes.items()}
        self.words = {f: self.values[f].flatten().to_numpy() for f in _SHARED_TENTHS}
        self.known = {f: ~self.values[f].is_null().to_numpy(False) for f in FIELDS if f != "near"} | {f: n > 0 for f, n in self.sizes.items()}
        self.plain = {f: pc.fill_null(v, 0).to_numpy() for f, v in self.values.items() if f not in _SHARED_TENTHS}


def _shared_words(a: _Side, b: _Side, rows: slice, others: slice, field: str) -> np.ndarray:
    """How many words each flat of one block shares with each flat of the other."""
    blocks = [(side.sizes[field][part], side.words[field][side.ends[field][part.start]:side.ends[field][part.stop]])
              for side, part in ((a, rows), (b, others))]
    common = np.intersect1d(blocks[0][1], blocks[1][1])
    held = []
    for sizes, words in blocks:
        here = np.isin(words, common)
        bits = np.zeros((len(sizes), (len(common) // 64 + 1) * 64), bool)
        bits[np.repeat(np.arange(len(sizes)), sizes)[here], np.searchsorted(common, words[here])] = True
        held.append(np.packbits(bits, axis=1).view(np.uint64).T)
    shared = np.zeros((len(blocks[0][0]), len(blocks[1][0])), np.int32)
    for left, right in zip(*held):
        shared += np.bitwise_count(left[:, None] & right)
    return shared


def _blocks(a: _Side, b: _Side, radius: float, chosen: np.ndarray):
    """For each block of pairs of one cell, within ``radius`` and with a ``chosen`` pattern: ids, metres, and the pattern of agreement.

    A pattern is a number with one digit to the base 4 for each field. The first id is the smaller one.
    """
    for start in range(0, len(a.id), _BLOCK):
        rows = slice(start, min(start + _BLOCK, len(a.id)))
        begin, after, end = np.searchsorted(b.cell, [a.cell[start], a.cell[start] + 1, a.cell[rows.stop - 1] + 1])
        begin += np.searchsorted(b.id[begin:after], a.id[start], "right")
        for first in range(begin, end, _BLOCK):
            others = slice(first, min(first + _BLOCK, end))
            north = np.radians(a.latitude[rows, None] - b.latitude[others])
            east = np.radians(a.longitude[rows, None] - b.longitude[others]) * a.cosine[rows, None]
            metres = 6_371_000 * np.sqrt(north * north + east * east)
            pattern = np.zeros(metres.shape, np.uint16)
            for digit, field in enumerate(FIELDS):
                if field == "near":
                    level = (metres <= RADIUS_M / 3).astype(np.uint16) * 2
                elif field in _SHARED_TENTHS:
                    shared = _shared_words(a, b, rows, others, field)
                    both = a.sizes[field][rows, None] + b.sizes[field][others]
                    # Whole numbers: shared / (both - shared) is at least so many tenths.
                    level = sum((shared * (10 + tenths) >= both * tenths).astype(np.uint16) for tenths in _SHARED_TENTHS[field])
                else:
                    level = (a.plain[field][rows, None] == b.plain[field][others]).astype(np.uint16) * 2
                if field != "near":
                    level[~a.known[field][rows]] = _UNKNOWN
                    level[:, ~b.known[field][others]] = _UNKNOWN
                pattern += level << (2 * digit)
            wanted = (metres <= radius) & (a.id[rows, None] < b.id[others]) & (a.cell[rows, None] == b.cell[others])
            i, j = np.nonzero(wanted & chosen[pattern])
            yield a.id[rows][i], b.id[others][j], metres[i, j], pattern[i, j]


def _compared(flats: DataFrame, result: Callable, schema: str, chosen: np.ndarray, rows_apart: int = 0) -> DataFrame:
    """``result`` of the blocks of pairs nearby: of flats in each cell of a grid and those in the cells around it.

    With ``rows_apart`` the second listing comes from the one cell that many rows south. A cell is as high
    and wide as the radius at any latitude, so pairs grow with how densely flats stand, not with their number.
    """
    around = 0 if rows_apart else 1
    row = F.floor(F.col("latitude") / _ROW_DEGREES)
    column = F.floor(F.col("longitude") * F.cos(F.radians(F.col("row") * _ROW_DEGREES)) / _ROW_DEGREES)
    a = flats.withColumn("row", row).withColumn("column", column)
    b = flats.withColumn("row", F.explode(F.sequence(row + rows_apart - around, row + rows_apart + around)))
    b = b.withColumn("column", F.explode(F.sequence(column - around, column + around)))
    radius = np.inf if rows_apart else RADIUS_M

    def compare(flats: pa.Table) -> pa.Table:
        left, right = flats.filter(pc.field("home")), flats.filter(~pc.field("home"))
        return result(_blocks(_Side(left), _Side(right), radius, chosen) if left.num_rows and right.num_rows else ())

    groups = flats.count() // _GROUP + 1
    both = a.withColumn("home", F.lit(True)).unionByName(b.withColumn("home", F.lit(False)))
    return both.groupBy(F.pmod(F.xxhash64("row", "column"), F.lit(groups))).applyInArrow(compare, schema)


def _pattern_counts(flats: DataFrame, rows_apart: int = 0) -> np.ndarray:
    """The number of pairs with each pattern of agreement."""
    def count(blocks) -> pa.Table:
        counts = np.zeros(_PATTERNS, np.int64)
        for *_, pattern in blocks:
            counts += np.bincount(pattern, minlength=_PATTERNS)
        found = np.flatnonzero(counts)
        return pa.table({"pattern": found, "pairs": counts[found]})

    total = np.zeros(_PATTERNS)
    counted = _compared(flats, count, "pattern long, pairs long", np.ones(_PATTERNS, bool), rows_apart)
    for row in counted.groupBy("pattern").agg(F.sum("pairs").alias("pairs")).collect():
        total[row["pattern"]] = row["pairs"]
    return total


def _levels() -> dict[str, np.ndarray]:
    """The level of each field in every pattern."""
    return {field: np.arange(_PATTERNS) >> (2 * digit) & 3 for digit, field in enumerate(FIELDS)}


def _by_chance(far: np.ndarray) -> dict[str, list[float]]:
    """How often different flats reach each level of agreement, per field; no level counts as impossible."""
    counts = {f: [far[levels == level].sum() for level in range(3)] for f, levels in _levels().items()}
    shares = {f: [(n + 1) / (sum(counts[f]) + 3) for n in counts[f]] for f in FIELDS}
    return shares | {"near": [8 / 9, 0.0, 1 / 9]}  # by area: a third of the radius


def _share_of_matches(evidence: np.ndarray, counts: np.ndarray) -> float:
    """The most likely share of true pairs, given how much likelier each pattern is among them."""
    share, ratio = 0.01, np.exp(evidence)
    for _ in range(500):
        share = float((counts * share * ratio / (share * ratio + 1 - share)).sum() / max(counts.sum(), 1))
    return share


def same_flats(grain: DataFrame, least: float = 0.9) -> DataFrame:
    """Pairs of listings that show the same flat with a probability of at least ``least``.

    ``grain`` holds one row per listing. Returns id, other_id (the larger id), metres, probability.
    Listings without a position are left out; a missing value is no evidence either way.
    """
    shared_root(grain.sparkSession)
    flats = grain.where("latitude is not null and longitude is not null").select(
        "id", "latitude", "longitude", F.cos(F.radians("latitude")).alias("cosine"),
        *(F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) for c in ("property_type", "accommodates", "bedrooms", "host_id")),
        _parts("name", r"[^\p{L}\p{N}]+").alias("name"), _parts("description", r"\s*(?:<br */?>|[.!?\n])\s*").alias("description")).checkpoint()
    chance = _by_chance(_pattern_counts(flats, _FAR_ROWS))
    evidence = np.zeros(_PATTERNS)
    for field, levels in _levels().items():
        for level in range(3):
            if FIELDS[field][level]:
                evidence[levels == level] += np.log(FIELDS[field][level] / chance[field][level])
    share = _share_of_matches(evidence, _pattern_counts(flats))
    odds = np.exp(evidence) * share / max(1 - share, 1e-12)
    probability = odds / (1 + odds)

    def found(blocks) -> pa.Table:
        none = [np.empty(0, kind) for kind in ("i8", "i8", "f8", "u2")]
        ids, others, metres, pattern = (np.concatenate(column) for column in zip(none, *blocks))
        return pa.table({"id": ids, "other_id": others, "metres": metres, "probability": probability[pattern]})

    return _compared(flats, found, "id long, other_id long, metres double, probability double", probability >= least)
