"""Phrases whose words come together far more often than apart, per language.

Words are ranked by frequency and texts rewritten as ranks. Neighbouring ranks form pairs, which
are counted tile by tile: a tile of many pairs, as those of the most frequent words are, adds to a
dense table of counts at each pair's own address; pairs of thin tiles are sorted and counted as
coordinates. Frequent pairs are ranked in turn, and a pair with the word after it makes the pairs
of the next round, until phrases have their greatest length.

A phrase is never more frequent than its parts, so leaving out rarer parts before each round
loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelake.llm import word_blocks
from lodgelake.llm.tables import store

_END = b"\xff"  # in no UTF-8 text
_PIECE_ENDS = bytes.maketrans(b".,;:!?\n\v\f\r", _END * 10)
_TILE_BITS = 10
_TILES = 32
_DENSE = 1 << 2 * _TILE_BITS - 4
_ENTRIES = "block long, bucket int, keys array<long>, counts array<long>"


def _split(text: str) -> list[bytes]:
    """Words with A-Z in lower case, and a mark at the end of each piece."""
    return text.encode().lower().translate(_PIECE_ENDS).replace(_END, b" \xff ").split() + [_END]


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of ranks below 2^31, as ``left`` * 2^32 + ``right``, and how often each occurs."""
    keys, counts, thin = [], [], np.ones(len(left), bool)
    frequent = np.flatnonzero(np.maximum(left, right) < _TILES << _TILE_BITS)  # only these ranks fill tiles
    tiles = ((left[frequent] >> _TILE_BITS) * _TILES + (right[frequent] >> _TILE_BITS)).astype(np.int16)
    inside = (1 << _TILE_BITS) - 1
    for tile in np.flatnonzero(np.bincount(tiles, minlength=1) >= _DENSE):
        own = frequent[tiles == tile]
        table = np.bincount((left[own] & inside) << _TILE_BITS | right[own] & inside)
        cells = np.flatnonzero(table)
        corner = int(tile) // _TILES << _TILE_BITS + 32 | int(tile) % _TILES << _TILE_BITS
        keys.append(corner + (cells >> _TILE_BITS << 32 | cells & inside))
        counts.append(table[cells])
        thin[own] = False
    coordinates = left[thin].astype(np.int64) << 32 | right[thin]
    coordinates.sort()
    first = np.flatnonzero(np.diff(coordinates, prepend=-1))
    return np.concatenate([*keys, coordinates[first]]), np.concatenate([*counts, np.diff(first, append=len(coordinates))])


def _dealt(block: int, left: np.ndarray, right: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """A block's pair counts, one row per bucket."""
    both = (left > 0) & (right > 0)
    keys, counts = count_pairs(left[both], right[both])
    bucket = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    keys, counts, bucket = keys[order], counts[order], bucket[order]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    lists = [pa.ListArray.from_arrays(edges.astype(np.int32), x.astype(np.int64)) for x in (keys, counts)]
    own = bucket[edges[:-1]].astype(np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), block)), pa.array(own), *lists], ["block", "bucket", "keys", "counts"])


def _totals(entries: DataFrame, key_type: str, least: int) -> DataFrame:
    """(bucket, key, count) of keys that all blocks together hold ``least`` times or more."""

    def total(table: pa.Table) -> pa.Table:
        keys = table["keys"] if key_type == "long" else pa.chunked_array([[word_blocks.unpack_keys(k.as_py())] for k in table["keys"]], pa.list_(pa.string()))
        summed = pa.table({"key": pc.list_flatten(keys), "count": pc.list_flatten(table["counts"])}).group_by("key").aggregate([("count", "sum")])
        summed = summed.filter(pc.greater_equal(summed["count_sum"], least))
        bucket = pa.array(np.full(len(summed), table["bucket"][0].as_py(), np.int32))
        return pa.table({"bucket": bucket, "key": summed["key"], "count": summed["count_sum"]})

    return entries.groupBy("bucket").applyInArrow(total, f"bucket int, key {key_type}, count long")


def _ranked(totals: DataFrame) -> DataFrame:
    """Store ``totals`` with an ``id`` from 1 by falling count: a sort over all tasks plus each task's offset."""
    part = F.spark_partition_id()
    by_count = totals.repartitionByRange(F.desc("count"), "key").sortWithinPartitions(F.desc("count"), "key")
    placed = store(by_count.select("*", part.alias("part"), (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("place")), "ranked")
    sizes = placed.groupBy("part").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    offsets = sizes.select("part", before.alias("before"))  # one row per task of the sort
    return placed.join(F.broadcast(offsets), "part").select("bucket", "key", "count", (F.col("before") + F.col("place") + 1).alias("id"))


def _ids_of_entries(entries: DataFrame, ranked: DataFrame) -> DataFrame:
    """(block, bucket, found, ids): for the keys of each entry, their place in it and id, where they have one."""

    def look_up(table: pa.Table, known: pa.Table) -> pa.Table:
        rows: list[list] = [[], []]
        packed = pa.types.is_binary(table["keys"].type)
        for keys in table["keys"]:
            own = pa.array(word_blocks.unpack_keys(keys.as_py())) if packed else keys.values
            at = pc.index_in(own, value_set=known["key"].combine_chunks())
            ids = pc.fill_null(known["id"].take(at), 0).to_numpy() if len(known) else np.zeros(len(own), np.int64)
            place = np.flatnonzero(ids)
            rows[0].append(place if packed else own.to_numpy()[place])
            rows[1].append(ids[place])
        lists = pa.list_(pa.int64())
        return pa.table({"block": table["block"], "bucket": table["bucket"], "found": pa.array(rows[0], lists), "ids": pa.array(rows[1], lists)})

    return entries.groupBy("bucket").cogroup(ranked.select("bucket", "key", "id").groupBy("bucket")).applyInArrow(
        look_up, "block long, bucket int, found array<long>, ids array<long>")


def _rank_texts(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """(block, ranks): the texts of each block as word ranks, 0 for rare words and ends of pieces."""

    def rewrite(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket")
        text, found = table.slice(0, 1).to_pylist()[0], table.slice(1)
        buckets = word_blocks.unpack(text["placed"])
        ranks = np.zeros(len(buckets) + 1, np.uint32)
        first = np.searchsorted(np.sort(buckets), found["bucket"].to_numpy())
        order = np.argsort(buckets, kind="stable")
        for begin, places, ids in zip(first, found["found"], found["ids"]):
            ranks[order[begin + places.values.to_numpy()] + 1] = ids.values.to_numpy()
        return pa.table({"block": table["block"][:1], "ranks": [word_blocks.pack(ranks[word_blocks.unpack_text(text["numbers"])])]})

    found = _ids_of_entries(word_blocks.key_rows(blocks, "keys"), words)
    texts = word_blocks.text_rows(blocks, "numbers", "placed")
    return store(texts.unionByName(found, allowMissingColumns=True).groupBy("block").applyInArrow(rewrite, "block long, ranks binary"), "ranks")


def _first_pairs(texts: DataFrame, buckets: int) -> DataFrame:
    """Counts of neighbouring words per block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ranks in zip(batch["block"].to_pylist(), batch["ranks"]):
                ranks = word_blocks.unpack(ranks.as_py()).astype(np.int32)
                yield from _dealt(block, ranks[:-1], ranks[1:], buckets)

    return store(texts.mapInArrow(count, _ENTRIES), "pairs")


def _longer_pairs(texts: DataFrame, found: list[DataFrame], buckets: int) -> DataFrame:
    """Counts of frequent phrases with the word after them; ``found`` has the phrases' ids, shortest first."""
    longest = len(found)

    def count(table: pa.Table) -> pa.Table:
        words = word_blocks.unpack(pc.drop_null(table["ranks"])[0].as_py()).astype(np.int64)
        phrases = words
        for length in range(1, longest + 1):
            own = table.filter(pc.equal(table["length"], length))
            keys, ids = (pc.list_flatten(own[c]).to_numpy() for c in ("found", "ids"))
            order = np.argsort(keys)
            keys, ids = np.append(keys[order], -1), np.append(ids[order], 0)
            here = phrases[: len(words) - length] << 32 | words[length:]
            at = np.searchsorted(keys[:-1], here)
            phrases = np.where(keys[at] == here, ids[at], 0)
        return pa.Table.from_batches(_dealt(table["block"][0].as_py(), phrases[:-1], words[longest + 1 :], buckets))

    all_rows = texts.withColumn("length", F.lit(0))
    for length, ids in enumerate(found, 1):
        all_rows = all_rows.unionByName(ids.drop("bucket").withColumn("length", F.lit(length)), allowMissingColumns=True)
    return store(all_rows.groupBy("block").applyInArrow(count, _ENTRIES), "pairs")


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """Count words and phrases of up to ``longest`` words in ``docs`` (text, lang).

    A-Z count as a-z. Punctuation ``.,;:!?`` and line ends part pieces, and phrases lie within
    pieces; words are parted by spaces and tabs. Overlapping occurrences all count, as do
    repeated rows. A null text has no words, and a null language is ``und``.

    Returns (lang, phrase, words, count) of phrases with ``least`` occurrences or more, and
    (lang, n), how many words each language has in all. Both are stored.
    """
    lang = F.url_encode(F.coalesce(F.col("lang").cast("string"), F.lit("und")))
    rows = docs.select(F.lit(None).cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), lang.alias("kind"))
    buckets = word_blocks.bucket_count(rows)
    blocks = word_blocks.number_words(rows, _split, _END, counted=True, buckets=buckets)
    counted = store(_totals(word_blocks.key_rows(blocks, "keys", "counts"), "string", 1), "words")
    lang, word = (F.substring_index("key", "\t", n) for n in (1, -1))
    sizes = counted.groupBy(lang.alias("lang")).agg(F.sum("count").alias("n")).withColumn("lang", F.url_decode("lang"))
    words = store(_ranked(counted.where(F.col("count") >= least)), "frequent-words")
    named = words.select("id", F.url_decode(lang).alias("lang"), word.alias("phrase"), "count")
    texts = _rank_texts(blocks, words)

    phrases, shorter, found = [named.select("lang", "phrase", F.lit(1).alias("words"), "count")], named, []
    for length in range(2, longest + 1):
        entries = _longer_pairs(texts, found, buckets) if found else _first_pairs(texts, buckets)
        ranked = store(_ranked(_totals(entries, "long", least)), "frequent-phrases")
        last = named.select(F.col("id").alias("last_id"), F.col("phrase").alias("last"))
        halves = ranked.select("id", "count", F.shiftright("key", 32).alias("first_id"), F.col("key").bitwiseAND((1 << 32) - 1).alias("last_id"))
        first = shorter.select(F.col("id").alias("first_id"), "lang", F.col("phrase").alias("first"))
        shorter = store(halves.join(first, "first_id").join(last, "last_id").select("id", "lang", F.concat_ws(" ", "first", "last").alias("phrase"), "count"), "phrases")
        phrases.append(shorter.select("lang", "phrase", F.lit(length).alias("words"), "count"))
        if length < longest:
            found.append(_ids_of_entries(entries.select("block", "bucket", "keys"), ranked))
    out = phrases[0]
    for more in phrases[1:]:
        out = out.union(more)
    return out, store(sizes, "languages")


def find_collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language that keep together best.

    Cut in two, a phrase of ``a`` occurrences whose parts have ``l`` and ``r`` scores
    1,000,000 a a / (l r), rounded down; its weakest cut counts, the first one of equals. Phrases
    that a longer one explains, with ``covered_percent`` of their occurrences or more, are left out.
    Ties in score go by count, then by the phrase in byte order. ``count_phrases`` says what words
    and phrases are; no frequent phrase gives no rows.
    """
    counts, sizes = count_phrases(docs, longest, least)
    candidates = counts.where("words > 1").withColumn("parts", F.split("phrase", " "))

    def some_words(first, size):
        return F.array_join(F.slice("parts", first, size), " ")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "cut", F.col("count").alias("a"), some_words(F.lit(1), F.col("cut")).alias("first"),
        some_words(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    whole = "cast({} as decimal(19,0))"
    score = F.expr(f"(1000000 * {whole.format('a')} * {whole.format('a')}) div ({whole.format('l')} * {whole.format('r')})")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))

    begin = F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1))
    inside = candidates.where("words > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")).select("*", begin.alias("begin"))
    longer = inside.groupBy("lang", some_words(F.col("begin"), F.col("size")).alias("phrase")).agg(F.max("count").alias("longer"))
    left = weakest.join(longer, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {covered_percent} * a"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(F.broadcast(sizes) if sizes.count() <= 10_000 else sizes, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
