"""Documents whose sets of word n-grams are similar, joined by vertical partitions.

All n-grams have one global order, that of their hashes. It is cut into fragments, and with it every
document's set. For a candidate pair the overlap in each fragment is counted on its own, and the
partial counts are summed per pair.

Candidates come from prefixes: if two sets are similar enough, they share an n-gram among the few
that come first when rare ones are put first. Copies with equal sets are one class from the start.
Documents that share such an n-gram are first compared with one leader only, and later only across
the components found so far; so a large group of near copies never becomes all its pairs, while no
link between components is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelake.llm.components import components
from lodgelake.llm.tables import broadcast_ids, store
from lodgelake.llm.textarrays import blocks, word_ngrams

FRAGMENTS = 8
_SLOT_BITS = 22
_PARTS = 64
_SKETCH_BITS = 512
_SIGNED = "doc_id long, n_shingles long, class long, sketch array<long>, prefix array<long>"


def least_overlap(a: int, b: int, percent: int) -> int:
    """Fewest common members of sets of ``a`` and ``b`` members whose Jaccard similarity is ``percent`` / 100."""
    return -(-percent * (a + b) // (100 + percent))


def _frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """How often n-grams occur over all documents, in 2^22 slots by hash; a table of fixed size.

    The numbers only order the n-grams, so sharing a slot changes no result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _SLOT_BITS, np.uint32)
        for batch in batches:
            for _, offsets, data in blocks(batch["text"]):
                np.add.at(total, word_ngrams(offsets, data, n)[0] >> np.uint64(64 - _SLOT_BITS), 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array([p.tobytes() for p in np.split(total, _PARTS)])], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                own = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
                sums[part] = sums[part] + own if part in sums else own
        for part, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.minimum(counts, 2**32 - 1).astype(np.uint32).tobytes()])], names=["part", "counts"])

    parts = docs.select("text").mapInArrow(count, "part int, counts binary").repartition(_PARTS, "part").mapInArrow(add, "part int, counts binary").collect()
    return np.concatenate([np.frombuffer(p["counts"], np.uint32) for p in sorted(parts, key=lambda p: p["part"])] or [np.zeros(1 << _SLOT_BITS, np.uint32)])


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: size and class of its set, its rarest n-grams, and the parities of its hash slots."""
    frequencies = _frequencies(docs, n)
    order = docs.sparkSession.sparkContext.broadcast(np.log2(frequencies + 1).astype(np.uint8))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity = order.value
        for batch in batches:
            for first, offsets, data in blocks(batch["text"]):
                grams, begins = word_ngrams(offsets, data, n)
                sizes, classes, sketches, prefixes = [], [], [], []
                for low, high in zip(begins[:-1], begins[1:]):
                    own = np.unique(grams[low:high])
                    size = len(own)
                    sizes.append(size)
                    classes.append(int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True))
                    odd = np.bincount((own & np.uint64(_SKETCH_BITS - 1)).astype(np.int64), minlength=_SKETCH_BITS) & 1
                    sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                    rare = own[np.argsort(rarity[own >> np.uint64(64 - _SLOT_BITS)], kind="stable")]
                    prefixes.append(rare[: size - least_overlap(size, -(-percent * size // 100), percent) + 1].view(np.int64) if size else rare.view(np.int64))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][first : first + len(sizes)], pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                    pa.array(sketches, pa.list_(pa.int64())), pa.array(prefixes, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "class", "sketch", "prefix"])

    return docs.mapInArrow(sign, _SIGNED)


def _can_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes, places of the shared n-gram and slot parities leave room for a link.

    Each member that only one set has flips one parity, so differing parities bound the difference.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    need = F.ceil(percent * (size_a + size_b) / (100 + percent))
    differing = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(1, _SKETCH_BITS // 64)),
                    F.bit_count(F.col(f"{a}.sketch")[0].bitwiseXOR(F.col(f"{b}.sketch")[0])))
    return (size_a - F.col(f"{a}.place") >= need) & (size_b - F.col(f"{b}.place") >= need) & (differing <= size_a + size_b - 2 * need)


def _fragments(classes: DataFrame, docs: DataFrame, n: int) -> DataFrame:
    """(class, fragment, members) of the sets of ``classes``, cut from the text of their first document."""
    texts = broadcast_ids(store(classes.select(F.col("first_doc").alias("doc_id")).distinct(), "compared-documents"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in blocks(batch["text"]):
                grams, begins = word_ngrams(offsets, data, n)
                keys, fragments, members = [], [], []
                for low, high in zip(begins[:-1], begins[1:]):
                    own = np.unique(grams[low:high])
                    key = int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)
                    bounds = np.searchsorted(own >> np.uint64(61), np.arange(FRAGMENTS + 1))
                    for fragment in np.flatnonzero(np.diff(bounds)).tolist():
                        keys.append(key)
                        fragments.append(fragment)
                        members.append(own[bounds[fragment] : bounds[fragment + 1]].view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(fragments, pa.int32()), pa.array(members, pa.list_(pa.int64()))],
                                                 names=["class", "fragment", "members"])

    compared = docs.alias("d").join(texts.alias("t"), F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")), "left_semi")
    segments = compared.select("text").mapInArrow(cut, "class long, fragment int, members array<long>")
    return store(segments, "fragments")


def _links(pairs: DataFrame, segments: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that are similar: overlaps are counted per fragment and summed."""
    used = broadcast_ids(store(pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct(), "paired-classes"))
    segments = segments.join(used, "class", "left_semi")
    cut_pairs = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))))
    partial = (
        cut_pairs.join(segments.toDF("a", "fragment", "members_a"), ["a", "fragment"])
        .join(segments.toDF("b", "fragment", "members_b"), ["b", "fragment"])
        # Rows that repeat a doc_id can give a class its fragments twice.
        .groupBy("a", "b", "fragment").agg(F.max(F.size(F.array_intersect("members_a", "members_b"))).alias("overlap"))
    )
    return (
        partial.groupBy("a", "b").agg(F.sum("overlap").alias("overlap"))
        .join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
        .where(100 * F.col("overlap") >= percent * (F.col("size_a") + F.col("size_b") - F.col("overlap"))).select("a", "b")
    )


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Sets hold the distinct runs of ``n`` words of the text, A-Z read as a-z; a text of fewer words
    is one run. Returns one row per row of ``docs``: doc_id, n_shingles, and component_id, the
    smallest doc_id that links reach. Null texts and texts without words have empty sets and stay
    alone; repeated rows are linked like any copies.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = store(_signatures(rows, n, percent), "signatures")
    filled = signed.where("n_shingles > 0")
    classes = store(
        filled.groupBy("class").agg(F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"), F.first("prefix").alias("prefix")),
        "classes")
    postings = classes.select("class", F.posexplode("prefix").alias("place", "gram"))
    common = postings.groupBy("gram").count().where("count > 1").select("gram")
    shared = store(postings.join(common, "gram").join(classes.select("class", "size", "sketch"), "class"), "shared-ngrams")

    # An n-gram counts for a set only if some other set could link with it there. What is left is
    # small, and only the texts of these sets are read again.
    shared = shared.alias("x").join(shared.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.class") != F.col("y.class")) & _can_link("x", "y", percent), "left_semi")
    shared = store(shared, "linkable-ngrams")
    compared = store(classes.select("class", "size", "first_doc").join(shared.select("class").distinct(), "class"), "compared-classes")
    segments, sizes = _fragments(compared, rows, n), compared.select("class", "size")

    # The leader of an n-gram is the class in which it comes earliest, the one with fewest rare n-grams.
    leaders = shared.groupBy("gram").agg(F.min(F.struct("place", "class", "size", "sketch")).alias("l"))
    leaders = store(leaders.select("gram", "l.*"), "leaders")
    to_leader = shared.alias("x").join(leaders.alias("y"), "gram").where((F.col("x.class") != F.col("y.class")) & _can_link("x", "y", percent))
    first_links = store(_links(_pairs(to_leader), segments, sizes, percent), "links")
    joined = components(first_links)

    root = F.coalesce("root", "class")
    with_root = lambda df: df.join(joined.withColumnRenamed("node", "class"), "class", "left").withColumn("root", root)
    lead_roots = with_root(leaders.select("gram", "class")).select("gram", F.col("root").alias("lead_root"))
    placed = store(with_root(shared).join(lead_roots, "gram"), "shared-ngrams")
    across = placed.where("root != lead_root").alias("x").join(placed.alias("y"), "gram").where(
        (F.col("x.root") != F.col("y.root")) & ((F.col("y.root") == F.col("y.lead_root")) | (F.col("x.class") < F.col("y.class"))) & _can_link("x", "y", percent))
    second_links = _links(_pairs(across), segments, sizes, percent)
    joined = components(first_links.union(second_links))

    members = signed.select("doc_id", "n_shingles", "class").join(joined.withColumnRenamed("node", "class"), "class", "left").withColumn("root", root)
    smallest = members.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return members.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def _pairs(found: DataFrame) -> DataFrame:
    a, b = F.col("x.class"), F.col("y.class")
    return store(found.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "pairs")
