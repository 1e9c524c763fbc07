"""Token ids from a table of distinct words, and texts from a table of token pieces.

White space always ends a token of a vocabulary with word ends, so a text's ids are the ids of its
words in turn. Texts are split into words, every distinct word of the corpus is encoded
once, and its ids return to all places that have the word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelake.llm import word_blocks

_STEP = 1 << 20


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _split(text: str) -> list[bytes]:
    return text.encode().split()


def encode_words(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (doc_id, text), as the tokenizers library encodes its text.

    ``tokenizer`` is a vocabulary file whose tokens never hold white space; special tokens
    in a text get their ids, and none are added. A null, empty or blank text has no ids. Repeated
    rows and null doc_ids stay as they are; other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.lit(None).cast("string").alias("kind"))
    blocks = word_blocks.number_words(rows, _split)

    def encode(table: pa.Table) -> pa.Table:
        """Ids of the words of one bucket: each distinct word is encoded once, whatever blocks have it."""
        words = [word_blocks.unpack_keys(keys) for keys in table["keys"].to_pylist()]
        distinct = list(dict.fromkeys(w for own in words for w in own))
        known: dict[str, bytes] = {}
        for i in range(0, len(distinct), 10_000):
            some = distinct[i : i + 10_000]
            encoded = _tokenizer(tokenizer).encode_batch_fast(some, add_special_tokens=False)
            known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(some, encoded))
        found = [[known[w] for w in own] for own in words]
        return pa.table({
            "block": table["block"], "bucket": table["bucket"],
            "sizes": pa.array([word_blocks.pack(np.fromiter(map(len, f), np.int64, len(f)) // 4) for f in found], pa.binary()),
            "ids": pa.array([word_blocks.pack(np.frombuffer(b"".join(f), "<u4")) for f in found], pa.binary())})

    encoded = word_blocks.key_rows(blocks, "keys").groupBy("bucket").applyInArrow(encode, "block long, bucket int, sizes binary, ids binary")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write the ids of a block's words in the places of its text."""
        rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: r["bucket"])
        text, found = rows[0], [(r["bucket"], word_blocks.unpack(r["sizes"]), word_blocks.unpack(r["ids"])) for r in rows[1:]]
        sizes = word_blocks.by_key(text["placed"], [(b, s) for b, s, _ in found]).astype(np.int64)
        starts = word_blocks.by_key(text["placed"], _starts([(b, s) for b, s, _ in found]))
        ids = np.concatenate([i for *_, i in found] or [np.zeros(0, "<u4")]).astype(np.int32)
        numbers = word_blocks.unpack_text(text["numbers"])
        ends = np.cumsum([0, *text["doc_sizes"]])
        first = 0
        while first < len(ends) - 1:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + _STEP, "right")) - 1)
            keys = numbers[ends[first] : ends[last]].astype(np.int64) - 1
            length = sizes[keys]
            after = np.concatenate([[0], np.cumsum(length)])
            at = np.arange(after[-1]) + np.repeat(starts[keys] - after[:-1], length)
            offsets = after[ends[first : last + 1] - ends[first]].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(text["doc_ids"][first:last], pa.int64()), pa.ListArray.from_arrays(offsets, ids[at])], ["doc_id", "ids"])
            first = last

    texts = word_blocks.text_rows(blocks, "doc_ids", F.col("sizes").alias("doc_sizes"), "numbers", "placed")
    return texts.unionByName(encoded, allowMissingColumns=True).groupBy("block").applyInArrow(place, "doc_id long, ids array<int>")


def _starts(sizes: list[tuple[int, np.ndarray]]) -> list[tuple[int, np.ndarray]]:
    """Where the ids of each key begin once those of all buckets stand in a row."""
    out, before = [], 0
    for bucket, own in sizes:
        ends = before + np.cumsum(own.astype(np.int64))
        out.append((bucket, ends - own))
        before = int(ends[-1])
    return out


def decode_pieces(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add the ``text`` that each row's ``ids`` stand for, special tokens included.

    Every id is looked up in the vocabulary's table of pieces, which is as long as the vocabulary
    at any input size. Pieces are joined by one space, as the tokenizers library does for a
    vocabulary without a decoder of its own. No ids give an empty text, null ids a null one.
    """
    schema = encoded.drop("text").schema.add("text", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _tokenizer(tokenizer)
        if model.decoder is not None:
            raise ValueError("the vocabulary has a decoder of its own")
        pieces = pa.array([model.id_to_token(i) for i in range(model.get_vocab_size())], pa.string())
        for batch in batches:
            first = 0
            ids = batch["ids"]
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + _STEP, "right")) - 1)
                some = ids.slice(first, last - first)
                offsets = pa.array(ends[first : last + 1] - ends[first], pa.int32())
                found = pa.ListArray.from_arrays(offsets, pieces.take(some.flatten()), mask=some.is_null())
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, pc.binary_join(found, " ")], schema.names)
                first = last

    return encoded.drop("text").mapInArrow(decode, schema)
