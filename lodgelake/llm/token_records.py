"""Token ids as length-delimited binary records with a separate offset index.

A shard is a run of records in ascending document order. Each record is

    length of the payload (uint64) | masked CRC-32 of those 8 bytes (uint32)
    payload                        | masked CRC-32 of the payload (uint32)

and the payload is the document id (int64), 1 if that id is null (uint8), the bytes per token id
(uint8) and the ids. All numbers are little-endian. The mask rotates the checksum by 15 bits and
adds a constant, so that a checksum stored inside data that is checksummed again stays useful.
``<shard>.index`` holds the byte offset of every record and the file's end as int64, for readers
that take records in shuffled order.

A task writes its shard under a name no other attempt uses. Only the shards named in the
``shards`` table, which Spark commits, belong to the data set, so lost executors and repeated
attempts leave nothing behind that a reader would see.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelake.llm.tables import filesystem
from lodgelake.llm.tokens import encoder

_ID = "<qBB"
_SHARDS = "shard long, file string, records long, tokens long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(data: memoryview) -> memoryview:
    """The payload of one framed record; raises ValueError if a length or checksum is wrong."""
    length, length_crc = struct.unpack_from("<QI", data)
    if length_crc != masked_crc(data[:8]) or length != len(data) - 16:
        raise ValueError("record length is corrupt")
    payload = data[12:-4]
    if struct.unpack_from("<I", data, len(data) - 4)[0] != masked_crc(payload):
        raise ValueError("record payload is corrupt")
    return payload


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every ``text`` of ``docs`` and write the ids as records in ascending ``doc_id`` order.

    Null ids come first, a null text counts as empty, and ``end_id`` ends each document. Repeated
    rows give repeated records. Returns the table of shards; an empty table gives no shard.
    """
    store, root = filesystem(folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        width = encoder(tokenizer).dtype
        end = np.array([end_id], width).tobytes()
        part, offsets, tokens = TaskContext.get().partitionId(), [0], 0
        name = f"{part:06d}-{uuid.uuid4().hex[:12]}.records"
        store, root = filesystem(folder)
        out = None
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text.as_py() or "")
                key = doc_id.as_py()
                record = frame(struct.pack(_ID, key or 0, key is None, width.itemsize) + ids.tobytes() + end)
                out = out or store.open_output_stream(f"{root}/{name}")
                out.write(record)
                offsets.append(offsets[-1] + len(record))
                tokens += len(ids) + 1
        encoder(tokenizer).forget()
        if out:
            out.close()
            with store.open_output_stream(f"{root}/{name}.index") as index:
                index.write(np.array(offsets, "<i8").tobytes())
            yield pa.RecordBatch.from_pydict(
                {"shard": [part], "file": [name], "records": [len(offsets) - 1], "tokens": [tokens]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, _SHARDS).write.parquet(f"{folder}/shards")
    return docs.sparkSession.read.schema(_SHARDS).parquet(f"{folder}/shards")


def shard_records(folder: str, file: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Read a shard's (document id, token ids) through its index, holding one record at a time."""
    store, root = filesystem(folder)
    with store.open_input_stream(f"{root}/{file}.index") as index:
        offsets = np.frombuffer(index.read(), "<i8")
    with store.open_input_stream(f"{root}/{file}", buffer_size=1 << 20) as data:
        for size in np.diff(offsets):
            payload = unframe(memoryview(data.read(int(size))))
            doc_id, is_null, width = struct.unpack_from(_ID, payload)
            yield None if is_null else doc_id, np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_ID))


def read_token_records(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Read all shards: document id, tokens before it in the data set, number and CRC-32 of its ids
    (as uint32), and the ids themselves if ``with_ids``."""
    shards = spark.read.schema(_SHARDS).parquet(f"{folder}/shards")
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = shards.select("file", before.alias("start")).repartition(max(1, shards.count()))
    kind = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
                     + [("ids", pa.list_(pa.int64()))] * with_ids)
    step = 500 if with_ids else 20_000

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                for doc_id, ids in shard_records(folder, file):
                    row = (doc_id, start, len(ids), zlib.crc32(ids.astype("<u4")))
                    rows.append((*row, ids.astype(np.int64)) if with_ids else row)
                    start += len(ids)
                    if len(rows) == step:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)

    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)
