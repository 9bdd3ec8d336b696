"""Token ids of a corpus in bit-packed files, written and read by Spark tasks.

Each id takes the fewest bits that hold the largest id of the vocabulary.  Ids
are packed in blocks of equal length; the file ends with the byte offset of
every block, so any run of ids is found by arithmetic and unpacked in numpy
without reading the rest.

Layout of a file (little-endian): the packed blocks, each padded to whole
bytes; the offset of every block and of the end (64 bits each); then the
number of ids (64 bits), ids per block, bits per id, number of blocks and the
mark ``IDPK`` (32 bits each).

A shard holds the documents of one range of keys in ascending order.  Tasks
write each shard under a new name and report it in the index, a table of one
row per document that Spark commits.  A shard left by a lost or repeated task
is in no index row and is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from facetry.llm.columns import range_ids, shuffle_parts
from facetry.llm.word_cache import WordCache
from facetry.workspace import new_work_dir

BLOCK_IDS = 4096
_TAIL = struct.Struct("<QIII4s")
_MARK = b"IDPK"
_SEPARATOR = "\x00"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive fields of ``bits`` bits, lowest bit first."""
    fields = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return np.packbits(fields, bitorder="little").tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed data."""
    fields = np.zeros((count, 32), np.uint8)
    fields[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(fields, axis=1, bitorder="little").view("<u4").ravel()


class ShardWriter:
    """Writes ids to one file, block by block."""

    def __init__(self, file, bits: int, block_ids: int = BLOCK_IDS) -> None:
        self.file, self.bits, self.block_ids = file, bits, block_ids
        self.rest, self.offsets, self.count = np.zeros(0, np.uint32), [0], 0

    def add(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) // self.block_ids * self.block_ids
        for i in range(0, whole, self.block_ids):
            self._block(ids[i : i + self.block_ids])
        self.rest = ids[whole:]

    def _block(self, ids: np.ndarray) -> None:
        data = pack_ids(ids, self.bits)
        self.file.write(data)
        self.offsets.append(self.offsets[-1] + len(data))

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        self.file.write(np.array(self.offsets, "<u8").tobytes())
        self.file.write(_TAIL.pack(self.count, self.block_ids, self.bits, len(self.offsets) - 1, _MARK))
        self.file.close()


class ShardReader:
    """Reads any run of ids of one file."""

    def __init__(self, file) -> None:
        self.file, size = file, file.size()
        file.seek(size - _TAIL.size)
        self.count, self.block_ids, self.bits, blocks, mark = _TAIL.unpack(file.read(_TAIL.size))
        if mark != _MARK:
            raise ValueError("not a file of packed ids")
        file.seek(size - _TAIL.size - 8 * (blocks + 1))
        self.offsets = np.frombuffer(file.read(8 * (blocks + 1)), "<u8").astype(np.int64)
        self.first, self.held = 0, np.zeros(0, np.uint32)

    def read(self, start: int, count: int, ahead: int = 64) -> np.ndarray:
        """Ids ``start`` to ``start + count``; up to ``ahead`` more blocks are kept for the next call."""
        if start < self.first or start + count > self.first + len(self.held):
            a, b = start // self.block_ids, min(-(-(start + count) // self.block_ids) + ahead, len(self.offsets) - 1)
            self.file.seek(int(self.offsets[a]))
            data = self.file.read(int(self.offsets[b] - self.offsets[a]))
            self.first, end = a * self.block_ids, min(b * self.block_ids, self.count)
            at = self.offsets[a : b + 1] - self.offsets[a]
            self.held = np.concatenate(
                [np.zeros(0, np.uint32)]
                + [unpack_ids(data[x:y], self.bits, min(self.block_ids, end - self.first - i * self.block_ids)) for i, (x, y) in enumerate(zip(at, at[1:]))]
            )
        return self.held[start - self.first : start - self.first + count]


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


@lru_cache(maxsize=2)
def _words(tokenizer: str) -> WordCache:
    """Ids of words by a tokenizer that drops white space, for texts as lists of words."""
    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True
    (mark,) = model.encode(_SEPARATOR, add_special_tokens=False).ids

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Many words go in one text, as each call costs more than a word; a separator has an id of its own.
        texts = [w.decode("utf-8", "replace") for w in words]
        odd = [i for i, t in enumerate(texts) if _SEPARATOR in t]
        alone = dict(zip(odd, (e.ids for e in model.encode_batch_fast([texts[i] for i in odd], add_special_tokens=False))))
        for i in odd:
            texts[i] = ""
        joined = [f" {_SEPARATOR} ".join(texts[i : i + 500]) + f" {_SEPARATOR}" for i in range(0, len(texts), 500)]
        ids = np.concatenate([np.array(model.encode(t, add_special_tokens=False).ids, np.int64) for t in joined])
        ends = np.flatnonzero(ids == mark)
        sizes = np.diff(ends, prepend=-1) - 1
        ids = ids[ids != mark]
        if odd:
            parts = np.split(ids, np.cumsum(sizes)[:-1])
            for i in odd:
                parts[i], sizes[i] = np.array(alone[i], np.int64), len(alone[i])
            ids = np.concatenate(parts)
        return ids, sizes

    return WordCache(encode)


def write_token_shards(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", folder: str | None = None) -> DataFrame:
    """Encode every text, write the ids as packed shards and return the index.

    ``tokenizer`` is the JSON definition of a tokenizer that splits at white
    space and drops it.  Each document ends with ``end_id``; a null or empty
    text has that id alone.  The index has ``doc_id``, ``shard`` (its path),
    ``first`` (place in the shard) and ``n_tokens``.  Repeated rows all stay;
    other columns are not written.  Files go to ``folder``, else to a new
    folder in the shared work space.
    """
    spark = docs.sparkSession
    folder = folder or new_work_dir(spark, "token-shards")
    bits = max(Tokenizer.from_str(tokenizer).get_vocab_size() - 1, end_id).bit_length()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = _store(folder)
        path, writer, first = f"ids-{uuid.uuid4().hex}.bin", None, 0
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts = [(t or "").encode("utf-8", "replace").split() for t in part.column(1).to_pylist()]
                ids, offsets = _words(tokenizer).texts(texts)
                sizes = np.diff(offsets) + 1
                ids = np.insert(ids, offsets[1:], end_id)
                if writer is None:
                    store.create_dir(place, recursive=True)
                    writer = ShardWriter(store.open_output_stream(f"{place}/{path}"), bits)
                writer.add(ids.astype(np.uint32))
                begins = first + np.cumsum(sizes) - sizes
                first += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([f"{folder}/{path}"] * len(part)), pa.array(begins), pa.array(sizes)], ["doc_id", "shard", "first", "n_tokens"]
                )
        if writer is not None:
            writer.close()

    chosen = docs.select(F.col(key).alias("doc_id"), "text")
    parts = shuffle_parts(docs)
    index = (
        chosen.repartitionById(parts, range_ids(chosen, "doc_id", parts)(F.col("doc_id")))
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, shard string, first long, n_tokens long")
    )
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start`` to an index: the number of ids of all documents before, over all shards in key order."""
    shards = index.groupBy("shard").agg(F.min("doc_id").alias("lowest"), F.sum("n_tokens").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("lowest").rowsBetween(Window.unboundedPreceding, -1))
    bases = shards.select(F.col("shard").alias("of_shard"), F.coalesce(before, F.lit(0)).alias("base"))
    return index.join(bases, F.col("shard") == F.col("of_shard")).withColumn("start", F.col("base") + F.col("first")).drop("of_shard", "base")


def map_documents(index: DataFrame, compute: Callable[[np.ndarray], int], name: str) -> DataFrame:
    """Read every document's ids from the shards and add ``compute(ids)`` as a long column."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for batch in batches:
            shard, first, count = (batch.column(batch.schema.get_field_index(n)).to_pylist() for n in ("shard", "first", "n_tokens"))
            values = []
            for s, f, n in zip(shard, first, count):
                if s != path:
                    store, place = _store(s)
                    path, reader = s, ShardReader(store.open_input_file(place))
                values.append(compute(reader.read(f, n)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.int64())], [*batch.schema.names, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema.fields)
    # Many small ranges of shards: each task opens its own files and reads them front to back.
    return index.repartition(shuffle_parts(index), "shard").sortWithinPartitions("shard", "first").mapInArrow(read, f"{fields}, `{name}` long")


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
