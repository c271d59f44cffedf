"""Token ids of a corpus in files that give random access to every token.

Ids are stored as directly addressable codes: the low eight bits of all ids form a first
level, the next eight bits of those ids that need them a second one, and so on. A bitmap
on each level says which ids continue, and a rank directory counts its ones, so the id at
any place is found by one lookup per level, without decoding its neighbours.

A file is a Parquet table of segments. Spark's committer makes each task's segments
visible as a whole or not at all, so a lost executor leaves nothing half-written.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from zoneweave.llm import arrays
from zoneweave.session import ship_with_udfs

ship_with_udfs(__name__, arrays.__name__)

CHUNK_BITS = 8
#: The rank directory counts the ones before every so many bits.
RANK_BITS = 512
SEGMENT_TOKENS = 1 << 20
#: Words whose ids a Python worker remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 4_000_000

LEVELS = "levels array<struct<chunks: binary, more: binary, ranks: binary>>"


def encode_ids(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Levels of directly addressable codes for unsigned ids."""
    rest, levels = ids.astype(np.uint32), []
    while True:
        chunks, rest = rest.astype(np.uint8), rest >> CHUNK_BITS
        more = rest > 0
        ones = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint32) if len(more) else np.empty(0, np.uint32)
        ranks = np.cumsum(ones, dtype=np.uint32) - ones
        levels.append({"chunks": chunks.tobytes(), "more": np.packbits(more, bitorder="little").tobytes(), "ranks": ranks.tobytes()})
        if not more.any():
            return levels
        rest = rest[more]


def decode_ids(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.empty(0, np.uint32)
    for level in reversed(levels):
        here = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(here), bitorder="little").view(bool)
        here[more] |= ids << CHUNK_BITS
        ids = here
    return ids


def ids_at(levels: list[dict[str, bytes]], places: np.ndarray) -> np.ndarray:
    """The ids at some places of a segment, each by one lookup per level."""
    out, open_, at = np.zeros(len(places), np.uint32), np.arange(len(places)), np.asarray(places, np.int64)
    for depth, level in enumerate(levels):
        out[open_] |= np.frombuffer(level["chunks"], np.uint8)[at].astype(np.uint32) << np.uint32(CHUNK_BITS * depth)
        bits, ranks = np.frombuffer(level["more"], np.uint8), np.frombuffer(level["ranks"], np.uint32)
        more = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        at, open_ = at[more], open_[more]
        block = at // RANK_BITS
        near = block[:, None] * (RANK_BITS // 8) + np.arange(RANK_BITS // 8)
        ones = np.bitwise_count(bits[np.minimum(near, len(bits) - 1)])
        ones[near >= (at >> 3)[:, None]] = 0
        last = np.bitwise_count(bits[at >> 3] & ((1 << (at & 7)) - 1).astype(np.uint8)) if len(at) else np.empty(0, np.uint8)
        at = ranks[block].astype(np.int64) + ones.sum(axis=1, dtype=np.int64) + last
    return out


class Encoder:
    """Encodes whole texts with a tokenizer of the tokenizers library.

    With ``by_word``, each distinct word is encoded once and remembered. That is right for
    tokenizers that drop white space and never join what it separates.
    """

    def __init__(self, tokenizer: str, by_word: bool) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.by_word = Tokenizer.from_str(tokenizer), by_word
        self._forget()

    def _forget(self) -> None:
        self.known, self.first, self.counts, self.ids = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def encode(self, column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For slices of rows: their ids one after the other, and how many each row has."""
        if not self.by_word:
            for start in range(0, len(column), 256):
                texts = [x or "" for x in column[start : start + 256].to_pylist()]
                found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                counts = np.array([len(x) for x in found], np.int64)
                yield slice(start, start + len(texts)), np.array([i for x in found for i in x], np.uint32), counts
            return
        for found in arrays.words(column, arrays.SPACED):
            distinct, at, word = np.unique(found.hashes, return_index=True, return_inverse=True)
            if len(self.known) + len(distinct) > REMEMBERED_WORDS:
                self._forget()
            new = ~np.isin(distinct, self.known, assume_unique=True)
            if new.any():
                self._learn(distinct[new], found, at[new])
            place = np.searchsorted(self.known, distinct)[word]
            counts = self.counts[place]
            ends = np.cumsum(counts)
            ids = self.ids[np.repeat(self.first[place] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)]
            yield found.rows, ids, arrays.row_sums(counts, found.first)

    def _learn(self, hashes: np.ndarray, found: arrays.Words, at: np.ndarray) -> None:
        data = found.data.tobytes()
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist(), strict=True)]
        for start in range(0, len(texts), 50_000):
            part = texts[start : start + 50_000]
            begins = np.cumsum([0, *(len(x) + 1 for x in part[:-1])])
            encoded = self.tokenizer.encode("\n".join(part), add_special_tokens=False)
            offsets = np.fromiter((a for a, _ in encoded.offsets), np.int64, len(encoded.ids))
            counts = np.bincount(np.searchsorted(begins, offsets, "right") - 1, minlength=len(part))
            self.first = np.append(self.first, len(self.ids) + np.cumsum(counts) - counts)
            self.counts, self.ids = np.append(self.counts, counts), np.append(self.ids, np.array(encoded.ids, np.uint32))
        self.known = np.append(self.known, hashes)
        order = np.argsort(self.known, kind="stable")
        self.known, self.first, self.counts = self.known[order], self.first[order], self.counts[order]


def encoder(tokenizer: str, by_word: bool) -> Encoder:
    """This Python worker's encoder. Workers outlive tasks, and with them what it remembers."""
    kept = sys.modules.setdefault("zoneweave_encoders", types.ModuleType("zoneweave_encoders")).__dict__
    key = f"{sha256(tokenizer.encode()).hexdigest()} {by_word}"
    if key not in kept:
        kept[key] = Encoder(tokenizer, by_word)
    return kept[key]


def _segments(tokenizer: str, by_word: bool, end_id: int, id_type: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def segment(number: int, names: list[pa.Array], ids: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [
                {
                    "part": TaskContext.get().partitionId(),
                    "number": number,
                    "n_tokens": sum(map(len, ids)),
                    "ids": pa.concat_arrays(names).to_pylist(),
                    "counts": np.concatenate(counts).tolist(),
                    "levels": encode_ids(np.concatenate(ids)),
                }
            ],
            pa.schema(
                {
                    "part": pa.int32(),
                    "number": pa.int32(),
                    "n_tokens": pa.int64(),
                    "ids": pa.list_(id_type),
                    "counts": pa.list_(pa.int64()),
                    "levels": pa.list_(pa.struct({"chunks": pa.binary(), "more": pa.binary(), "ranks": pa.binary()})),
                }
            ),
        )

    def write(batches):
        encode = encoder(tokenizer, by_word).encode
        number, names, ids, counts = 0, [], [], []
        for batch in batches:
            for rows, found, per_row in encode(batch.column(1)):
                ends = np.cumsum(per_row)
                names.append(batch.column(0)[rows])
                ids.append(np.insert(found, ends, end_id))
                counts.append(per_row + 1)
                if sum(map(len, ids)) >= SEGMENT_TOKENS:
                    yield segment(number, names, ids, counts)
                    number, names, ids, counts = number + 1, [], [], []
        if names:
            yield segment(number, names, ids, counts)

    return write


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, by_word: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text and write the ids to new files at ``path``, in ascending id order.

    ``tokenizer`` is the JSON text of a tokenizer file; ``end_id`` follows each document.
    A null or empty text has the end id only. Rows that share an id follow each other in
    an order that depends on their texts alone; a null id comes first. Other columns are
    ignored, and no rows give files without segments.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = texts.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    kind = texts.schema["id"].dataType.simpleString()
    segments = ordered.mapInArrow(
        _segments(tokenizer, by_word, end_id, to_arrow_type(texts.schema["id"].dataType)),
        f"part int, number int, n_tokens long, ids array<{kind}>, counts array<long>, {LEVELS}",
    )
    segments.write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            counts = np.array(batch.column("counts")[i].as_py(), np.int64)
            ends, n = np.cumsum(counts), len(counts)
            ids = decode_ids(batch.column("levels")[i].as_py()).astype("<u4").tobytes()
            offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, batch.column("part")[i].as_py(), np.int32)),
                    pa.array(np.full(n, batch.column("number")[i].as_py(), np.int32)),
                    batch.column("ids")[i].values,
                    pa.array(ends - counts),
                    pa.array(counts),
                    pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                ],
                ["part", "number", "id", "start", "n_tokens", "ids"],
            )


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per written document: its id, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids``, little-endian unsigned 32-bit integers."""
    segments = spark.read.parquet(path)
    kind = segments.schema["ids"].dataType.elementType.simpleString()
    docs = segments.select("part", "number", "ids", "counts", "levels").mapInArrow(
        _documents, f"part int, number int, id {kind}, start long, n_tokens long, ids binary"
    )
    # Running totals in two steps: over one row per written part, then inside each part.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("n_tokens")
    starts = segments.select("part", "number", inside.alias("inside")).join(before, "part")
    starts = starts.select("part", "number", (F.col("inside") + F.col("part_start")).alias("segment_start"))
    return docs.join(starts, ["part", "number"]).select(
        F.col("id").alias(id_col), (F.col("start") + F.col("segment_start")).alias("start"), "n_tokens", "ids"
    )
