"""Documents whose 64-bit SimHash fingerprints differ in few bits, linked without comparing all pairs.

A fingerprint is cut into so few segments that two linked ones differ by at most one bit in
one of them: two segments for three bits. Each segment is indexed once per bit with that bit
left out, so the two fingerprints share an index entry, and an equality join finds them.

Members of an index entry are compared pair by pair only while they are few. A family of
edited copies can fill an entry with thousands of fingerprints. There every fingerprint is
spread over all values within one bit of it, and within two bits of it. Whoever reaches the
same value from both sides is linked, so the groups of equal values connect a family of any
size exactly, at a cost that grows with its members and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneweave.llm.near_duplicates import connected_components
from zoneweave.session import materialize, run_dir, ship_with_udfs

ship_with_udfs(__name__)

SHINGLE_WORDS = 3
SEED = 42
BITS, SEGMENTS = 64, 2
#: Links join fingerprints that differ in at most this many bits, so one segment differs in at most one.
DISTANCE = 3
#: Members of larger index entries are linked without comparing pairs. About here both ways cost the same.
FEW = 256
#: Texts are cut into words in pieces of about this many bytes.
PIECE_BYTES = 1 << 20

_WIDTH = BITS // SEGMENTS
_SPACE = b" \t\n\r\x0b\x0c"


def _pieces(text: bytes) -> Iterator[bytes]:
    """``text`` in pieces that end at white space."""
    start = 0
    while len(text) - start > PIECE_BYTES:
        end = start + PIECE_BYTES
        while end < len(text) and text[end] not in _SPACE:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def fingerprint(text: bytes) -> int:
    """The SimHash of a UTF-8 text's runs of three words; 0 without words."""
    ones, total, before = np.zeros(BITS, np.int64), 0, []
    for piece in _pieces(text):
        # For bytes, lower() changes A to Z only, and split() knows the six ASCII white-space characters.
        words = before + piece.lower().split()
        if len(words) >= SHINGLE_WORDS:
            runs = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS))))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), ">u8")
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
            total += len(hashes)
        before = words[1 - SHINGLE_WORDS :]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(before), SEED) if before else 0
    return int.from_bytes(np.packbits(2 * ones > total).tobytes())


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column(1).cast(pa.large_binary()), b"")
        marks = np.fromiter((fingerprint(text.as_py()) for text in texts), np.uint64, len(texts))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "mark"])


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def index_entries(marks: DataFrame) -> DataFrame:
    """Every fingerprint under each of its segments with one bit left out."""
    entries = []
    for segment in range(SEGMENTS):
        part = F.shiftrightunsigned("mark", segment * _WIDTH).bitwiseAND(F.lit((1 << _WIDTH) - 1))
        for bit in range(_WIDTH):
            rest = part.bitwiseAND(F.lit(~(1 << bit)))
            # The remaining bits fill the low half of the key; the high half tells segment and bit.
            entries.append(rest.bitwiseOR(F.lit((segment * _WIDTH + bit) << _WIDTH)))
    return marks.select("mark", F.explode(F.array(*entries)).alias("entry"))


def _near(mark: Column, bits: int) -> Column:
    """All values that differ from ``mark`` in at most ``bits`` bits."""
    masks = [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(BITS), n)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    return F.transform(F.array(*map(F.lit, signed)), lambda mask: mark.bitwiseXOR(mask))


def family_links(marks: DataFrame) -> DataFrame:
    """Pairs that connect exactly the fingerprints a chain of links connects, one row per member of a group.

    Two fingerprints are three bits apart at most if and only if some value lies within one
    bit of the first and two of the second. All that meet at such a value belong together.
    """
    inner = marks.select("mark", F.explode(_near(F.col("mark"), 1)).alias("value"), F.lit(True).alias("close"))
    outer = marks.select("mark", F.explode(_near(F.col("mark"), DISTANCE - 1)).alias("value"), F.lit(False).alias("close"))
    # A value links only if it lies within one bit of a member; else its members may be four bits apart.
    centre = F.min(F.when(F.col("close"), F.col("mark"))).over(Window.partitionBy("value"))
    met = inner.union(outer).select("mark", centre.alias("low"))
    return met.where(F.col("low").isNotNull() & (F.col("mark") != F.col("low"))).distinct()


def fingerprint_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` as 16 hexadecimal digits, and ``component_id``,
    the smallest id that links lead to, its own included.

    A text without words, or null, has the fingerprint 0 and is linked like any other. Rows
    that repeat an id are taken as they are: each has its text's component. A row without an
    id has a component only if others are linked to it. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "fingerprints")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = materialize(texts.mapInArrow(_sign, f"id {id_type}, mark long"), f"{folder}/signed")

    marks = materialize(signed.groupBy("mark").agg(F.min("id").alias("first")), f"{folder}/marks")
    # Counting in a window lets every entry cross the network once; few of them have more than one member.
    members = F.count("*").over(Window.partitionBy("entry"))
    shared = materialize(index_entries(marks).withColumn("members", members).where("members > 1"), f"{folder}/shared")
    few, crowded = shared.where(F.col("members") <= FEW), shared.where(F.col("members") > FEW).select("mark").distinct()
    near = (F.col("low") < F.col("mark")) & (_distance("mark", "low") <= DISTANCE)
    links = few.join(few.select("entry", F.col("mark").alias("low")), "entry").where(near).select("mark", "low").distinct()
    links = links.union(family_links(materialize(crowded, f"{folder}/crowded")))

    roots = connected_components(materialize(links, f"{folder}/links"), f"{folder}/components")
    placed = marks.join(roots.select(F.col("node").alias("mark"), "root"), "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    components = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    placed = placed.join(components, "root").select("mark", "component_id")
    return signed.join(placed, "mark").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id"
    )
