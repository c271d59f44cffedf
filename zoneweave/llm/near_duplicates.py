"""Classes of near-duplicate documents, found with weighted MinHash signatures.

A document is the set of its runs of five words, each weighted by how often it occurs.
Signatures come from darts: every run owns a region as wide as its weight, hashed darts fall on it, and each coordinate of the
signature keeps the earliest dart that names it. Throwing a fixed number of darts at the
whole document costs far less than hashing every run once per coordinate, and two
documents agree on a coordinate with the probability of their weighted Jaccard
similarity.

Signatures are cut into bands, and documents that share a band are candidates. A bucket
may hold a large share of all documents, so its members are compared with one member
only, a centre. That joins large
groups cheaply, but may leave similar documents apart that were never compared. So the
members of buckets that still hold several classes are then joined on their rarest word
runs, of which any two similar documents share one. How many must be looked at depends on
the sizes of both, so each document is entered once per range of sizes that its partner may
have: edited copies that went too far to match have mostly runs of their own among so few,
and meet nobody. Every link is confirmed on the full
sets of word runs, and classes are the connected components of the confirmed links.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneweave.llm import arrays
from zoneweave.llm.arrays import U64, mix
from zoneweave.session import materialize, run_dir, ship_with_udfs

ship_with_udfs(__name__, arrays.__name__)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 5
#: Each range of document sizes is this much wider than the one before.
SIZE_STEP = 1.02

#: How likely a cell of unit area holds at most 0, 1, 2, ... darts (Poisson with mean 1).
DARTS_AT_MOST = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)]))
EMPTY = U64(2**64 - 1)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """A row of ``size`` coordinates for each set ``elements[first[i]:first[i + 1]]``.

    A coordinate is the rank of the earliest dart that names it, which also identifies the
    dart. Darts are thrown up to a rank at which all coordinates are likely to be named;
    the few sets with one missing are thrown at again, twice as far. Empty sets keep
    ``EMPTY`` everywhere.
    """
    total = np.add.reduceat(np.append(weights, 0.0), first[:-1]) if len(first) > 1 else np.empty(0)
    total[np.diff(first) == 0] = 0
    signatures = np.full((len(total), size), EMPTY)
    reach = size * (np.log(size) + 2) / np.maximum(total, 1e-300)
    open_sets = np.flatnonzero(total > 0)
    owner = np.repeat(np.arange(len(total)), np.diff(first))
    while len(open_sets):
        chosen = np.isin(owner, open_sets) if len(open_sets) < len(total) else slice(None)
        _throw(elements[chosen], weights[chosen], owner[chosen], reach, signatures)
        open_sets = open_sets[(signatures[open_sets] == EMPTY).any(axis=1)]
        reach[open_sets] *= 2
    return signatures


def _throw(elements, weights, owner, reach, signatures) -> None:
    """Keep each set's earliest darts of rank below its reach."""
    wide, far = np.ceil(weights).astype(np.int64), np.ceil(reach[owner]).astype(np.int64)
    cells = wide * far
    element = np.repeat(np.arange(len(elements)), cells)
    number = np.arange(len(element)) - np.repeat(np.cumsum(cells) - cells, cells)
    column, row = np.divmod(number, far[element])
    seed = mix(elements[element] + mix((column.astype(U64) << U64(32)) + row.astype(U64)))
    darts = np.searchsorted(DARTS_AT_MOST, (seed >> U64(11)) * 2.0**-53)
    dart = np.repeat(np.arange(len(seed)), darts)
    turn = np.arange(len(dart)) - np.repeat(np.cumsum(darts) - darts, darts)
    draw = mix(seed[dart] + (turn.astype(U64) + U64(1)) * U64(arrays.BASE))
    element, place = element[dart], mix(draw ^ U64(arrays.BASE))
    rank = (row[dart].astype(U64) << U64(44)) + (draw >> U64(20))
    hit = (column[dart] + (place >> U64(32)) * 2.0**-32 < weights[element]) & (rank * 2.0**-44 < reach[owner[element]])
    coordinate = (place[hit] & U64(0xFFFFFFFF)) % U64(signatures.shape[1])
    np.minimum.at(signatures.reshape(-1), owner[element[hit]] * signatures.shape[1] + coordinate.astype(np.int64), rank[hit])


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    parts = signatures.reshape(len(signatures), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=U64), parts.shape[:2])
    for i in range(parts.shape[2]):
        keys = mix(keys * U64(arrays.BASE) + parts[:, :, i])
    return keys


def _counted(found: arrays.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted word runs of each row, repeats included, their rows, and where each distinct one begins."""
    runs, first = arrays.windows(found, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    runs = runs[np.lexsort((runs, owner))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs, owner, np.flatnonzero(new)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in arrays.words(batch.column(1), arrays.SPACED):
            runs, owner, distinct = _counted(found)
            weights = np.diff(np.append(distinct, len(runs))).astype(float)
            first = np.searchsorted(owner[distinct], np.arange(len(found.first)))
            keys = band_keys(dart_signatures(runs[distinct], weights, first, BANDS * BAND_ROWS), BANDS)
            filled = np.diff(first) > 0
            whole = arrays.span_hashes(found.hashes, found.first[:-1][filled], found.first[1:][filled])
            text_key = np.zeros(len(filled), np.int64)
            text_key[filled] = whole.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[found.rows],
                    pa.array(text_key),
                    pa.array(np.diff(found.first)),
                    arrays.lists(keys[filled].reshape(-1).view(np.int64), np.concatenate([[0], np.cumsum(filled * BANDS)])),
                ],
                ["id", "text_key", "n_words", "bands"],
            )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word runs of each document as hashes. Repeats are numbered, so that sets of them compare by weight."""
    for batch in batches:
        for found in arrays.words(batch.column(1), arrays.SPACED):
            runs, owner, distinct = _counted(found)
            repeat = np.arange(len(runs)) - np.repeat(distinct, np.diff(np.append(distinct, len(runs))))
            named = mix(runs + repeat.astype(U64) * U64(arrays.BASE)).view(np.int64)
            first = np.searchsorted(owner, np.arange(len(found.first)))
            yield pa.RecordBatch.from_arrays([batch.column(0)[found.rows], arrays.lists(named, first)], ["id", "runs"])


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``class_id``, the smallest id of its class.

    Texts with the same words in the same order are copies and always share a class. A
    text of fewer than five words is compared as a whole. A text without words, or null,
    is a class of its own. Rows that repeat an id are taken as one document. A row
    without an id has no class, and no effect on others. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    signed = materialize(
        texts.mapInArrow(_sign, f"id {id_type}, text_key long, n_words long, bands array<long>"), f"{folder}/signatures"
    )
    usable = signed.where(F.col("id").isNotNull() & (F.col("n_words") > 0))
    # Copies have equal bands, so those of any one will do.
    copies = usable.groupBy("text_key", "n_words").agg(F.min("id").alias("node"), F.first("bands").alias("bands"))
    copies = materialize(copies, f"{folder}/copies")

    members = copies.select(F.explode("bands").alias("band"), "node")
    shared = members.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("high")).where("centre < high")
    members = materialize(members.join(shared.drop("high"), "band"), f"{folder}/members")
    classes = members.select("node", F.col("node").alias("class")).distinct()
    classes = materialize(classes, f"{folder}/classes")
    runs = texts.mapInArrow(_runs, f"id {id_type}, runs array<long>")
    runs = materialize(runs.join(classes.select(F.col("node").alias("id")), "id", "left_semi"), f"{folder}/runs")

    tested = None

    def link(pairs: DataFrame, name: str) -> None:
        """Merge the classes that similar ones of the pairs connect."""
        nonlocal classes, tested
        if tested is not None:
            pairs = pairs.join(tested, ["node", "centre"], "left_anti")
        pairs = materialize(pairs, f"{folder}/pairs-{name}")
        links = materialize(_confirmed(pairs, runs), f"{folder}/links-{name}")
        tested = pairs if tested is None else tested.union(pairs)
        if not links.isEmpty():
            roots = connected_components(links, f"{folder}/roots-{name}")
            merged = classes.join(roots.select(F.col("node").alias("class"), "root"), "class", "left")
            classes = materialize(merged.select("node", F.coalesce("root", "class").alias("class")), f"{folder}/classes-{name}")

    link(_smallest_pairs(members), "smallest")

    members = materialize(_mixed(members.select("band", "node").join(classes, "node")), f"{folder}/mixed")
    rarest = materialize(_rarest_runs(members, runs), f"{folder}/rarest")
    # An original has fewer runs of its own than its edited copies: as a centre it joins them before all are paired.
    link(_typical_pairs(members, rarest), "typical")
    link(_sharing_pairs(rarest, classes), "rarest")

    owners = usable.select("id", "text_key", "n_words").join(copies.drop("bands"), ["text_key", "n_words"])
    owners = owners.join(classes, "node", "left").groupBy("id").agg(F.min(F.coalesce("class", "node")).alias("class_id"))
    return (
        signed.select("id")
        .join(owners, "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))
    )


def _smallest_pairs(members: DataFrame) -> DataFrame:
    """Members of buckets, each with the one of the smallest id, while every document is a class of its own."""
    pairs = members.where("node != centre").select("node", "centre").distinct()
    return pairs.select("*", F.col("node").alias("a"), F.col("centre").alias("b"))


def _mixed(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several classes."""
    mixed = members.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return members.join(mixed.select("band"), "band", "left_semi")


def _typical_pairs(members: DataFrame, rarest: DataFrame) -> DataFrame:
    """Members of buckets, each with the one that has the smallest share of runs of its own, if that is of another class."""
    centre = F.struct(F.col("own") / F.col("size"), F.col("node").alias("centre"), F.col("class").alias("b"))
    centres = members.join(rarest.select("node", "own", "size"), "node").groupBy("band").agg(F.min(centre).alias("c"))
    pairs = members.join(centres.select("band", "c.centre", "c.b"), "band").where("class != b")
    return pairs.select("node", "centre", F.col("class").alias("a"), "b").distinct()


def _size_range(size: Column) -> Column:
    return F.floor(F.log(size) / F.log(F.lit(SIZE_STEP)) + 1e-9).cast("int")


def _rarest_runs(members: DataFrame, runs: DataFrame) -> DataFrame:
    """For each member of a bucket: ``size``, the share ``own`` of its word runs that
    no other class holds, and ``shared``, the rarest of the others that it may share with a similar text.

    Similar documents lack at most a fifth of each other's runs. So if all sort their runs
    alike, two similar ones have a run in common among the first fifth and one more. Runs
    that one class holds alone sort first: most documents then have none left to compare.
    """
    held = members.select("node", "class").distinct().join(runs.select(F.col("id").alias("node"), F.size("runs").alias("size"), "runs"), "node")
    held = held.select("node", "class", "size", F.explode("runs").alias("run"))
    crossing = held.groupBy("run").agg(F.count("*").alias("holders"), F.min("class").alias("low"), F.max("class").alias("high"))
    shared = held.join(crossing.where("low < high").select("run", "holders"), "run")
    shared = shared.groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("holders", "run"))).alias("shared"))
    own = F.col("size") - F.size("shared")
    first = F.greatest(_looked_at(F.col("size"), SIMILARITY * F.col("size")) - own, F.lit(0))
    return shared.select("node", "size", own.alias("own"), F.slice("shared.run", 1, first).alias("shared"))


def _looked_at(size: Column, partner: Column) -> Column:
    """Of how many of its rarest runs a document shares one with every similar document of at least ``partner`` runs."""
    # The small addition makes up for rounding in the product.
    return F.floor(size - SIMILARITY / (1 + SIMILARITY) * (size + partner) + 1e-6).cast("int") + 1


def _sharing_pairs(rarest: DataFrame, classes: DataFrame) -> DataFrame:
    """All pairs of separate classes that share one of the rarest runs that count for their sizes."""
    size = F.col("size")
    ranges = F.sequence(_size_range(SIMILARITY * size), _size_range(size / SIMILARITY))
    keyed = rarest.where(F.size("shared") > 0).join(classes, "node")
    keyed = keyed.select("*", _size_range(size).alias("range"), F.explode(ranges).alias("partner"))
    smallest = F.greatest(F.pow(F.lit(SIZE_STEP), F.col("partner")) - 1e-6, SIMILARITY * size)
    wanted = F.greatest(_looked_at(size, smallest) - F.col("own"), F.lit(0))
    keyed = keyed.select("node", "class", "range", "partner", F.explode(F.slice("shared", 1, wanted)).alias("run"))
    ranges = F.struct(F.least("range", "partner").alias("low"), F.greatest("range", "partner").alias("high"))
    keyed = keyed.withColumn("ranges", ranges)
    # The largest class of a group meets only the others, never itself.
    largest = keyed.groupBy("run", "ranges").agg(F.mode("class").alias("main"), F.min("class").alias("low"), F.max("class").alias("high"))
    keyed = keyed.join(largest.where("low < high").select("run", "ranges", "main"), ["run", "ranges"])
    others = keyed.where("class != main").select("run", "range", "partner", "node", F.col("class").alias("a"))
    every = keyed.select(
        "run", "main", F.col("partner").alias("range"), F.col("range").alias("partner"), F.col("node").alias("centre"), F.col("class").alias("b")
    )
    apart = (F.col("b") == F.col("main")) | (F.col("a") < F.col("b"))
    return others.join(every, ["run", "range", "partner"]).where(apart).select("node", "centre", "a", "b").distinct()


def _confirmed(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """The classes ``a`` and ``b`` of the pairs whose sets of word runs are similar enough."""
    sized = pairs.join(runs.select(F.col("id").alias("node"), F.col("runs").alias("left")), "node")
    sized = sized.join(runs.select(F.col("id").alias("centre"), F.col("runs").alias("right")), "centre")
    common = F.size(F.array_intersect("left", "right"))
    return sized.where(common >= SIMILARITY * (F.size("left") + F.size("right") - common)).select("a", "b")


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for each end of an edge.

    Alternates two steps that hang every neighbour of a node on the smallest one, first
    its larger neighbours, then the others, until every node hangs on a root only. Both are
    an aggregate and a join on narrow rows, so a node with a third of all edges stays divisible.
    """
    edges = edges.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    for step in itertools.count():
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.join(lowest, "a").select(F.greatest("a", "b").alias("a"), F.col("low").alias("b"))
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        moved = F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a"))
        edges = hung.join(lowest, "a").select(moved.alias("a"), F.col("low").alias("b")).distinct()
        edges = materialize(edges, f"{folder}/{step}")
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("above")).union(edges.select("b", F.lit(0)))
        ends = ends.groupBy("node").agg(F.sum("above").alias("above"), F.min("above").alias("root"))
        if not ends.where("above > 1 or (above = 1 and root = 0)").agg(F.count("*")).first()[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document left of each class, the one with the smallest id.

    Of rows that are equal in id and text one stays. Rows without an id all stay.
    """
    # Whole rows travel in one column, so no name of theirs can clash.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    found = near_duplicate_classes(rows.select("id", "text"), "id", "text")
    kept = rows.join(found.where("id != class_id").select("id").distinct(), "id", "left_anti")
    repeat = F.when(F.col("id").isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64("text"))
    return kept.withColumn("repeat", repeat).dropDuplicates(["id", "repeat"]).select("row.*")
