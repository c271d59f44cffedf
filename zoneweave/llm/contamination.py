"""Verbatim benchmark passages in training documents, found with suffix arrays.

Documents are handled in shards, slices of whole texts that fit a task. Each shard gets a
suffix array: the positions of its words, sorted by the words that follow. Every suffix of
every benchmark item is looked up in it by binary search, which yields all places that
continue like the item for a whole window of words, and from these the longest verbatim
matches. Words that no item holds end every match, so positions before them are left out
of the array.

The benchmark is the stated query set. It is taken in blocks of bounded size, one pass
over the documents each, so a task never holds more than one block.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneweave.llm import arrays
from zoneweave.session import materialize, run_dir, ship_with_udfs

ship_with_udfs(__name__, arrays.__name__)

WINDOW_WORDS = 13
#: A document is contaminated when one word in so many, or more, lies in benchmark passages.
HIT_ONE_IN = 20
BLOCK_BYTES = 16 << 20

FOUND = "n_words long, hit_spans array<int>, items array<string>, longest_match int, longest_item string, longest_at int"


class Items(NamedTuple):
    """A block of benchmark items: their words as places in a sorted vocabulary, from 1."""

    ids: list[str]
    vocabulary: np.ndarray
    words: np.ndarray
    item: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def read_items(ids: list[str], texts: list[str]) -> Items:
    """Windows of ``WINDOW_WORDS`` words; a shorter item, if it has any, is one window."""
    found = arrays.words(pa.array(texts, pa.string()), arrays.ALPHANUMERIC, lower=True)
    hashes, counts = [], []
    for part in found:
        hashes.append(part.hashes)
        counts.append(np.diff(part.first))
    words, counts = np.concatenate(hashes), np.concatenate(counts)
    first = np.cumsum(counts) - counts
    per_item = np.where(counts >= WINDOW_WORDS, counts - WINDOW_WORDS + 1, np.minimum(counts, 1))
    item = np.repeat(np.arange(len(counts)), per_item)
    starts = first[item] + np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
    vocabulary = np.unique(words)
    return Items(ids, vocabulary, np.searchsorted(vocabulary, words) + 1, item, starts, np.minimum(counts, WINDOW_WORDS)[item])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` sorted by the values that follow, at least ``depth`` of them.

    Doubles the compared length each round. Zeros end a text: a suffix is not compared
    beyond the first one in a way that matters to a search for non-zero values.
    """
    rank, length = text.astype(np.int64), 1
    while length < depth:
        after = np.zeros_like(rank)
        after[: len(rank) - length] = rank[length:]
        _, rank = np.unique(rank * (after.max(initial=0) + 1) + after, return_inverse=True)
        rank, length = rank + 1, length * 2
    return np.argsort(rank, kind="stable")


def search(text: np.ndarray, order: np.ndarray, items: Items, beyond: bool) -> np.ndarray:
    """For each window, how many suffixes sort before it; with ``beyond``, also those that begin with it."""
    low, high = np.zeros(len(items.starts), np.int64), np.full(len(items.starts), len(order))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = order[np.minimum(middle, len(order) - 1)]
        before, undecided = np.full(len(at), beyond), np.ones(len(at), bool)
        for k in range(WINDOW_WORDS):
            undecided &= k < items.lengths
            mine = text[np.minimum(at + k, len(text) - 1)]
            wanted = items.words[np.minimum(items.starts + k, len(items.words) - 1)]
            before = np.where(undecided & (mine != wanted), mine < wanted, before)
            undecided &= mine == wanted
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low


def occurrences(found: arrays.Words, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Each place where a window occurs: the word's number in the shard, and the window."""
    place = np.searchsorted(items.vocabulary, found.hashes)
    known = items.vocabulary[np.minimum(place, len(items.vocabulary) - 1)] == found.hashes
    # Runs of known words within a text; only those as long as some window can match.
    edge = np.zeros(len(known) + 1, bool)
    edge[found.first] = True
    begins = np.flatnonzero(known & (edge[:-1] | ~np.append(False, known[:-1])))
    ends = np.flatnonzero(known & (edge[1:] | ~np.append(known[1:], False))) + 1
    long_enough = ends - begins >= items.lengths.min()
    begins, sizes = begins[long_enough], (ends - begins)[long_enough]
    if not len(sizes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    stops = np.cumsum(sizes + 1) - 1  # a zero follows each run
    target = np.delete(np.arange(stops[-1] + 1), stops)
    position = np.zeros(stops[-1] + 1, np.int64)
    position[target] = np.repeat(begins - (stops - sizes), sizes) + target
    text = np.zeros_like(position)
    text[target] = place[position[target]] + 1
    order = suffix_array(text, WINDOW_WORDS)
    low, high = search(text, order, items, False), search(text, order, items, True)
    window = np.repeat(np.arange(len(low)), high - low)
    nth = np.arange(len(window)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    return position[order[low[window] + nth]], window


def _scan(items: Items | None, text_at: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add what one block of items finds to what earlier blocks left in the columns of ``FOUND``."""

    def scan(batches):
        for batch in batches:
            given = batch.num_columns - 6
            for found in arrays.words(batch.column(text_at), arrays.ALPHANUMERIC, lower=True):
                rows = batch.slice(found.rows.start, found.rows.stop - found.rows.start)
                known = [rows.column(given + i).to_pylist() for i in range(1, 6)]
                for row, *match in _matches(found, items) if items and len(found.hashes) else ():
                    known[0][row] = _joined(known[0][row] or [], match[0])
                    known[1][row] = sorted({*(known[1][row] or []), *match[1]})
                    if match[2] > (known[2][row] or 0):
                        known[2][row], known[3][row], known[4][row] = match[2:]
                types = (pa.list_(pa.int32()), pa.list_(pa.string()), pa.int32(), pa.string(), pa.int32())
                columns = [*rows.columns[:given], pa.array(np.diff(found.first))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, *(pa.array(x, t) for x, t in zip(known, types, strict=True))], batch.schema.names
                )

    return scan


def _matches(found: arrays.Words, items: Items) -> Iterator[tuple]:
    """For each row with an occurrence: its hit spans, items, and longest match, item and place."""
    position, window = occurrences(found, items)
    if not len(position):
        return
    row = np.searchsorted(found.first, position, "right") - 1
    # Windows of one item that follow each other in step make one longer match.
    order = np.lexsort((position, position - items.starts[window], items.item[window], row))
    position, window, row = position[order], window[order], row[order]
    step = np.diff(position - items.starts[window], prepend=0) | np.diff(items.item[window], prepend=0)
    new = (step != 0) | (np.diff(row, prepend=-1) != 0) | (np.diff(position, prepend=-2) != 1)
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(new)) - 1
    begin, end = position[starts], position[ends] + items.lengths[window[ends]]
    item, row = items.item[window[starts]], row[starts]
    edges = np.flatnonzero(np.diff(row, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        offset = found.first[row[a]]
        spans = np.column_stack([begin[a:b] - offset, end[a:b] - offset])
        best = a + int(np.lexsort((item[a:b], begin[a:b], begin[a:b] - end[a:b]))[0])
        yield (
            int(row[a]),
            spans[np.lexsort((spans[:, 1], spans[:, 0]))].ravel().tolist(),
            {items.ids[i] for i in np.unique(item[a:b])},
            int(end[best] - begin[best]),
            items.ids[item[best]],
            int(begin[best] - offset),
        )


def _joined(a: list[int], b: list[int]) -> list[int]:
    """The union of two lists of spans, as sorted spans that don't touch."""
    out: list[int] = []
    for start, end in sorted([*zip(a[::2], a[1::2], strict=True), *zip(b[::2], b[1::2], strict=True)]):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """The benchmark in blocks of at most ``BLOCK_BYTES`` of text, or one longer item."""
    ids, texts, held = [], [], 0
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string"))
    for item, text in rows.toLocalIterator():
        if not re.search(r"[0-9A-Za-z\x80-\U0010FFFF]", text or ""):
            continue
        if ids and held + 4 * len(text) > BLOCK_BYTES:
            yield read_items(ids, texts)
            ids, texts, held = [], [], 0
        ids.append("" if item is None else item)
        texts.append(text)
        held += 4 * len(text)
    if ids:
        yield read_items(ids, texts)


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``docs`` with a struct ``match`` that says what each text shares with the benchmark.

    Words are runs of digits, letters and signs beyond ASCII; A to Z count as lower case.
    ``n_words``, ``n_hit`` (words inside a passage of 13 words that an item holds, or of
    all its words if it has fewer), ``items`` (their ids, sorted), ``longest_match`` (words
    in the longest verbatim match), ``longest_item``, ``longest_at`` (its first word) and
    ``contaminated`` (``n_hit`` is at least a twentieth of ``n_words``, and not 0).

    A null or empty text has no words; items without words are never found; repeated rows
    are judged alike. An existing column ``match`` is replaced, all others stay.
    """
    names = [name for name in docs.columns if name != "match"]
    plain = docs.select(*(F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(names)))
    empty = (F.lit(None).cast(kind).alias(f"found_{name}") for name, kind in (x.split(" ") for x in FOUND.split(", ")))
    marked = plain.select("*", *empty)
    text_at, previous = names.index(text_col), None
    for number, items in enumerate(blocks(benchmark, item_col, item_text_col)):
        if previous:  # one block at a time: end the earlier pass before the next begins
            marked = materialize(marked, previous)
        previous = f"{run_dir(docs.sparkSession, 'contamination')}/{number}"
        marked = marked.mapInArrow(_scan(items, text_at), marked.schema)
    if previous is None:
        marked = marked.mapInArrow(_scan(None, text_at), marked.schema)
    spans = F.coalesce("found_hit_spans", F.array().cast("array<int>"))
    # Spans are start, end, start, end: x - total, again and again, adds up their lengths.
    n_hit = F.aggregate(spans, F.lit(0), lambda total, x: x - total).cast("long")
    n_words = F.col("found_n_words")
    return marked.select(
        *(F.col(f"c{i}").alias(name) for i, name in enumerate(names)),
        F.struct(
            n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            F.coalesce("found_items", F.array().cast("array<string>")).alias("items"),
            F.coalesce("found_longest_match", F.lit(0)).alias("longest_match"),
            F.col("found_longest_item").alias("longest_item"),
            F.col("found_longest_at").alias("longest_at"),
            ((n_hit > 0) & (HIT_ONE_IN * n_hit >= n_words)).alias("contaminated"),
        ).alias("match"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns as they are."""
    row = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return mark_contaminated(row, benchmark).where(~F.col("match.contaminated")).select("row.*")
