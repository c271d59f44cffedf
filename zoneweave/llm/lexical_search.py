"""Ranks documents for text queries by the words they share, scoring equal documents only once.

Only the words of the queries can score, so a document is reduced to its bag: how often it
holds each of them. Documents with equal bags and equal length measure get equal scores.
Copies, pages made from one template and short texts thus fall into few classes. Spark
groups documents by the whole bag, which verifies what the hashes of its aggregate propose.
Each class is scored once, every task keeps the best classes per query, and only those are
expanded to their documents, the smallest ids first.

Queries are taken in blocks of bounded size, which the tasks hold in memory. The scores are
integers: word weights are made from document counts once, and divisions round down.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from zoneweave.llm import arrays
from zoneweave.session import materialize, run_dir, ship_with_udfs

ship_with_udfs(__name__, arrays.__name__)

BEST = 10
#: Queries are handled in blocks of about this many bytes of text; one longer text makes one block.
BLOCK_BYTES = 4 << 20
#: How many products of word and query are added up at a time, into no more sums than that.
_PRODUCTS = 1 << 22
#: Sums of whole numbers are exact in floating point below this.
_EXACT = 1 << 53


def _bags(vocabulary: np.ndarray):
    """Turns texts into their number of words and their bag: word number and count packed into one long."""

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in arrays.words(batch.column(1), arrays.ALPHANUMERIC, lower=True):
                word = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
                known = vocabulary[word] == found.hashes
                row = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
                pairs, counts = np.unique((row[known] << 32) + word[known], return_counts=True)
                packed = ((pairs & 0xFFFFFFFF) << 32) + counts
                first = np.searchsorted(pairs >> 32, np.arange(len(found.first)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[found.rows], pa.array(np.diff(found.first)), arrays.lists(packed, first)], ["id", "n", "bag"]
                )

    return bags


def word_weight(documents: int, holding: int) -> int:
    """The weight of a word that ``holding`` of all ``documents`` with words hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class _Queries:
    """The words of a block of queries, and for each word the queries that hold it."""

    def __init__(self, rows: list[Row]):
        self.ids = [row.id for row in rows]
        found = list(arrays.words(pa.array([row.text for row in rows], pa.large_string()), arrays.ALPHANUMERIC, lower=True))
        hashes = np.concatenate([part.hashes for part in found])
        query = np.repeat(np.arange(len(rows)), np.concatenate([np.diff(part.first) for part in found]))
        self.vocabulary, word = np.unique(hashes, return_inverse=True)
        pairs, self.times = np.unique((word.astype(np.int64) << 32) + query, return_counts=True)
        self.query = pairs & 0xFFFFFFFF
        self.first = np.searchsorted(pairs >> 32, np.arange(len(self.vocabulary) + 1))

    def best_classes(self, weights: np.ndarray):
        """Scores classes (id, length measure, bag) and keeps each query's best ones of a task."""
        query, first = self.query, self.first
        worth = self.times * np.repeat(weights, np.diff(first))
        # The share of a word is below a million.
        exact = np.bincount(query, worth).max(initial=0) * 10**6 < _EXACT
        n_queries = len(self.ids)

        def scores(label: np.ndarray, word: np.ndarray, share: np.ndarray, size: int) -> np.ndarray:
            spread = first[word + 1] - first[word]
            at = np.repeat(first[word] - np.cumsum(spread) + spread, spread) + np.arange(spread.sum())
            cell, product = np.repeat(label, spread) * n_queries + query[at], np.repeat(share, spread) * worth[at]
            if exact:
                return np.bincount(cell, product, size * n_queries).astype(np.int64)
            total = np.zeros(size * n_queries, np.int64)
            np.add.at(total, cell, product)
            return total

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kept = np.zeros((3, 0), np.int64)
            for batch in batches:
                ids, measure = (batch.column(i).to_numpy() for i in (0, 1))
                offsets = batch.column(2).offsets.to_numpy()
                packed = batch.column(2).values.to_numpy()[offsets[0] : offsets[-1]]
                word, count = packed >> 32, packed & 0xFFFFFFFF
                label = np.repeat(np.arange(len(ids)), np.diff(offsets))
                share = 10**9 * count // (1000 * count + 8 * measure[label])
                ends = np.cumsum(np.append(0, first[word + 1] - first[word]))[offsets - offsets[0]]
                begin = 0
                while begin < len(ids):
                    end = min(int(np.searchsorted(ends, ends[begin] + _PRODUCTS, "right")) - 1, begin + _PRODUCTS // n_queries)
                    end = max(end, begin + 1)
                    part = slice(offsets[begin] - offsets[0], offsets[end] - offsets[0])
                    total = scores(label[part] - begin, word[part], share[part], end - begin)
                    hit = np.flatnonzero(total)
                    found = np.stack([hit % n_queries, total[hit], ids[begin + hit // n_queries]])
                    kept = np.concatenate([kept, found], axis=1)
                    kept = kept[:, np.lexsort((kept[2], -kept[1], kept[0]))]
                    kept = kept[:, np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0]) < BEST]
                    begin = end
            yield pa.RecordBatch.from_arrays([pa.array(values) for values in kept], ["query", "score", "class"])

        return best


def _blocks(queries: DataFrame) -> Iterator[list[Row]]:
    """The queries in blocks of bounded size, one after the other."""
    size = F.sum(F.octet_length("text")).over(Window.orderBy("id"))
    placed = queries.select("id", "text", F.floor(size / BLOCK_BYTES).alias("block"))
    for row in placed.select("block").distinct().orderBy("block").collect():
        yield placed.where(F.col("block") == row.block).select("id", "text").collect()


def best_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``BEST`` highest-scoring documents of each query: its id, ``rank`` from 1, document id and ``score``.

    Equal scores are ranked by ascending document id. Words are runs of digits, letters and
    characters beyond ASCII; case counts only there. Null and empty texts have no words: such
    documents are never found and don't count, such queries find nothing. A document without
    an id counts but is not returned. Of queries that repeat an id the alphabetically first
    text is taken. Ids of documents are whole numbers. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "lexical-search")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.groupBy(F.col(query_id_col).alias("id")).agg(F.min(F.col(query_text_col).cast("string")).alias("text"))
    query_type = asked.schema["id"].dataType.simpleString()
    found = []
    for number, rows in enumerate(_blocks(asked.where("id IS NOT NULL AND text IS NOT NULL"))):
        block = _Queries(rows)
        if len(block.vocabulary):
            names = spark.createDataFrame(list(enumerate(block.ids)), f"query long, item {query_type}")
            found.append(_search(texts, block, names, f"{folder}/{number}"))
    if not found:
        found.append(spark.createDataFrame([], f"item {query_type}, rank int, id long, score long"))
    return reduce(DataFrame.union, found).toDF(query_id_col, "rank", id_col, "score")


def _search(texts: DataFrame, block: _Queries, names: DataFrame, folder: str) -> DataFrame:
    spark = texts.sparkSession
    bags = materialize(texts.mapInArrow(_bags(block.vocabulary), "id long, n long, bag array<long>"), f"{folder}/bags")
    documents, words = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = bags.select(F.explode("bag").alias("word")).groupBy(F.shiftright("word", 32).alias("word")).count()
    holding = {row.word: row["count"] for row in held.collect()}
    weights = np.array([word_weight(documents, holding.get(i, 0)) for i in range(len(block.vocabulary))], np.int64)

    # A decimal, since the product of length and document count can exceed 64 bits.
    measure = F.expr(f"25 + (75 * CAST(n AS DECIMAL(20, 0)) * {documents}) DIV {words}")
    measured = bags.where("id IS NOT NULL AND size(bag) > 0").select("id", measure.alias("m"), "bag")
    classes = materialize(measured.groupBy("m", "bag").agg(F.min("id").alias("class")), f"{folder}/classes")
    best = classes.select("class", "m", "bag").mapInArrow(block.best_classes(weights), "query long, score long, class long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "class")
    best = materialize(best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= BEST), f"{folder}/best")

    winners = classes.join(best.select("class").distinct(), "class", "left_semi")
    members = measured.join(winners, ["m", "bag"]).select("class", "id")
    members = members.withColumn("place", F.row_number().over(Window.partitionBy("class").orderBy("id"))).where(F.col("place") <= BEST)
    ranked = best.drop("place").join(members.drop("place"), "class")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
    return ranked.join(names, "query").select("item", "rank", "id", "score")
