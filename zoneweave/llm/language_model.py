"""Word-pair language model with deleted interpolation, trained on and applied to a corpus.

The probability of a word mixes three estimates: how often it follows the word before it,
how often it occurs, and an even share for every word, known or not. How far to trust the
first depends on how often the word before it was seen, so each frequency bucket has
mixture weights of its own. Expectation-maximisation learns them on training tokens that
are deleted from the counts one at a time.

Counts grow with the corpus and are never gathered in one place. Documents are dealt into
blocks; a block asks for the totals of its distinct words and word pairs, one packed
message for each shard of the count table, and gets them back in the same order. What
crosses the network is one hash for each distinct pair of a block, not a row per token.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneweave.llm import arrays
from zoneweave.llm.arrays import U64
from zoneweave.session import materialize, run_dir, ship_with_udfs

ship_with_udfs(__name__, arrays.__name__)

BLOCK_DOCUMENTS = 2000
#: Context frequencies fall into buckets by powers of two.
BUCKETS = 40
#: The token that ends a text; it is also what the first word follows.
END = U64(0x5851F42D4C957F2D)


class Tokens(NamedTuple):
    """Tokens of a block of texts; ``words[word]`` and ``pairs[pair]`` give their hashes."""

    first: np.ndarray
    words: np.ndarray
    word: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray
    context: np.ndarray


class Mixture(NamedTuple):
    """What scoring needs besides counts: corpus totals and the weights of each bucket."""

    tokens: int
    distinct: int
    weights: np.ndarray


def read_tokens(texts: pa.ChunkedArray) -> Tokens:
    hashes, counts = [np.empty(0, U64)], [np.empty(0, np.int64)]
    for found in arrays.words(texts.combine_chunks(), arrays.SPACED, lower=True):
        hashes.append(found.hashes)
        counts.append(np.diff(found.first))
    ends = np.cumsum(np.concatenate(counts))
    tokens = np.insert(np.concatenate(hashes), ends, END)
    first = np.append(0, ends + np.arange(1, len(ends) + 1))
    before = np.append(END, tokens[:-1])
    words, word = np.unique(np.append(tokens, END), return_inverse=True)
    pairs, pair = np.unique(arrays.mix(before * U64(arrays.BASE) + tokens), return_inverse=True)
    return Tokens(first, words, word[:-1], pairs, pair, np.append(word[-1], word[:-1])[: len(tokens)])


def _requests(shard_bits: int) -> Callable[[pa.Table], pa.Table]:
    """For each shard: a block's distinct words and pairs there, and how often training texts hold them."""

    def ask(block: pa.Table) -> pa.Table:
        tokens = read_tokens(block.column("text"))
        learn = np.repeat(~np.array(block.column("held_out").to_pylist(), bool), np.diff(tokens.first))
        out = {"block": [], "shard": [], "words": [], "word_counts": [], "pairs": [], "pair_counts": []}
        edges = np.arange(1 << shard_bits, dtype=U64) << U64(64 - shard_bits)
        cuts = []
        for keys, use in ((tokens.words, tokens.word), (tokens.pairs, tokens.pair)):
            counts = np.bincount(use[learn], minlength=len(keys))
            cuts.append((keys, counts, np.append(np.searchsorted(keys, edges), len(keys))))
        for shard in range(1 << shard_bits):
            parts = [(keys[at[shard] : at[shard + 1]], counts[at[shard] : at[shard + 1]]) for keys, counts, at in cuts]
            if len(parts[0][0]) or len(parts[1][0]):
                out["block"].append(block.column("block")[0].as_py())
                out["shard"].append(shard)
                for name, (keys, counts) in zip(("word", "pair"), parts, strict=True):
                    out[f"{name}s"].append(arrays.pack(np.diff(keys, prepend=U64(0))))
                    out[f"{name}_counts"].append(arrays.pack(counts))
        return pa.table(out)

    return ask


def _totals(shard: pa.Table) -> pa.Table:
    """Add up a shard's counts and answer each block in the order in which it asked."""
    out = {"block": shard.column("block")}
    for name in ("word", "pair"):
        asked = [np.cumsum(arrays.unpack(x), dtype=U64) for x in shard.column(f"{name}s").to_pylist()]
        counts = np.concatenate([arrays.unpack(x) for x in shard.column(f"{name}_counts").to_pylist()])
        keys, use = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(use, counts, len(keys)).astype(np.int64)
        out[f"{name}_totals"] = [arrays.pack(x) for x in np.split(totals[use], np.cumsum([len(x) for x in asked])[:-1])]
        if name == "word":
            rest = [0] * (len(asked) - 1)
            out |= {"shard": shard.column("shard"), "tokens": [int(totals.sum()), *rest], "distinct": [int((totals > 0).sum()), *rest]}
    return pa.table(out).select(["block", "shard", "word_totals", "pair_totals", "tokens", "distinct"])


def _counts(tokens: Tokens, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training counts of each token, of its pair with the one before, and of that one."""
    answers = answers.sort_by("shard")
    words, pairs = (
        np.concatenate([arrays.unpack(x) for x in answers.column(f"{name}_totals").to_pylist()]).astype(np.float64)
        for name in ("word", "pair")
    )
    return words[tokens.word], pairs[tokens.pair], words[tokens.context]


def bucket(context: np.ndarray) -> np.ndarray:
    """0 for unseen contexts, else one more than the power of two below their count."""
    return np.minimum(np.frexp(np.maximum(context, 0))[1], BUCKETS - 1)


def _estimates(word, pair, context, tokens: int, distinct: int) -> np.ndarray:
    """The three estimates of each token's probability, one column each."""
    return np.column_stack([pair / np.maximum(context, 1), word / max(tokens, 1), np.full(len(word), 1 / (distinct + 1))])


def _deleted(tokens_total: int, distinct: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A histogram of training tokens by bucket and, in half powers of two, by how their
    estimates compare once the token itself is deleted from the counts."""

    def gather(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = read_tokens(block.column("text"))
        learn = np.repeat(~np.array(block.column("held_out").to_pylist(), bool), np.diff(tokens.first))
        word, pair, context = (x[learn] - 1 for x in _counts(tokens, answers))
        estimates = _estimates(word, pair, context, tokens_total - 1, distinct)
        with np.errstate(divide="ignore"):
            ratios = np.maximum(np.rint(2 * np.log2(estimates[:, :2] / estimates[:, 2:])), -1000).astype(np.int64)
        cells, counts = np.unique(np.column_stack([bucket(context), ratios]), axis=0, return_counts=True)
        return pa.table({"bucket": cells[:, 0], "pair": cells[:, 1], "word": cells[:, 2], "n": counts})

    return gather


def mixture_weights(cells: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weights of the three estimates for each bucket, from rows of bucket, ratios and counts.

    Each estimate starts with, and keeps, one imagined token, so no weight becomes 0.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    which, n = cells[:, 0].astype(int), cells[:, 3:]
    estimates = np.column_stack([np.where(cells[:, 1:3] > -1000, 2.0 ** (cells[:, 1:3] / 2), 0), np.ones(len(cells))])
    for _ in range(rounds):
        shares = weights[which] * estimates
        shares *= n / shares.sum(axis=1, keepdims=True)
        weights = np.ones((BUCKETS, 3))
        np.add.at(weights, which, shares)
        weights /= weights.sum(axis=1, keepdims=True)
    weights[0, 0] = 0  # nothing is known of what follows an unseen word
    return weights / weights.sum(axis=1, keepdims=True)


def _score(model: Mixture) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = read_tokens(block.column("text"))
        word, pair, context = _counts(tokens, answers)
        mixed = (model.weights[bucket(context)] * _estimates(word, pair, context, model.tokens, model.distinct)).sum(axis=1)
        plain = np.log10((word + 1) / (model.tokens + model.distinct + 1))
        return pa.table(
            {
                "id": block.column("id"),
                "held_out": block.column("held_out"),
                "n_tokens": np.diff(tokens.first),
                "n_known": np.add.reduceat((word > 0).astype(np.int64), tokens.first[:-1]),
                "base_score": np.add.reduceat(plain, tokens.first[:-1]),
                "score": np.add.reduceat(np.log10(mixed), tokens.first[:-1]),
            }
        )

    return score


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    training texts hold), ``train_tokens``, ``base_score`` (add-one word frequencies) and
    ``score`` (this model), both log10 probabilities of the whole text.

    The model learns from rows whose ``held_out`` is false; null counts as true. A null or
    empty text is its end token alone. Repeated rows count each time. Without training
    rows every word has the same even share. Other columns are ignored.
    """
    folder = run_dir(docs.sparkSession, "language-model")
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out")
    )
    n_blocks = docs.count() // BLOCK_DOCUMENTS + 1
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)))
    shard_bits = max(1, (n_blocks - 1).bit_length())

    asked = texts.groupBy("block").applyInArrow(
        _requests(shard_bits), "block long, shard long, words binary, word_counts binary, pairs binary, pair_counts binary"
    )
    answers = asked.groupBy("shard").applyInArrow(
        _totals, "block long, shard long, word_totals binary, pair_totals binary, tokens long, distinct long"
    )
    answers = materialize(answers, f"{folder}/counts")
    tokens, distinct = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    answers = answers.drop("tokens", "distinct")

    cells = texts.groupBy("block").cogroup(answers.groupBy("block"))
    cells = cells.applyInArrow(_deleted(tokens, distinct), "bucket long, pair long, word long, n long")
    # A few thousand rows at any size: buckets and ratios are bounded.
    rows = cells.groupBy("bucket", "pair", "word").agg(F.sum("n")).collect()
    weights = mixture_weights(np.array(rows, np.float64).reshape(-1, 4))

    scored = texts.groupBy("block").cogroup(answers.groupBy("block"))
    kind = texts.schema["id"].dataType.simpleString()
    scored = scored.applyInArrow(
        _score(Mixture(tokens, distinct, weights)),
        f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
