"""Verdicts on URLs from rules, and from the words of their hosts and paths where no rule fits.

Host names run words together. Word frequencies from a text corpus tell where to cut them:
the most likely sequence of words is found by dynamic programming over each distinct name.
A multinomial naive Bayes classifier then scores the words. It learns from the URLs that
rules decide and from a short list of words that unwanted sites use. Words that rules
themselves match are left out, as they would only repeat the rules.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneweave.session import materialize, run_dir, ship_with_udfs

ship_with_udfs(__name__)

LONGEST_WORD = 20
#: Words that speak for blocking, each as if seen so many times in blocked URLs.
UNWANTED = (
    "adult bet bonus casino cheap cialis click crack dating escort farm free gambling hack hentai jackpot keygen loan "
    "lottery nude payday pharma pills poker porn prize replica sex slots spam torrent viagra warez webcam win xxx"
).split()
UNWANTED_COUNT = 20


class Rule(NamedTuple):
    """Fits a host and its subdomains where the path begins with ``path``."""

    verdict: str
    host: str
    path: str


def parts(url: Column) -> tuple[Column, Column]:
    """Host and path as they stand in a URL, the host in lower case; empty if it has no ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, upper, lower), path


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = found.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
    return found.otherwise(None)


def word_counts(texts: DataFrame, text_col: str) -> DataFrame:
    """``word`` and ``n`` for all runs of a to z in texts, markup aside."""
    plain = F.regexp_replace(F.lower(F.col(text_col).cast("string")), "<[^>]*>|[^a-z]+", " ")
    words = texts.select(F.explode(F.split(plain, " ")).alias("word"))
    return words.where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n"))


def split_name(name: str, known: list, total: int) -> list[str]:
    """The most likely words that make up a name; ``known`` lists words and their counts.

    An unknown word is possible, but ten times less likely with each letter.
    """
    scores = {word: math.log(n / total) for word, n in known or ()}
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            max(
                (best[start][0] + scores.get(name[start:end], -math.log(total) - (end - start) * math.log(10)), start)
                for start in range(max(0, end - LONGEST_WORD), end)
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name`` and its ``words`` for distinct names of the letters a to z."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] + 1
    ends = F.expr(f"sequence(1, least({LONGEST_WORD}, length(name) - start + 1))")
    pieces = names.select("name", F.explode(F.expr("sequence(1, length(name))")).alias("start"))
    pieces = pieces.select("name", "start", F.explode(ends).alias("size")).select("name", F.expr("substr(name, start, size)").alias("word"))
    known = pieces.distinct().join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))
    split = F.udf(lambda name, known: split_name(name, known, total), "array<string>", useArrow=True)
    return names.join(known, "name", "left").select("name", split("name", "known").alias("words"))


def judge_urls(
    pages: DataFrame, rules: list[Rule], texts: DataFrame, text_col: str, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, the ``rule`` that fits best (or
    null), ``verdict`` (``allow`` or ``block``) and ``score``, the log odds of blocking.

    Words are learned from ``texts``. A null URL, and one without ``://``, has an empty host
    and path, fits no rule and is allowed, as is any URL whose words say nothing. Repeated
    rows are judged alike. Both verdicts start even, however many URLs rules block.
    """
    folder = run_dir(pages.sparkSession, "urls")
    host, path = parts(F.col(url_col).cast("string"))
    judged = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("by_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    judged = materialize(judged.withColumn("row", F.monotonically_increasing_id()), f"{folder}/rules")

    ruled = sorted({word for rule in rules for word in f"{rule.host}/{rule.path}".replace(".", "/").split("/") if word})
    name = F.explode(F.split(F.regexp_replace(F.lower(F.concat_ws("/", "host", "path")), "[^a-z]+", " "), " "))
    used = judged.select("row", F.col("by_rule.verdict").alias("verdict"), name.alias("name"))
    used = used.where((F.col("name") != "") & ~F.col("name").isin(ruled))

    def seen(verdict: str) -> Column:
        return F.count(F.when(F.col("verdict") == verdict, 1)).alias(verdict)

    names = materialize(used.groupBy("name").agg(seen("allow"), seen("block")), f"{folder}/names")
    words = materialize(segment(names.select("name"), word_counts(texts, text_col)), f"{folder}/words")
    uses = names.join(words, "name").select("name", "allow", "block", F.explode("words").alias("word"))
    listed = F.when(F.col("word").isin(UNWANTED), UNWANTED_COUNT).otherwise(0)
    learned = uses.groupBy("word").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    learned = materialize(learned.select("word", "allow", (F.col("block") + listed).alias("block")), f"{folder}/learned")

    allow, block, distinct = learned.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("allow", "block")), F.count("*")).first()
    odds = F.log((F.col("block") + 1) / (block + distinct + 1)) - F.log((F.col("allow") + 1) / (allow + distinct + 1))
    weights = uses.select("name", "word").join(learned.select("word", odds.alias("odds")), "word")
    weights = weights.groupBy("name").agg(F.sum("odds").alias("odds"))
    scores = used.select("row", "name").join(weights, "name").groupBy("row").agg(F.sum("odds").alias("odds"))

    score = F.coalesce("odds", F.lit(0.0))
    return judged.join(scores, "row", "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", F.when(score > 0, "block").otherwise("allow")).alias("verdict"),
        score.alias("score"),
    )
