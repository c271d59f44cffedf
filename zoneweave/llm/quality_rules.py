"""Quality rules for documents, checked in the order that rejects most for the least work.

Each rule is a Spark expression over the text. On a small sample the cascade measures how
long every rule takes and how much it rejects, and then checks the rules one after the
other by rejections per cost. A text that fails a rule is not put through the later ones.
The order changes the time a run takes, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How many rows each rule is timed on. They set the order only.
SAMPLE_ROWS = 200


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _without(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def n_words(text: Column) -> Column:
    """Words, separated by spaces and the control characters 0x09 to 0x0D."""
    trimmed = _without(text, r"^[\x20\x09-\x0D]+")
    return F.length(F.regexp_replace(trimmed, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x"))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def n_repeat_words(text: Column) -> Column:
    """Words inside runs of three words that the text holds twice or more, the first included."""

    def covered(runs: Column) -> Column:
        places = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))

        def repeated(places: Column) -> Column:
            found = F.filter(
                places,
                lambda x, i: F.coalesce(x["run"] == F.get(places, i - 1)["run"], F.lit(False))
                | F.coalesce(x["run"] == F.get(places, i + 1)["run"], F.lit(False)),
            )
            return F.aggregate(
                F.sort_array(F.transform(found, lambda x: x["at"])),
                F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
                lambda done, at: F.struct(at.alias("last"), (done["n"] + F.least(F.lit(3), at - done["last"])).alias("n")),
                lambda done: done["n"],
            )

        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(let(places, repeated))

    def runs(words: Column) -> Column:
        return F.transform(
            F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
        )

    spaced = F.split(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), " ")
    hashes = F.transform(F.array_remove(spaced, ""), lambda word: F.xxhash64(word))
    return let(let(hashes, runs), covered)


MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": n_words,
    "word_chars": lambda text: F.length(_without(text, r"[\x20\x09-\x0D]+")),
    "n_symbols": lambda text: F.length(text) - F.length(_without(text, "[#*$%&|<>]+")),
    "n_capitals": lambda text: F.length(text) - F.length(_without(text, "[A-Z]+")),
    "n_lines": lambda text: F.size(_lines(text)),
    "n_dup_lines": lambda text: let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))),
    "n_repeat_words": n_repeat_words,
}


class Rule(NamedTuple):
    """``rejects`` gets the named measures and is true of texts that fail."""

    name: str
    measures: Sequence[str]
    rejects: Callable[..., Column]


#: Texts that fail one of these fail whatever else is asked of them.
BASE_RULES = (
    Rule("few words", ["n_words"], lambda n: n < 50),
    Rule("repeated passages", ["n_repeat_words", "n_words"], lambda repeated, n: 100 * repeated > 50 * n),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", ["n_symbols", "n_words"], lambda symbols, n: 10 * symbols > 3 * n),
    Rule("repeated lines", ["n_dup_lines", "n_lines"], lambda repeated, n: 2 * repeated > n),
    Rule("word length", ["word_chars", "n_words"], lambda chars, n: (chars < 2 * n) | (chars > 20 * n)),
    Rule("capitals", ["n_capitals", "word_chars"], lambda capitals, chars: 2 * capitals > chars),
)


def measure(text_col: str, name: str) -> Column:
    """A measure of a text as a long; a null text counts as empty."""
    return MEASURES[name](F.coalesce(F.col(text_col).cast("string"), F.lit(""))).cast("long")


def order_rules(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> list[Rule]:
    """``rules`` by rejections per second on the first rows that Spark finds, best first."""

    def timed(rejects: Column) -> tuple[float, int]:
        began = time.perf_counter()
        verdicts = docs.select(rejects.alias("rejects")).limit(SAMPLE_ROWS).collect()
        return time.perf_counter() - began, sum(row.rejects for row in verdicts)

    reading = F.length(F.coalesce(F.col(text_col).cast("string"), F.lit(""))) < 0
    timed(reading)
    fixed, _ = timed(reading)
    worth = {}
    for rule in rules:
        seconds, rejected = timed(rule.rejects(*(measure(text_col, name) for name in rule.measures)))
        worth[rule.name] = (rejected + 1) / max(seconds - fixed, 1e-3)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def passes(rules: Sequence[Rule], text_col: str = "text", measured: Sequence[str] = ()) -> Column:
    """True if no rule rejects the text, checked in the order given and only as far as needed.

    ``measured`` names measures that already stand in columns of that name.
    """
    verdict = F
    for rule in rules:
        values = (F.col(name) if name in measured else measure(text_col, name) for name in rule.measures)
        verdict = verdict.when(rule.rejects(*values), False)
    return verdict.otherwise(True)


def keep_good_documents(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with their columns as they are.

    Null and empty texts fail, as they have no words. Equal texts get equal verdicts, and an
    empty table stays empty.
    """
    return docs.where(passes(order_rules(docs, text_col, rules), text_col))
