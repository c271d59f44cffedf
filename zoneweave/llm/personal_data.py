"""Personal data in documents, found by labelers that vote and a classifier that learns from them.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone numbers; what
they find always counts. Looser patterns propose further spans. Four labelers vote on
every span: its exact form, its inner logic (check digits, ranges), word lists, and the
words before it. Expectation-maximisation estimates how reliable each labeler is for each
kind, without labelled data, and a logistic regression trained on the resulting
probabilities decides on the proposed spans, also from features on which no labeler votes.

Spans with equal votes and features get equal verdicts, so only the counts of those
patterns, a few thousand at any size of the corpus, reach Spark's driver.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneweave.session import materialize, run_dir, ship_with_udfs

ship_with_udfs(__name__)

KINDS = ("email", "ip", "card", "phone", "name")

EMAIL_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

LOOSE = {
    "email": re.compile(
        r"\b[A-Za-z0-9._%+-]{1,64}(?: ?[\[(]?@[\])]? ?| ?[\[(]at[\])] ?| at )[A-Za-z0-9-]{1,63}(?: ?[\[(]?(?:dot|\.)[\])]? ?[A-Za-z0-9-]{2,63}){1,4}\b"
    ),
    "phone": re.compile(r"(?<![\w.+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])"),
    "name": re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof|[Nn]ame is|[Cc]ontact|Dear)[.:]? ([A-Z][a-z]{1,20}(?: [A-Z][a-z]{1,20})?)\b"),
}
#: Top-level domains, given names and card number beginnings that speak for a span.
DOMAINS = frozenset("com org net edu gov int de fr es uk it nl ch at eu us ca jp cn br in au io info biz".split())
GIVEN_NAMES = frozenset(
    "James Mary John Patricia Robert Jennifer Michael Linda David Elizabeth William Barbara Richard Susan Joseph Jessica "
    "Thomas Sarah Karen Daniel Nancy Anna Maria Peter Paul Laura Julia Martin Pierre Marie Jean Carlos Ana Luis Hans".split()
)
CARD_STARTS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "35", "36", "30")
#: Words before a span that speak for its kind, and words that speak against any.
HINTS = {
    "email": ("mail", "contact", "write", "reach"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "pay"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "contact"),
    "name": ("name", "dear", "contact"),
}
AGAINST = ("version", "isbn", "order", "invoice", "serial", "figure", "table", "page")
LABELERS = 4


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap; each ``@`` is looked at once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in EMAIL_LOCAL:
            start -= 1
        host = EMAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Kind, start and end of everything that the strict patterns find, kind by kind."""
    for start, end in emails(text):
        yield 0, start, end
    if not re.search("[0-9]", text):
        return
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in match[0].split(".")):
            yield 1, *match.span()
    for match in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0]) if match.end() - match.start() < 40 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield 2, *match.span()
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(x.isdigit() for x in match[0]) <= 15:
            yield 3, *match.span()


def loose_spans(text: str) -> Iterator[tuple[int, int, int]]:
    if "@" in text or re.search(r"\bat\b", text):
        yield from ((0, *match.span()) for match in LOOSE["email"].finditer(text))
    if re.search("[0-9]{4}", text):
        yield from ((3, *match.span()) for match in LOOSE["phone"].finditer(text))
        for match in CARD.finditer(text):
            if 15 <= match.end() - match.start() < 24:
                yield 2, *match.span()
    yield from ((4, *match.span(1)) for match in LOOSE["name"].finditer(text))


def votes(text: str, kind: int, start: int, end: int, strict: bool) -> tuple[int, ...]:
    """Each labeler's vote on a span: 0 against, 1 undecided, 2 for."""
    span, digits = text[start:end], [x for x in text[start:end] if x in "0123456789"]
    before = text[max(0, start - 40) : start].lower()
    if kind == 0:
        # A full stop before a space ends a sentence more often than a part of an address.
        logic = 2 if span.count("@") == 1 else 0 if ". " in span else 1
        listed = 2 if re.split(r"[^a-z]+", span.lower())[-1] in DOMAINS else 0
    elif kind == 1:
        logic, listed = 0 if span.startswith("0") else 2, 2 if span.startswith(("10.", "192.168.", "172.")) else 1
    elif kind == 2:
        logic, listed = 2 if luhn("".join(digits)) else 0, 2 if "".join(digits).startswith(CARD_STARTS) else 0
    elif kind == 3:
        logic, listed = 2 if 9 <= len(digits) <= 15 else 0, 2 if digits[0] in "123456789" else 0
    else:
        logic, listed = 2 if " " in span else 1, 2 if span.split(" ")[0] in GIVEN_NAMES else 0
    hint = 2 if any(x in before for x in HINTS[KINDS[kind]]) else 0 if any(x in before for x in AGAINST) else 1
    return 2 if strict else 1, logic, listed, hint


def pattern(text: str, kind: int, start: int, end: int, strict: bool) -> int:
    """Kind, votes and further features of a span in one number."""
    code = kind
    for vote in votes(text, kind, start, end, strict):
        code = 3 * code + vote
    edges = (text[start - 1 : start] or " ").isspace(), (text[end : end + 1] or " ") in " \n\t.,;:!?)"
    return 8 * code + 4 * edges[0] + 2 * edges[1] + (end - start > 16)


def apart_from(spans: Iterable[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test of whether a span overlaps none of ``spans``, in logarithmic time."""
    ordered = sorted(spans)
    starts, reach = [start for start, _ in ordered], list(accumulate((end for _, end in ordered), max))

    def apart(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or reach[before - 1] <= start

    return apart


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct({"kind": pa.int32(), "start": pa.int32(), "end": pa.int32(), "pattern": pa.int32(), "base": pa.bool_()})
    for batch in batches:
        rows = []
        for text in batch.column(1).to_pylist():
            text = text or ""
            base = list(base_spans(text))
            found = [(*x, pattern(text, *x, True), True) for x in base]
            apart = apart_from(x[1:] for x in base)
            for kind, start, end in sorted(loose_spans(text), key=lambda x: x[1:]):
                if apart(start, end):
                    found.append((kind, start, end, pattern(text, kind, start, end, False), False))
            rows.append([dict(zip(("kind", "start", "end", "pattern", "base"), x, strict=True)) for x in found])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["id", "spans"])


def _votes_of(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    code = patterns // 8
    columns = np.column_stack([code // 3 ** (LABELERS - 1 - i) % 3 for i in range(LABELERS)])
    return code // 3**LABELERS, columns


def label_probabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely spans of each pattern are personal data, given all labelers' estimated reliabilities."""
    kind, cast = _votes_of(patterns)
    likely = np.clip(0.5 + (cast - 1).sum(axis=1) / (2 * LABELERS), 0.05, 0.95)
    for _ in range(rounds):
        scores = np.zeros((2, len(patterns)))
        for side, weight in enumerate((counts * (1 - likely), counts * likely)):
            totals = np.ones(len(KINDS))
            np.add.at(totals, kind, weight)
            scores[side] = np.log(totals[kind])
            for labeler in range(LABELERS):
                # One imagined vote each, and three that are right, keep rare kinds sensible.
                table = np.ones((len(KINDS), 3)) + np.array([[3, 0, 0], [0, 0, 3]])[side]
                np.add.at(table, (kind, cast[:, labeler]), weight)
                scores[side] += np.log((table / table.sum(axis=1, keepdims=True))[kind, cast[:, labeler]])
        likely = 1 / (1 + np.exp(np.clip(scores[0] - scores[1], -50, 50)))
    return likely


def classify(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each pattern is personal data: a logistic regression trained on the estimated labels."""
    kind, cast = _votes_of(patterns)
    columns = [np.eye(len(KINDS))[kind], (cast == 2).astype(float), (cast == 0).astype(float)]
    features = np.column_stack([*columns, *(patterns >> bit & 1 for bit in range(3))])
    labels, weights = label_probabilities(patterns, counts), np.zeros(features.shape[1])
    for _ in range(25):  # Newton's method with a slight pull towards 0
        guess = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (labels - guess)) - weights
        curve = (features * (counts * guess * (1 - guess))[:, None]).T @ features + np.eye(len(weights))
        weights += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return features @ weights > 0


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, an array of ``kind``, ``start``, ``end`` and ``base``.

    Places count code points from 0, the end exclusive. ``base`` marks what the strict
    patterns find. Spans are sorted by kind in the order of ``KINDS``, then by start. Null
    and empty texts have none; equal texts have equal spans; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(_find, f"id {kind}, spans array<struct<kind: int, start: int, end: int, pattern: int, base: boolean>>")
    found = materialize(found, f"{run_dir(docs.sparkSession, 'personal-data')}/spans")
    counts = found.select(F.explode("spans").alias("s")).groupBy("s.pattern").count().orderBy("pattern").collect()
    patterns = np.array([row.pattern for row in counts], np.int64)
    good = patterns[classify(patterns, np.array([row["count"] for row in counts], float))].tolist() if counts else []
    accepted = F.filter("spans", lambda s: s["base"] | s["pattern"].isin(good))
    named = F.transform(
        F.sort_array(accepted),
        lambda s: F.struct(
            F.get(F.array(*map(F.lit, KINDS)), s["kind"]).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            s["base"].alias("base"),
        ),
    )
    return found.select(F.col("id").alias(id_col), named.alias("spans"))
