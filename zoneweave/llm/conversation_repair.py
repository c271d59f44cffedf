"""The cheapest edits that give a damaged conversation an alternating structure again.

A sound conversation has an optional system turn, then user and assistant turns in
alternation, the last one by the assistant. A turn may be kept, given another role or
deleted, and empty turns may be inserted; each edit has a price. The cheapest way is found
by a Viterbi search over the role that comes last.

Every state keeps its cheapest way as a path in a tree of edits. Branches that no state
continues are cut off, and once all states continue one common ancestor, the edits up to it
are final: they leave the tree at once. So memory holds only the turns still undecided, not
the conversation. Ways of equal price are compared edit by edit back to where they part,
and the alphabetically first one stays.

Turns reach the search sorted, straight from Spark's shuffle. A conversation is a sequence,
and so is the checksum of its repaired text, so one task reads each one, turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from zoneweave.session import ship_with_udfs

ship_with_udfs(__name__)

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICES = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a truncated turn adds to the price of leaving it in.
TRUNCATED_PRICE = 5

#: The role that comes last so far, and the roles that may follow it, by their initials.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
GIVEN_ROLES = {"u": "user", "a": "assistant"}
#: Two insertions and a deletion lead from any state to where another one stands; a way that
#: costs more than that above the cheapest one can't win any more.
SLACK = 2 * PRICES[INSERT] + PRICES[DELETE]

_SPACE = " \t\n\r\x0b\x0c"
_BATCH_ROWS = 2000


class Edit:
    """One edit of a way, after the edits of ``before``; ``after`` holds those that continue it."""

    __slots__ = ("before", "kind", "role", "text", "cost", "depth", "after", "current")

    def __init__(self, before: Edit | None, kind: str, role: str | None, text: str | None, cost: int):
        self.before, self.kind, self.role, self.text, self.cost = before, kind, role, text, cost
        self.depth = before.depth + 1 if before else 0
        self.after: list[Edit] = []
        self.current = False


def _is_better(new: Edit, old: Edit | None) -> bool:
    """Whether ``new`` ends the cheaper way or, at equal cost, the alphabetically first one."""
    if old is None or new.cost != old.cost:
        return old is None or new.cost < old.cost
    a, b = [], []
    while new is not old:
        if new.depth >= old.depth:
            a.append(new.kind)
            new = new.before
        else:
            b.append(old.kind)
            old = old.before
    return a[::-1] < b[::-1]


class Repair:
    """The search over one conversation; both methods return the edits that became final."""

    def __init__(self) -> None:
        self.root = Edit(None, "", None, None, 0)
        self.ways = self._with_insertions({START: self.root})
        self._settle({})

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> list[Edit]:
        """Take the next turn into account."""
        ways: dict[int, Edit] = {}

        def offer(state: int, edit: Edit) -> None:
            if _is_better(edit, ways.get(state)):
                ways[state] = edit

        extra = TRUNCATED_PRICE if truncated else 0
        for state, way in self.ways.items():
            offer(state, Edit(way, DELETE, None, None, way.cost + PRICES[DELETE]))
            if must_go:
                continue
            for initial, following in FOLLOWS[state].items():
                if role[:1] == initial:
                    offer(following, Edit(way, KEEP, role, text, way.cost + PRICES[KEEP] + extra))
                if initial in GIVEN_ROLES:
                    offer(following, Edit(way, REROLE, GIVEN_ROLES[initial], text, way.cost + PRICES[REROLE] + extra))
        before, self.ways = self.ways, self._with_insertions(ways)
        self._settle(before)
        return self._final()

    def finish(self) -> tuple[list[Edit], int]:
        """The edits left when no turn follows, and the price of all edits."""
        best = self.ways[ASSISTANT]
        if START in self.ways and _is_better(self.ways[START], best):
            best = self.ways[START]
        left, edit = [], best
        while edit is not self.root:
            left.append(edit)
            edit = edit.before
        return left[::-1], best.cost

    def _with_insertions(self, ways: dict[int, Edit]) -> dict[int, Edit]:
        # No way gains from more than two insertions in a row, so each role is tried once.
        for initial, role in GIVEN_ROLES.items():
            for state in [state for state in ways if initial in FOLLOWS[state]]:
                way, following = ways[state], FOLLOWS[state][initial]
                edit = Edit(way, INSERT, role, "", way.cost + PRICES[INSERT])
                if _is_better(edit, ways.get(following)):
                    ways[following] = edit
        limit = min(way.cost for way in ways.values()) + SLACK
        return {state: way for state, way in ways.items() if way.cost <= limit}

    def _settle(self, before: dict[int, Edit]) -> None:
        """Hang the current ways into the tree and cut off those that none of them continues."""
        for way in before.values():
            way.current = False
        for way in self.ways.values():
            way.current = True
            while way.before and way not in way.before.after:
                way.before.after.append(way)
                way = way.before
        for way in before.values():
            while way.before and not way.after and not way.current and way in way.before.after:
                way.before.after.remove(way)
                way = way.before

    def _final(self) -> list[Edit]:
        final = []
        while len(self.root.after) == 1 and not self.root.current:
            self.root = self.root.after[0]
            self.root.before = None
            final.append(self.root)
        return final


class _Conversation:
    """What is counted while the turns of one conversation pass by."""

    def __init__(self, key, report: Callable[[object, Edit], None] | None = None):
        self.key, self.report, self.search = key, report, Repair()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.role = self.first = self.last = None
        self.audit, self.digest, self.any = [], hashlib.sha256(), False

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        said = text.rstrip(_SPACE)
        duplicate = bool(said) and repeated
        truncated = bool(said) and not repeated and said[-1] not in ".!?"
        self.blank += not said
        self.duplicate += duplicate
        self.truncated += truncated
        self._take(self.search.add(role, text, not said or duplicate, truncated))

    def _take(self, edits: list[Edit]) -> None:
        for edit in edits:
            self.audit.append(edit.kind)
            if edit.role is not None:
                self.digest.update(f"{chr(10) if self.any else ''}{edit.role}:{edit.text}".encode())
                self.any = True
            if self.report:
                self.report(self.key, edit)

    def close(self) -> tuple:
        edits, cost = self.search.finish()
        self._take(edits)
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.key, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, "".join(self.audit), self.digest.hexdigest())


def _conversations(batches: Iterator[pa.RecordBatch], report=None) -> Iterator[tuple | None]:
    """The summary of each conversation when it ends, and None after each batch."""
    now = None
    for batch in batches:
        for key, turn, role, text, repeated in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or key != now.key:
                if now:
                    yield now.close()
                now = _Conversation(key, report)
            now.add(turn, role, text, repeated)
        yield None
    if now:
        yield now.close()


def _packed(rows: list[tuple], names: list[str], key_type: pa.DataType) -> pa.RecordBatch:
    keys, *others = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(keys, key_type), *map(pa.array, others)], names)


def _ordered(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns of each conversation in one partition and in order, each with whether it repeats an earlier one."""
    rows = turns.select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    same = Window.partitionBy("conv", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("repeated", F.row_number().over(same) > 1)
    return rows.repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "role", "text", "repeated")


def audit_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                        role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the price and initials of its cheapest edits, and the repaired text's SHA-256.

    Turns are read in ascending order, those without a number first; turns of equal number by
    role and text. A turn without words is blank, one with the role and text of an earlier one
    a duplicate; both must go. One that does not end a sentence is truncated. A null role or
    text counts as empty, and turns without a conversation id form one conversation. ``gaps``
    counts the numbers missing between the first and the last turn, ``illegal`` the neighbours
    whose roles may not follow each other. Other columns are ignored.
    """
    rows = _ordered(turns, conv_col, turn_col, role_col, text_col)
    schema, key_type = StructType().add(conv_col, rows.schema["conv"].dataType), to_arrow_type(rows.schema["conv"].dataType)
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string").add("repaired_sha256", "string")

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for summary in _conversations(batches):
            if summary:
                found.append(summary)
            if len(found) >= _BATCH_ROWS:
                yield _packed(found, schema.names, key_type)
                found = []
        if found:
            yield _packed(found, schema.names, key_type)

    return rows.mapInArrow(audit, schema)


def repaired_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of the repaired conversations: conversation id, ``position`` from 0, ``edit``, ``role`` and ``text``.

    Takes the same rows as :func:`audit_conversations`. Deleted turns are left out, inserted
    ones have an empty text; a conversation of which nothing is left gives no row.
    """
    rows = _ordered(turns, conv_col, turn_col, role_col, text_col)
    schema = StructType().add(conv_col, rows.schema["conv"].dataType).add("position", "long")
    schema = schema.add("edit", "string").add("role", "string").add("text", "string")
    key_type = to_arrow_type(rows.schema["conv"].dataType)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, place = [], 0

        def report(key, edit: Edit) -> None:
            nonlocal place
            if edit.role is not None:
                left.append((key, place, edit.kind, edit.role, edit.text))
                place += 1

        for summary in _conversations(batches, report):
            if summary:
                place = 0
            if left and (summary is None or len(left) >= _BATCH_ROWS):
                yield _packed(left, schema.names, key_type)
                left.clear()
        if left:
            yield _packed(left, schema.names, key_type)

    return rows.mapInArrow(repair, schema)
