"""Fingerprint links, lexical search and conversation repair against plain brute-force versions."""

import collections
import functools
import hashlib
import math
import random
import re

import pytest
import xxhash

from zoneweave.llm import conversation_repair, fingerprints, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_brute_force(monkeypatch):
    monkeypatch.setattr(fingerprints, "PIECE_BYTES", 7)  # words and runs cross the pieces
    draw = random.Random(2)
    for text in ["", " \n", "One", "one Two", "É é x y"] + ["".join(draw.choices("aBcdÉ \t\n", k=draw.randint(1, 200))) for _ in range(300)]:
        assert fingerprints.fingerprint(text.encode()) == brute_fingerprint(text)


def brute_components(marks: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in marks}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in marks:
        for j in marks:
            if i < j and (marks[i] ^ marks[j]).bit_count() <= 3:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in marks}


@pytest.mark.parametrize("few", [1, 256])
def test_fingerprint_components_match_brute_force(spark, monkeypatch, few):
    """Also when every index entry counts as crowded."""
    monkeypatch.setattr(fingerprints, "FEW", few)
    draw = random.Random(4)
    original = [draw.choice("abcdefghij") * draw.randint(1, 3) for _ in range(150)]
    texts = [(i, None if i == 7 else "" if i == 8 else " ".join(draw.choices("abcdefghij", k=9))) for i in range(20)]
    for i in range(20, 90):
        changed = list(original)
        for at in draw.sample(range(150), draw.randint(0, 6)):
            changed[at] = "edit"
        texts.append((i, " ".join(changed)))
    docs = spark.createDataFrame([*texts, (None, "alone here")], "doc_id long, text string").selectExpr("*", "'x' AS mark", "'y' AS id")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.fingerprint_components(docs).collect()}
    marks = {i: brute_fingerprint(text or "") for i, text in texts}
    wanted = brute_components(marks)
    assert len(set(wanted.values())) < len(wanted) - 30
    assert found.pop(None)[1] is None
    assert found == {i: (f"{marks[i]:016x}", wanted[i]) for i in marks}
    assert fingerprints.fingerprint_components(docs.limit(0)).count() == 0


def brute_search(docs, items):
    terms = {i: collections.Counter(TERM.findall((text or "").translate(LOWER))) for i, text in docs}
    lengths = {i: bag.total() for i, bag in terms.items() if bag}
    n_docs, total = len(lengths), sum(lengths.values())
    holding = collections.Counter(t for bag in terms.values() for t in bag)
    for item, text in items:
        scores = []
        for i, n in lengths.items():
            m = 100 - 75 + 75 * n * n_docs // total
            score = 0
            for t in TERM.findall((text or "").translate(LOWER)):
                tf, w = terms[i][t], math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                score += w * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scores)[:10], 1):
            yield item, rank, i, -score


@pytest.mark.parametrize("block, exact", [(1 << 22, 1 << 53), (40, 0)])
def test_search_matches_brute_force(spark, monkeypatch, block, exact):
    """Also with queries in several blocks, and with sums beyond what floating point holds."""
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "_EXACT", exact)
    monkeypatch.setattr(lexical_search, "_PRODUCTS", 50)
    draw = random.Random(5)
    words = ["ab", "Ab", "c1", "é", "É", "x_y", "the", "the", "the", "z"]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([0, 1, 2, 30])))) for i in range(300)] + [(300, None), (301, "ab " * 5000)]
    items = [(i, " ".join(draw.choices([*words, "none"], k=draw.choice([1, 4, 12])))) for i in range(12)] + [(12, None), (13, ""), (14, "--")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS m", "2 AS bag")
    found = lexical_search.best_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(brute_search(docs, items))
    assert lexical_search.best_documents(table.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def cheapest(turns):
    """The least (price, initials) of all ways to edit ``turns`` of (role, must go, truncated)."""
    follows = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}

    @functools.cache
    def rest(i, state, inserted):
        ways = [(0, "")] if i == len(turns) and state in (0, 3) else []

        def edit(price, kind, *then):
            cost, kinds = rest(*then)
            ways.append((price + cost, kind + kinds))

        if i < len(turns):
            role, must_go, truncated = turns[i]
            edit(2, "D", i + 1, state, 0)
            for initial, following in follows[state].items() if not must_go else ():
                if role[:1] == initial:
                    edit(5 * truncated, "K", i + 1, following, 0)
                if initial != "s":
                    edit(1 + 5 * truncated, "R", i + 1, following, 0)
        for initial, following in follows[state].items() if inserted < 3 else ():
            if initial != "s":
                edit(5, "I", i, following, inserted + 1)
        return min(ways, default=(math.inf, ""))

    return rest(0, 0, 0)


def test_repair_finds_the_cheapest_edits():
    draw = random.Random(1)
    for _ in range(3000):
        turns = []
        for _ in range(draw.randint(0, 14)):
            must_go = draw.random() < 0.2
            turns.append((draw.choice(["system", "user", "assistant", "tool", ""]), must_go, not must_go and draw.random() < 0.2))
        search = conversation_repair.Repair()
        edits = [edit for role, *faults in turns for edit in search.add(role, "text", *faults)]
        left, cost = search.finish()
        assert (cost, "".join(edit.kind for edit in edits + left)) == cheapest(tuple(turns))


def test_only_undecided_turns_stay_in_memory():
    draw, search, most = random.Random(3), conversation_repair.Repair(), 0
    for i in range(20_000):
        search.add("user" if i % 2 == 0 or draw.random() < 0.1 else "assistant", "text", False, False)
        most = max(most, *(way.depth - search.root.depth for way in search.ways.values()))
    assert most < 50


def test_conversations_are_audited_and_repaired(spark):
    # Made-up chat turns.
    turns = [
        ("a", 0, "user", "Hello."), ("a", 1, "assistant", "Hi!"), ("a", 1, "assistant", "Hi!"), ("a", 4, "user", "Why?"), ("a", 5, "user", "So."),
        ("b", None, None, None), ("b", None, "user", " \n"),
        (None, 3, "assistant", "And then"), (None, 4, "assistant", "Yes. "),
    ]
    table = spark.createDataFrame(turns, "conv_id string, turn int, role string, text string").selectExpr("*", "1 AS conv", "2 AS repeated")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.audit_conversations(table).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        "a": (2, 0, 1, 0, 2, 3, "KKDKR", digest("user:Hello.\nassistant:Hi!\nuser:Why?\nassistant:So.")),
        "b": (0, 2, 0, 0, 1, 4, "DD", digest("")),
        None: (0, 0, 0, 1, 1, 4, "DD", digest("")),
    }
    repaired = conversation_repair.repaired_turns(table).collect()
    assert [(r.position, r.edit, r.role, r.text) for r in sorted(repaired, key=lambda r: r.position)] == [
        (0, "K", "user", "Hello."), (1, "K", "assistant", "Hi!"), (2, "K", "user", "Why?"), (3, "R", "assistant", "So."),
    ]
    assert conversation_repair.audit_conversations(table.limit(0)).count() == 0
