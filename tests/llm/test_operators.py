"""Corpus operators against plain brute-force versions, on small made-up rows and odd ones."""

import collections
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from zoneweave.llm import (
    contamination,
    language_model,
    license_notices,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    queries,
    token_files,
    url_filter,
    web_archive,
)

SCHEMA = "doc_id long, text string, source string, id string, row int"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_text(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a null, an empty and a long text, a null id and columns with awkward names."""
    text = made_up_text(1, 200)
    near = text.split(" ")
    near[100] = "changed"
    rows = [
        (1, text, "b", "x", 0),
        (2, text, "a", "x", 0),
        (3, " ".join(near), None, "x", 0),
        (4, made_up_text(2, 200), "a", "x", 0),
        (4, made_up_text(2, 200), "a", "x", 0),
        (5, None, "b", "x", 0),
        (6, "", None, "x", 0),
        (7, "two words", "a", "x", 0),
        (8, "Two words", "a", "x", 0),
        (9, made_up_text(3, 60_000), "c", "x", 0),
        (None, text, "c", "x", 0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_share_a_class(docs):
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, None: None}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 9]
    assert near_duplicates.without_near_duplicates(docs.limit(0)).count() == 0


def test_links_do_not_depend_on_the_centres_drawn(spark, monkeypatch):
    """Without the first round of centres, copies that resemble only their original still join it."""
    first_round = near_duplicates._smallest_pairs
    monkeypatch.setattr(near_duplicates, "_smallest_pairs", lambda members: first_round(members).limit(0))
    draw = random.Random(9)
    original = made_up_text(7, 200).split(" ")
    texts = []
    for i in range(40):
        changed = list(original)
        for at in draw.sample(range(5, 195, 10), 4):
            changed[at + draw.randrange(5)] = f"edit{i}"
        texts.append((i, " ".join(changed)))
    other = made_up_text(8, 100)
    texts += [(40, " ".join(original)), (41, other), (42, f"{other} end"), (43, " ".join(original[:120]) + made_up_text(9, 80))]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict.fromkeys(range(41), 0) | {41: 41, 42: 41, 43: 43}


def test_classes_match_all_pairs(spark):
    """At least nine of ten links between edited copies are found, and none between other texts."""
    draw, texts = random.Random(12), []
    for family in range(40):
        original = made_up_text(100 + family, draw.randint(20, 160)).split(" ")
        for _ in range(50):
            changed = list(original)
            for at in draw.sample(range(len(original)), min(len(original), draw.randint(0, 7))):
                changed[at : at + draw.randint(0, 2)] = [f"edit{draw.randrange(10**6)}"]
            texts.append(" ".join(changed))
    runs = []
    for text in texts:
        words = text.split(" ")
        counted = collections.Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
        runs.append({(run, i) for run, n in counted.items() for i in range(n)})
    near = [(i, j) for f in range(40) for i in range(50 * f, 50 * f + 50) for j in range(i + 1, 50 * f + 50)
            if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j])]
    root = list(range(len(texts)))
    for i, j in near:
        low, high = sorted((root[i], root[j]))
        root = [low if r == high else r for r in root]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: r.class_id for r in found.collect()}
    assert sum(found[i] == found[j] for i, j in near) >= 0.99 * len(near)
    assert all(root[i] == root[found[i]] for i in found)


def test_repeated_words_take_little_memory():
    columns = [pa.array([1]), pa.array(["word " * 200_000])]
    tracemalloc.start()
    list(near_duplicates._sign(iter([pa.RecordBatch.from_arrays(columns, ["id", "text"])])))
    assert tracemalloc.get_traced_memory()[1] < 1 << 29
    tracemalloc.stop()


def test_any_column_names_survive(spark):
    docs = spark.createDataFrame([(1, "a b", 5, 6), (2, "a b", 7, 8)], ["doc_id", "text", "repeat", "a.b"])
    assert [tuple(r) for r in near_duplicates.without_near_duplicates(docs).collect()] == [(1, "a b", 5, 6)]


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    elements = rng.integers(1, 2**63, 300).astype(np.uint64)
    a, b = rng.uniform(0.2, 3, 300), rng.uniform(0.2, 3, 300)
    one, two = near_duplicates.dart_signatures(np.tile(elements, 2), np.append(a, b), np.array([0, 300, 600]), 4000)
    assert abs((one == two).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_components_follow_long_chains(spark, tmp_path):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = near_duplicates.connected_components(chain.union(spark.createDataFrame([(99, 98)], "a long, b long")), str(tmp_path / "c"))
    assert {(r.node, r.root) for r in roots.collect()} == {(i, 0) for i in range(1, 41)} | {(99, 98)}


def test_repeated_words_match_brute_force(spark):
    draw = random.Random(4)
    texts = ["", " \n ", "a b", *("".join(draw.choices(["a ", "b ", "c\t", "d\n", "  "], k=draw.randint(1, 40))) for _ in range(300))]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = df.select("text", *(quality_rules.measure("text", n).alias(n) for n in ("n_words", "n_repeat_words", "n_dup_lines")))
    for row in found.collect():
        words = SPACED.findall(row.text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        lines = [line for line in row.text.split("\n") if SPACED.search(line)]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(words), len(inside), len(lines) - len(set(lines)))


def test_quality_rules_keep_good_documents(docs):
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 4, 9]


def test_overlaps_match_brute_force():
    draw = random.Random(6)
    for _ in range(300):
        spans = [(a, a + draw.randint(1, 9)) for a in draw.choices(range(60), k=draw.randint(0, 8))]
        apart = personal_data.apart_from(spans)
        for start in range(60):
            end = start + draw.randint(1, 12)
            assert apart(start, end) == (not any(a < end and start < b for a, b in spans))


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    text = "é mail a.b@mail.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.1 and 1.2.3.999"
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(df).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in found[1] if s.base] == [
        ("email", "a.b@mail.example.com"),
        ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    assert found[2] == found[3] == []
    assert personal_data.find_personal_data(df.limit(0)).count() == 0


def test_loose_addresses_do_not_depend_on_other_text():
    # Made-up addresses.
    for address in ("john @ example.com", "john at example.com", "john [at] example dot com"):
        for rest in ("", " and a dot", " (at) noon"):
            assert (0, 0, len(address)) in list(personal_data.loose_spans(f"{address},{rest}"))


def test_email_spans_equal_the_pattern():
    draw = random.Random(3)
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(5000):
        text = "".join(draw.choices("ab1@@.._- ", k=30))
        assert list(personal_data.emails(text)) == [m.span() for m in pattern.finditer(text)]


def test_contamination_matches_brute_force(spark, monkeypatch):
    draw = random.Random(8)
    benchmark = [(i, " ".join(draw.choices("abc", k=draw.choice([0, 3, 14, 20])))) for i in range(12)] + [(12, None)]
    texts = [(i, " ".join(draw.choices("abcC", k=draw.choice([0, 5, 200])))) for i in range(40)] + [(40, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("match", F.lit("old"))
    items = spark.createDataFrame(benchmark, "item_id long, text string")

    def check():
        for row in contamination.mark_contaminated(docs, items).collect():
            words, hit, found = (row.text or "").lower().split(), set(), set()
            for item, text in benchmark:
                wanted = (text or "").split()
                for run in {tuple(wanted[i : i + 13]) for i in range(max(1, len(wanted) - 12))} if wanted else ():
                    for i in range(len(words) - len(run) + 1):
                        if tuple(words[i : i + len(run)]) == run:
                            hit |= set(range(i, i + len(run)))
                            found.add(str(item))
            assert (row.match.n_words, row.match.n_hit, row.match["items"]) == (len(words), len(hit), sorted(found))
            assert row.match.contaminated == (bool(hit) and 20 * len(hit) >= len(words))

    check()
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 100)  # several passes over the documents
    check()
    assert contamination.without_contaminated(docs, items.limit(0)).count() == 41


def test_archives_return_what_was_written(spark, tmp_path):
    # Made-up pages; one payload looks like archive records.
    rows = [(1, "http://a/\r\nX: y", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (2, None, None), (3, "u", ""), (4, "u", "x\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_archive(pages, str(tmp_path / "warc"))
    found = web_archive.assemble_captures(web_archive.read_records(spark, str(tmp_path / "warc"))).collect()
    kinds = {r.response.record_id[-1]: (r.response.record_type, r.response.payload, r.response.refers_to) for r in found}
    assert kinds == {
        "1": ("response", rows[0][2], None),
        "2": ("response", "", None),
        "3": ("revisit", None, "urn:x-capture:2"),
        "4": ("response", "x\r\n", None),
    }
    assert all(r.request.url == r.response.url and r.metadata for r in found)


def test_url_rules_and_words(spark):
    assert url_filter.split_name("redcarpet", [("red", 50), ("car", 50), ("pet", 50), ("carpet", 40)], 1000) == ["red", "carpet"]
    urls = ["HTTPS://WWW.Example.com/en/x?q", "http://a.example.com/en/", "http://b.com", "http://casinobonus.org/", "nothing", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    texts = spark.createDataFrame([("<p>casino bonus casino bonus",)], "html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, queries.URL_RULES, texts, "html").collect()}
    assert found == {
        0: ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        1: ("a.example.com", "/en/", "example.com/en/", "block"),
        2: ("b.com", "", None, "allow"),
        3: ("casinobonus.org", "/", None, "block"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
    }


def test_language_model_beats_word_frequencies(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_DOCUMENTS", 40)
    draw = random.Random(6)
    follows = {w: draw.sample("abcdefghij", 2) for w in "abcdefghij"}
    texts = []
    for i in range(200):
        words = ["a"]
        while len(words) < 50:
            words.append(draw.choice(follows[words[-1]]))
        texts.append((i, " ".join(words)))
    docs = spark.createDataFrame([*texts, (200, None)], "doc_id long, text string")
    found = language_model.score_texts(docs, F.col("doc_id") % 5 == 0).collect()
    counts = collections.Counter(w for i, t in texts if i % 5 for w in [*t.split(), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    for row in found:
        words = [*dict(texts).get(row.doc_id, "").split(), "\n"]
        assert (row.n_tokens, row.train_tokens) == (len(words), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
    held_out = [r for r in found if r.held_out]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)
    assert language_model.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_mixture_weights_learn_from_all_training_tokens(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_DOCUMENTS", 10)
    learned, weigh = [], language_model.mixture_weights
    monkeypatch.setattr(language_model, "mixture_weights", lambda cells: learned.append(cells[:, 3].sum()) or weigh(cells))
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"))
    language_model.score_texts(docs, F.col("doc_id") < 10)
    assert learned == [50 * 4]


def test_license_notices_inside_long_texts(spark):
    notice = license_notices.NOTICES[4][1]
    rows = [(1, f"{made_up_text(1, 700)} {notice.upper()} {made_up_text(2, 300)}"), (2, "released under the MIT licence"), (3, None)]
    found = license_notices.find_license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.containment, r.first_word) for r in found] == [(1, "MIT", 1.0, 700)]


def test_one_word_tells_licenses_apart(spark):
    terms = "under the terms of the GNU General Public License as published by the Free Software Foundation"
    rows = [
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        (f"{terms}; either version 2 of the License, or (at your option) any later version.", ["GPL-2.0"]),
        (f"{terms}, either version 3 of the License, or (at your option) any later version.", ["GPL-3.0"]),
        (f"Released under the MIT License. Or {terms}; either version 2 of the License.", ["GPL-2.0", "MIT"]),
    ]
    found = license_notices.find_license_notices(spark.createDataFrame(rows, "text string, doc_id array<string>")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((want, name) for _, want in rows for name in want)


def test_full_license_texts_and_further_licenses(spark):
    full = {name: text for name, text, _ in license_notices.all_notices()[len(license_notices.NOTICES) :]}
    terms = "General Public License as published by the Free Software Foundation, either version 3 of the License"
    rows = [(f"{made_up_text(1, 300)} {text} {made_up_text(2, 300)}", name) for name, text in full.items()]
    rows += [
        (f"under the terms of the GNU Lesser {terms}", "LGPL-3.0"),
        (f"under the terms of the GNU Affero {terms}", "AGPL-3.0"),
        ("made available under the terms of the Eclipse Public License 2.0 which is available at", "EPL-2.0"),
    ]
    found = license_notices.find_license_notices(spark.createDataFrame(rows, "text string, doc_id string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((name, name) for _, name in rows)


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        text = file.read()
    for by_word in (True, False):
        token_files.write_tokens(docs, str(tmp_path / f"{by_word}"), text, 1, by_word)
        found = sorted(token_files.read_tokens(spark, str(tmp_path / f"{by_word}")).collect(), key=lambda r: r.start)
        assert [r.doc_id for r in found] == sorted([r.doc_id for r in docs.collect()], key=lambda x: x or 0)
        assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found[:-1])]).tolist()
        wanted = collections.Counter(
            (r.doc_id, zlib.crc32(np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4"))) for r in docs.collect()
        )
        assert collections.Counter((r.doc_id, zlib.crc32(r.ids)) for r in found) == wanted


def test_ids_are_found_without_decoding():
    ids = np.random.default_rng(1).integers(0, 1 << 20, 5000).astype(np.uint32) >> np.arange(5000, dtype=np.uint32) % 20
    levels, places = token_files.encode_ids(ids), np.arange(4999, -1, -3)
    assert (token_files.decode_ids(levels) == ids).all() and (token_files.ids_at(levels, places) == ids[places]).all()


def test_mix_reaches_its_targets(spark, tmp_path):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500), ("c", 0)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a stops at three times its size and c has no words; b and the null source share the rest by 2 and 5.
    assert targets["a"] == 30 and targets["c"] == 0
    assert targets["b"] == pytest.approx(1480 * 2 / 7) and targets[None] == pytest.approx(1480 * 5 / 7)


def test_mixed_documents_keep_their_columns(docs):
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert max(collections.Counter(r.doc_id for r in mixed.collect() if r.doc_id != 4).values()) <= 3
    assert mixing.mix_sources(docs.limit(0)).count() == 0
