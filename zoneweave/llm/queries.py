"""Corpus jobs over the stored tables, each ``job(spark, tables_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneweave.llm import (
    contamination,
    fingerprints,
    language_model,
    lexical_search,
    license_notices,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    token_files,
    url_filter,
    web_archive,
)
from zoneweave.session import materialize, run_dir
from zoneweave.sources.tables import read_table

URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's class of near duplicates, named by the smallest document id in it."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables, "documents"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """What each document shares word for word with the benchmark, and whether that contaminates it."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    marked = contamination.mark_contaminated(docs, read_table(spark, tables, "benchmark"))
    return marked.select(
        "doc_id",
        "match.n_words",
        "match.n_hit",
        F.size("match.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "match.items"), 256).alias("items_sha256"),
        "match.contaminated",
        "match.longest_match",
        "match.longest_item",
        "match.longest_at",
    )


def token_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents into token files and read back where each one's ids lie, with their checksum."""
    return token_archive_of(spark, read_table(spark, tables, "documents"))


def token_archive_of(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Token files of any documents; the tokenizer's file lies in the folder ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = f"{run_dir(spark, 'tokens')}/ids"
    # This tokenizer drops white space and encodes word by word.
    token_files.write_tokens(docs, path, tokenizer, end_id=1, by_word=True)
    read = token_files.read_tokens(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, tables, "documents")
    return language_model.score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """What the quality rules count in each document, and whether it is kept."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    rules = quality_rules.order_rules(docs)
    counted = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = docs.select("doc_id", "text", *(quality_rules.measure("text", name).alias(name) for name in counted))
    return measured.select(
        "doc_id",
        *counted,
        (~quality_rules.passes(quality_rules.BASE_RULES, measured=counted)).alias("base_failed"),
        quality_rules.passes(rules, measured=counted).alias("kept"),
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_table(spark, tables, "documents")
    folder = run_dir(spark, "source-mix")
    sized = docs.select(F.col("doc_id").alias("id"), "source", mixing.size("text").alias("size"))
    sized = materialize(sized, f"{folder}/sizes")
    return mixing.with_copies(sized, mixing.plan_mix(sized, folder)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to web archives and read back what is stored for each."""
    path = f"{run_dir(spark, 'archive')}/warc"
    web_archive.write_archive(read_table(spark, tables, "pages"), path)
    records = web_archive.read_records(spark, path)
    captures = web_archive.assemble_captures(records)
    id_type = read_table(spark, tables, "pages").schema["page_id"].dataType
    return captures.select(
        web_archive.capture_id("response.record_id").cast(id_type).alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.record_type").alias("record_type"),
        web_archive.capture_id("response.refers_to").cast(id_type).alias("refers_to"),
        F.col("request.url").alias("requested_url"),
        F.col("metadata.block").alias("metadata"),
    )


def license_notice_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses that each document gives notice of, and how much of the notice it holds."""
    return license_notices.find_license_notices(read_table(spark, tables, "documents"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds personal data, with counts and a checksum of the strict finds."""
    found = personal_data.find_personal_data(read_table(spark, tables, "documents"))
    base = F.filter("spans", lambda s: s["base"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS[:4]),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to fetch each page's URL again, by rule or by the words in it."""
    pages = read_table(spark, tables, "pages")
    return url_filter.judge_urls(pages, URL_RULES, pages, "html")


def fingerprint_links(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint, and the smallest id that links between near fingerprints lead to."""
    return fingerprints.fingerprint_components(read_table(spark, tables, "documents"))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted words."""
    return lexical_search.best_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
