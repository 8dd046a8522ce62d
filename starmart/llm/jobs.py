"""Whole-table jobs of the text operators, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    decontaminate, hash_tree, licences, line_dedup, packing, passage_quality, pii, quality, simhash,
    token_alignment, url_filter,
)
from starmart.llm.numbering import number_within
from starmart.llm.tables import read_table, staged
from starmart.llm.token_counts import token_count

CONTEXT_TOKENS = 1024
SHARDS = 24
# Hosts and path starts that are let through or kept out.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds a
    context of 1024 tokens: ``doc_id, n_bytes, n_tokens, over_limit``."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        token_count(F.col("text"), _tokenizer("byte_bpe_50k.json"))
                        .alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard under a weighted hash tree of 24 shards, its place in the
    shard's file, and its shard once a 25th is added.

    ``doc_id, size, text_crc32, law, shard, slot, grown_shard, region, rack``; the id and
    the number of shards alone decide (law ``key``).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    tree = hash_tree.even_tree(SHARDS)
    placed = hash_tree.place(docs, ["doc_id"], tree)
    grown = hash_tree.place(placed, ["doc_id"], hash_tree.with_extra_shards(tree, [1.0]),
                            prefix="grown_")
    slots = number_within(staged(grown, "shards"), "shard", ["doc_id", "text_crc32"], "slot")
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard",
                        "region", "rack")


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the base rules, the probability that it is good
    given its rules' votes, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    rows = staged(docs.select("doc_id", quality.measured("text").alias("m"))
                  .select("doc_id", "m.*"), "measured")
    model = quality.fit(rows)
    return (rows.withColumn("base_failed", quality.base_failed())
            .withColumn("posterior", model.posterior(F.col("votes")))
            .withColumn("kept", ~F.col("base_failed")
                        & (F.col("posterior") >= quality.MIN_POSTERIOR))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "votes", "posterior"))


def pack_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"),
                                  _tokenizer("word_bpe_49k.json"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint (16 hex digits) and the smallest id among the
    documents linked to it: ``doc_id, fingerprint, component_id``."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, from which items, and
    whether that makes it contaminated."""
    docs = read_table(spark, tables_dir, "documents")
    shared = decontaminate.passages(F.col("text"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_join("shared.items", ",")
    return (docs.select("doc_id", shared.alias("shared"))
            .select("doc_id", "shared.n_words", "shared.n_hit",
                    F.size("shared.items").cast("long").alias("n_items"),
                    F.sha2(items, 256).alias("items_sha256"),
                    decontaminate.is_contaminated(F.col("shared")).alias("contaminated")))


def drop_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its lines, how many of them go because many documents share them, and the
    digest of what stays: ``doc_id, n_lines, n_dropped, kept_sha256``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (line_dedup.drop_shared_lines(docs, counts="lines")
            .select("doc_id", "lines.n_lines", "lines.n_dropped",
                    F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path, the longest rule that fits and the verdict: ``page_id, host,
    path, rule, verdict``. A URL that no rule fits is allowed."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(list(URL_RULES.items()), "rule string, verdict string")
    return url_filter.judge_urls(pages, rules, keep=("page_id",))


def find_document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, and lines of documents, that are a known licence text or notice: ``doc_id,
    line_no`` (0 for the whole text)``, licence``."""
    return licences.find_licences(read_table(spark, tables_dir, "documents"))


def find_document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the personal data of each kind found by pattern, the digest of their spans,
    and all spans with those that their contexts revealed, as ``kind:start:end``."""
    found = pii.find_personal_data(read_table(spark, tables_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("seeds", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(joined(F.col("seeds")), 256).alias("base_sha256"),
                        joined(F.array_sort(F.concat("seeds", "learned"))).alias("spans"),
                        F.size("learned").cast("long").alias("n_learned"))


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level BPE and a piece model cut every document alike: ``doc_id, n_a, n_b, n_groups,
    n_links, n_best, count_sum, groups_sha256``."""
    groups = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    found = staged(token_alignment.align(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                                         _tokenizer("piece_bpe_32k.model"))
                   .withColumn("groups_sha256", groups).drop("groups"), "aligned")
    counts = staged(token_alignment.link_counts(found), "link-counts")
    n_links = F.size("links").cast("long")
    return (found.withColumn("score", token_alignment.link_scores(F.col("links"), counts))
            .select("doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"),
                    "score.n_best", "score.count_sum", "groups_sha256"))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality by a model of its passages: ``doc_id, held_out, score, predicted``.
    The model learns from labelled documents, but never from the held-out third."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = passage_quality.fit(docs, labels.filter(~held_out).select("doc_id", F.col("quality").alias("label")))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
