"""The corpus operators as jobs over a folder of tables: one Parquet table each for documents, pages and so on."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.llm import (benchmark_overlap, collocations, disclosure, language_profiles, line_quality, near_duplicates,
                           page_text, secret_ledger, sequence_packing, source_mix, spans, toxicity, weak_quality)
from carryover.llm.columns import held_out
from carryover.session import work_path

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = sequence_packing.pack_sequences(table(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts, a digest of the pattern matches, and all spans."""
    found = disclosure.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    kinds = {kind: F.col(kind) for kind in disclosure.PATTERNS}
    base = spans.listed(spans.tagged(kinds, by_start=False))
    every = spans.listed(spans.tagged({**kinds, disclosure.TERM: F.col(disclosure.TERM)}, by_start=False))
    return found.select("doc_id", *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in kinds],
                        F.sha2(base, 256).alias("base_sha256"), every.alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score and decision for each document; a quarter of the ids is held out from training."""
    documents = table(spark, folder, "documents")
    model = toxicity.train(documents, table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              toxicity.toxicity(documents, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which."""
    documents = table(spark, folder, "documents")
    found = benchmark_overlap.find_overlap(documents, table(spark, folder, "benchmark"), F.col("text"))
    n_hit = F.aggregate("found.runs", F.lit(0).cast("bigint"), lambda n, run: n + run["last"] - run["first"] + 1)
    return documents.select("doc_id", found.alias("found")).select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.runs") > 0).alias("contaminated"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts, a digest of the basic rules' matches, and all spans."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = secret_ledger.scan_versions(documents, work_path(spark, "secret-ledger"))

    def of(rule: str) -> Column:
        return F.filter("spans", lambda s: s["rule"] == rule)

    basic = {rule: of(rule) for rule in ("assign", "access", "hex")}
    every = {rule.name: of(rule.name) for rule in secret_ledger.RULES}
    return found.select("doc_id", *[F.size(s).cast("bigint").alias(f"n_{rule}") for rule, s in basic.items()],
                        F.sha2(spans.listed(spans.tagged(basic, by_start=True)), 256).alias("base_sha256"),
                        spans.listed(spans.tagged(every, by_start=True)).alias("spans"))


def line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The counts behind the quality rules for each document, and whether it is kept."""
    found = F.col("found")
    return table(spark, folder, "documents").select(
        "doc_id", line_quality.line_assessment(F.col("text")).alias("found")).select(
        "doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines", "found.n_repeat_words",
        line_quality.fails_counts(found).alias("base_failed"), line_quality.is_kept(found).alias("kept"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; a quarter of the ids is held out from training."""
    documents = table(spark, folder, "documents")
    found = language_profiles.language(documents, F.col("text"), language_profiles.train(documents))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = table(spark, folder, "pages")
    return pages.select("page_id", "url", page_text.main_text(F.col("html"), page_text.train(pages)).alias("text")
                        ).withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good text, and whether it is kept."""
    documents = table(spark, folder, "documents")
    score = weak_quality.quality(documents, F.col("text"), weak_quality.train(documents))
    return documents.select("doc_id", score.alias("score")).withColumn(
        "kept", F.col("score") >= weak_quality.THRESHOLD)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of each document, and the one document of each that stays."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix in which every source has its share."""
    mixed = source_mix.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.collocations(table(spark, folder, "documents"))
