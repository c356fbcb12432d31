"""Corpus jobs over a folder of Parquet tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (
    bpe,
    decontamination,
    filter_audit,
    licences,
    near_duplicates,
    quality_model,
    quality_rules,
    secrets,
    site_lines,
    source_mix,
)
from reelrank.sources.tables import load


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the text they decode to."""
    vocabulary = bpe.read_vocabulary()
    tokens = bpe.encode_texts(load(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.id_bytes(F.col("token_ids")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("token_ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates and whether it stands for the group."""
    return near_duplicates.near_duplicates(load(spark, data_dir, "documents")).drop("row_key")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences and licence notices in every document."""
    return licences.find_licences(load(spark, data_dir, "documents"))


def rule_checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether it passes the quality rules."""
    return quality_rules.apply_rules(load(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that repeat a benchmark, and the items they come from."""
    found = decontamination.find_benchmark_text(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score from the attention model."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    scores = quality_model.score_documents(docs, quality_model.train(docs, load(spark, data_dir, "labels")))
    return scores.select(
        "doc_id",
        quality_model.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality_model.ACCEPT_SCORE).cast("int").alias("predicted"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that its source repeats, how many went, and whether it has no others."""
    cleaned = site_lines.clean_lines(load(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return cleaned.select("doc.doc_id", "doc.source", "text", "n_dropped", "only_boilerplate")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.find_secrets(load(spark, data_dir, "documents"))
    places = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long")
    everything = F.array_sort(
        F.transform(F.concat("known", "added"), lambda x: F.struct(x["start"].alias("at"), secrets.rank(x).alias("rank"), x.alias("span")))
    )
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(places(F.col("known")), 256).alias("base_sha256"),
        places(F.transform(everything, lambda x: x["span"])).alias("spans"),
    )


def filter_order_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes from every source, in every order of the filters."""
    return filter_audit.audit_text_filters(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size and the words that a mix of all sources takes of it."""
    mixed = source_mix.mix_sources(load(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
