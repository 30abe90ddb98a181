"""Text jobs over the tables of a data folder; each returns one row per document unless it says otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (
    decontamination,
    jaccard_join,
    mixing,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    ranked_search,
    repeated_text,
    secret_scan,
    sharding,
    swap_packing,
)
from reelrank.llm.staging import read_table

SHARDS = 24


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, whether it fails the base limits and whether it is kept."""
    judged = quality_rules.judged(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("kept")).alias("kept"),
        "failed_rules",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to shards by a uniform shuffle with row counts at most one apart."""
    body = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32")
    )
    return sharding.shuffled_into_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from each document, and the shards they go to."""
    docs = mixing.sized(read_table(spark, data_dir, "documents"))
    return mixing.mixed(docs).select("doc_id", "size", "source_size", "target", "taken", "shards")


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document: counts by known format, a digest of those spans, and all spans."""
    found = secret_scan.scanned(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = [f.kind for f in secret_scan.FORMATS]
    known = F.filter("secrets", lambda s: s["rank"] < len(kinds))
    counts = [_count(F.col("secrets"), kind).alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", "secrets").select(
        "doc_id", *counts, F.sha2(_span_text(known), 256).alias("base_sha256"), _span_text(F.col("secrets")).alias("spans")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to (4-word shingles, similarity 0.85 or more)."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"), length=4, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: one row per document and item, with scores."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return decontamination.contaminated(docs, items)


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids packed into matrices; one row per matrix."""
    return packing.packed(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = quality_model.fitted(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scores = quality_model.scored(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by known format, a digest of those spans, and all spans."""
    spans = personal_data.found(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(rank: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == rank)).cast("long")

    return spans.select(
        "doc_id",
        *[count(rank).alias(f"n_{kind}") for rank, kind in enumerate(personal_data.KINDS)],
        F.sha2(personal_data.named(F.col("known")), 256).alias("base_sha256"),
        personal_data.named(F.concat("known", "learned")).alias("spans"),
    )


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once strings of 400 bytes that repeat anywhere are removed."""
    kept = repeated_text.without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids in as few sequences of 2048 as the search reaches; one row per piece."""
    ids = F.col("ids")
    return swap_packing.packed(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "piece",
        "start",
        (F.length(ids) / 4).cast("long").alias("length"),
        F.crc32(ids).alias("ids_crc32"),
        "sequence_id",
        F.col("offset").cast("long").alias("offset"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_search.ranked(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
