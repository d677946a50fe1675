"""The text operators over landed tables: each function takes the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm import (byte_pairs, decontamination, filter_audit, line_dedup, mixing, neighbours, quality, repeated_bytes, simhash, token_files,
                           warc)
from fleetlens.llm import personal_data as pii
from fleetlens.llm.common import table
from fleetlens.session import scratch_path


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to flat files and read them back: place, length and checksum of each."""
    manifest = token_files.write_token_files(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"),
                                             scratch_path(spark, "token-files"), end_id=1)
    return token_files.read_token_files(spark, manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages by content and rebuild every record from the archive."""
    records = warc.read_archive(*warc.write_archive(table(spark, folder, "pages")))
    return records.select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest",
                          "record_type", "refers_to")


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of three sentences or lines that occur earlier."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all documents with a model learned from the labels that aren't held out."""
    documents = table(spark, folder, "documents")
    model = quality.fit_quality(documents, table(spark, folder, "labels"))
    scored = quality.score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score",
                         (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose fingerprints are linked by steps of at most two bits."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that contain a benchmark item, with one row for each item found."""
    items = decontamination.question_and_answer(table(spark, folder, "benchmark"))
    found = decontamination.with_leaks(table(spark, folder, "documents").select("doc_id", "text"), items)
    return found.select("doc_id", F.inline("leaks"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours, among all embeddings, of every twentieth vector id."""
    embeddings = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with byte-level BPE and decode the ids again: number and digest of the ids, digest of the bytes."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode(table(spark, folder, "documents"), ranks)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(byte_pairs.decode("ids", ranks), 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in all documents: counts and digest of the exact matches, and all spans as text."""
    found = pii.find_personal_data(table(spark, folder, "documents"))
    ranks = F.transform("base", lambda span: span["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}") for rank, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.described("base"), 256).alias("base_sha256"), pii.described("spans").alias("spans"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the strings of 100 bytes that occur earlier: sizes, and the digest of what is left."""
    cleaned = repeated_bytes.drop_repeated_bytes(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the documents of all sources, whose weights are 1, 2 and 3 in turn, to as many words as there are."""
    documents = table(spark, folder, "documents")
    order = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))  # a row for each source
    weights = documents.select("source").distinct().withColumn("weight", (order - 1) % 3 + 1)
    sized = documents.select("doc_id", "source", mixing.word_count().alias("size"))
    return mixing.mix_sources(sized, weights).select("doc_id", "size", "source_size", "target", "taken")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters keeps and removes, by language, at every step of all 120 orders."""
    counts = filter_audit.text_filter_counts(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return filter_audit.audit_orders(counts, filter_audit.TEXT_FILTERS)
