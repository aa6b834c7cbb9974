"""The operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plumage.llm.decontamination import contaminated
from plumage.llm.lexical_search import rank_documents
from plumage.llm.licences import licence_matches
from plumage.llm.mixing import mix_documents
from plumage.llm.near_duplicates import near_duplicates
from plumage.llm.packing import pack_documents
from plumage.llm.quality_classifier import quality_scores
from plumage.llm.quality_rules import apply_quality_rules
from plumage.llm.repeated_passages import remove_repeated_passages
from plumage.llm.token_alignment import align_tokens
from plumage.llm.token_counts import token_counts
from plumage.llm.toxicity import toxicity_scores
from plumage.llm.warc import archive_round_trip


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def licences_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences found as whole documents or as lines of their own."""
    return licence_matches(_table(spark, folder, "documents"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and verdict by base rules and learned rules."""
    return apply_quality_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score."""
    return quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records read back from an archive of all pages."""
    return archive_round_trip(_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated passages, as counts and a digest."""
    left = remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each part of each document lies in the training sequences."""
    packed = pack_documents(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score."""
    return toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens."""
    return token_counts(_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates."""
    return near_duplicates(_table(spark, folder, "documents"), percent=85).select("doc_id", "n_shingles", "component_id", "kept")


def best_documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    mixed = mix_documents(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_token_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document."""
    return align_tokens(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
