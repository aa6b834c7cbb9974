"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns a table
with the same columns; the last one returns the pieces of the sequences.
``run`` writes each stage's result to the shared folder and goes on from there,
so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.llm.decontamination import contaminated
from plumage.llm.frames import Workspace
from plumage.llm.near_duplicates import near_duplicates
from plumage.llm.packing import pack_documents
from plumage.llm.quality_classifier import quality_scores
from plumage.llm.queries import tokenizer_path
from plumage.llm.repeated_passages import remove_repeated_passages

# Documents whose word shingles are this similar count as copies.
NEAR_PERCENT = 80
SHORTEST_ITEM = 30


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``gone``; rows without id stay."""
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(*_columns(docs))


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; rows that share an id go together."""
    scores = quality_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, scores.where("predicted = 0"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the least id.

    Different texts under one id are judged each.  Texts without words and rows without id all stay.
    """
    found = near_duplicates(docs, percent=NEAR_PERCENT)
    first = found.where("group is not null").groupBy("group").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count(F.lit(1)).alias("members")
    )
    # Groups of one need no look at their text.
    members = found.join(first.where("members > 1"), "group").select(
        "doc_id", "text_hash", (F.struct("doc_id", "text_hash") == F.col("first")).alias("stays")
    )
    own = docs.select(F.struct(*_columns(docs)).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    kept = own.join(members.where("not stays").distinct(), ["doc_id", "text_hash"], "left_anti")
    repeated = members.where("stays").groupBy("doc_id", "text_hash").count().where("count > 1").select("doc_id", "text_hash")
    if not repeated.isEmpty():
        again = kept.join(repeated, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"])
        kept = kept.join(repeated, ["doc_id", "text_hash"], "left_anti").unionByName(again)
    return kept.select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated passages out of the texts; ``n_chars``, if there, is counted anew.

    Documents stay even if nothing
    of their text does.
    """
    left = remove_repeated_passages(docs).select("row", "text")
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*(own.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item of ``SHORTEST_ITEM`` characters or more.

    Shorter ones, such as a one-word answer, also stand in texts that never saw the benchmark.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(F.length("text") >= SHORTEST_ITEM)
    return _without(docs, contaminated(docs, items))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences, mixed by source."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; returns the pieces of the sequences."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = None
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if before:
            work.drop(before)
        before = name.replace(" ", "-")
    return docs
