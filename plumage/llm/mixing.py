"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the source's
target over its size.  Summed up from document to document, this number passes an
integer now and then; a document is taken once for each integer that it passes,
after one random offset has been added.  So no document strays from its
expectation by a whole copy, and neither does any stretch of neighbours.

Documents stand in order of size, which keeps the words taken near the target as well.
What is left of the error depends on the offset, so a few are drawn for each source
and the one that comes nearest to the target is used.

The order is made of chunks: sizes fall into classes, large classes into parts by hash.
Counts per chunk are summed up over the source, and numbers within a chunk are added,
so a source with most of the documents is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumage.llm.frames import Workspace

WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_COPIES = 2
CHUNK_DOCUMENTS = 100_000
CLASSES_PER_DOUBLING = 8
OFFSETS = 32
ONE = 1 << 20  # expected copies are whole multiples of one over this, so that sums are exact


def count_words(text) -> Column:
    """The number of runs of anything but ASCII white space; zero for null."""
    runs = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w")
    return F.coalesce(F.length(F.translate(runs, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, mix_share: float = MIX_SHARE, most_copies: float = MOST_COPIES
) -> DataFrame:
    """``(source, source_size, target)`` from one row per source with ``source`` and ``source_size``.

    All sources together get ``mix_share`` times their size.  They share it by weight; ``weights``
    are dealt in turn to the sources in order of name, null last.  None gets more than
    ``most_copies`` times its own size: what is over goes to the others by weight.

    Sources are filled in order of how soon they reach their limit.  The one task that does this sees
    one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place % len(weights) + 1))
    limit = F.col("source_size") * float(most_copies)
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    # What each unit of weight gets if exactly the sources before this one are full.
    level = (F.col("total") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / (
        F.col("all_weight") - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    return (
        weighed.withColumn("limit", limit)
        .withColumn("total", F.sum("source_size").over(everything) * float(mix_share))
        .withColumn("all_weight", F.sum("weight").over(everything))
        .withColumn("level", level)
        .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target"))
    )


def _copies(number: Column, rate: Column, offset: Column) -> Column:
    """How many integers the expected copies pass at document ``number``, counted from 1."""
    return F.shiftright(number * rate + offset, 20) - F.shiftright((number - 1) * rate + offset, 20)


def mix_documents(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    mix_share: float = MIX_SHARE,
    most_copies: float = MOST_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Every document with its ``size`` in words and how many ``copies`` of it the mix takes.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (see :func:`source_targets`),
    ``copies`` and ``taken`` (``size`` times ``copies``).  The same ``seed`` takes the same copies of
    the same rows.  Null and empty texts have size 0.  A missing source is a source of its own, as
    are all documents if there is no column ``source``.  Repeated rows are drawn each.  Other columns are not read.
    """
    work = Workspace(documents.sparkSession, "mixing")
    source = F.col("source").cast("string") if "source" in documents.columns else F.lit(None).cast("string")
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        source.alias("source"),
        # Equal for missing sources, unlike null.
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("queue"),
        count_words(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text").alias("mark"),
    )
    sized = work.save(rows.withColumn("class", F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING).cast("int")), "sizes")
    classes = work.save(
        sized.groupBy("queue", "source", "class").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")), "classes"
    )

    parts = classes.select("queue", "class", F.ceil(F.col("n") / CHUNK_DOCUMENTS).alias("parts"))
    chunk = ["queue", "class", "part"]
    placed = sized.join(parts, ["queue", "class"]).withColumn("part", F.pmod("mark", F.col("parts")))
    earlier = Window.partitionBy("queue").orderBy(F.desc("class"), "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*chunk).count().select(*chunk, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(*chunk).orderBy("doc_id", "size", "mark"))
    numbered = work.save(
        placed.withColumn("within", within)
        .join(starts, chunk)
        .select("doc_id", "source", "queue", "size", (F.col("start") + F.col("within")).alias("number")),
        "numbers",
    )

    totals = classes.groupBy("queue", "source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(totals, weights, mix_share, most_copies)
    rate = F.coalesce(F.round(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)) * ONE), F.lit(0)).cast("long")
    queue = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sources = work.save(targets.select(queue.alias("queue"), "source_size", "target", rate.alias("rate")), "sources")

    def offset(k: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(k), F.col("queue")), F.lit(ONE))

    taken = [F.sum(F.col("size") * _copies(F.col("number"), F.col("rate"), offset(k))).alias(f"taken_{k}") for k in range(OFFSETS)]
    tried = numbered.join(sources, "queue").groupBy("queue", "target").agg(*taken)
    errors = [F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")), offset(k).alias("offset")) for k in range(OFFSETS)]
    chosen = work.save(tried.select("queue", F.array_min(F.array(*errors))["offset"].alias("offset")), "offsets")
    copies = _copies(F.col("number"), F.col("rate"), F.col("offset"))
    return (
        numbered.join(sources.join(chosen, "queue"), "queue")
        .withColumn("copies", copies)
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def drawn_documents(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as ``mixed`` says for its ``doc_id``.

    Needs unique ids.  Documents that the mix doesn't take, or that have no id, are left out.
    """
    times = mixed.where("copies > 0").select("doc_id", F.expr("sequence(1L, copies)").alias("_copy"))
    return documents.join(times, "doc_id").select(*(F.col(f"`{c}`") for c in documents.columns), F.explode("_copy").alias("_copy")).drop("_copy")
