"""Ranked lexical search by Block-Max MaxScore.

The index is a table of shards, each with the postings of a bounded number of
documents.  Inside a shard documents are numbered by length, so a block of 256
neighbours has nearly one length and its largest term count gives a tight upper
bound of what a term can add to their scores.

A query goes through the shards with a heap of its best documents so far.  In
each shard its terms are sorted by their largest contribution: as long as the
contributions of the weakest ones together stay below the heap's threshold, their lists
are non-essential, and a document that is in no other list cannot get in.  So
candidates come from the essential lists alone.  On the others the bounds of
single blocks turn down most candidates, and only blocks that still hold one are
decoded.  Each task keeps one heap per query for all its shards; the heaps are merged
at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.llm.frames import Workspace, text_blocks

TOP = 50
BLOCK_DOCUMENTS = 256
SHARD_DOCUMENTS = 256 * BLOCK_DOCUMENTS
SHARD_TERMS = 3_000_000
QUERY_BLOCK_CHARS = 1_000_000
MANY = 255  # a term count that doesn't fit into one byte stands in ``counts`` as this

# Terms are runs of digits, letters and characters beyond ASCII; only A-Z are lower-cased.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

INDEX = pa.schema(
    [
        ("n_documents", pa.int64()),
        ("n_terms", pa.int64()),
        ("terms", pa.list_(pa.binary())),  # distinct terms of the shard
        ("held", pa.list_(pa.int32())),  # for each term the number of documents that hold it
        ("doc_ids", pa.binary()),  # int64, by length and id
        ("lengths", pa.binary()),  # int64, terms with repeats
        ("block_terms", pa.binary()),  # int32: the term of each block, ascending
        ("block_numbers", pa.binary()),  # uint8: which 256 documents
        ("block_sizes", pa.binary()),  # uint16: postings in it
        ("block_most", pa.binary()),  # int32: largest term count in it
        ("places", pa.binary()),  # uint8 per posting: the document within its block
        ("counts", pa.binary()),  # uint8 per posting: how often it holds the term
        ("many", pa.binary()),  # int64 pairs (posting, count) for counts of 255 and more
    ]
)
INDEX_COLUMNS = (
    "n_documents long, n_terms long, terms array<binary>, held array<int>, doc_ids binary, lengths binary, block_terms binary, "
    "block_numbers binary, block_sizes binary, block_most binary, places binary, counts binary, many binary"
)


def text_terms(text: str | None) -> list[bytes]:
    """The terms of the whole text in order, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLDED).split()


class _Codes(dict):
    def __missing__(self, term: bytes) -> int:
        code = self[term] = len(self)
        return code


def _shard(ids: list[int], found: list[np.ndarray], terms: list[bytes]) -> pa.RecordBatch:
    lengths = np.array([len(f) for f in found], np.int64)
    ids = np.array(ids, np.int64)
    order = np.lexsort((ids, lengths))
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    keys, counts = np.unique(np.concatenate(found) * SHARD_DOCUMENTS + np.repeat(number, lengths), return_counts=True)
    blocks = keys // BLOCK_DOCUMENTS
    start = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1]]))
    held = np.bincount(keys // SHARD_DOCUMENTS, minlength=len(terms))
    per_term = SHARD_DOCUMENTS // BLOCK_DOCUMENTS
    large = np.flatnonzero(counts >= MANY)
    row = [
        len(ids),
        int(lengths.sum()),
        terms,
        held.astype(np.int32),
        ids[order],
        lengths[order],
        (blocks[start] // per_term).astype(np.int32),
        (blocks[start] % per_term).astype(np.uint8),
        np.diff(np.concatenate([start, [len(keys)]])).astype(np.uint16),
        np.maximum.reduceat(counts, start).astype(np.int32),
        (keys % BLOCK_DOCUMENTS).astype(np.uint8),
        np.minimum(counts, MANY).astype(np.uint8),
        np.stack([large, counts[large]]),
    ]
    values = [v.tobytes() if pa.types.is_binary(f.type) else v for v, f in zip(row, INDEX, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, INDEX, strict=True)], schema=INDEX)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, found, codes, size = [], [], _Codes(), 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            terms = text_terms(text.as_py())
            if not terms:
                continue
            if ids and (size + len(terms) > SHARD_TERMS or len(ids) == SHARD_DOCUMENTS):
                yield _shard(ids, found, list(codes))
                ids, found, codes, size = [], [], _Codes(), 0
            ids.append(doc_id.as_py())
            found.append(np.fromiter(map(codes.__getitem__, terms), np.int64, len(terms)))
            size += len(terms)
    if ids:
        yield _shard(ids, found, list(codes))


def build_index(documents: DataFrame) -> DataFrame:
    """One row per shard with the postings of its documents; save it before searching.

    A shard holds at most 65,536 documents and 3,000,000 terms, or one longer
    document.  Texts without terms and rows without id are left out; repeated
    rows are documents of their own.  Other columns are not read.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    return rows.mapInArrow(_indexed, INDEX_COLUMNS)


@dataclass(frozen=True)
class Corpus:
    """Totals over all shards: documents with a term, and their terms with repeats."""

    documents: int
    terms: int

    def weight(self, held: int) -> int:
        """What a term counts that ``held`` documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * held + 1)))

    def length_norms(self, lengths: np.ndarray) -> np.ndarray:
        """The part of the divisor that grows with a document's length."""
        if len(lengths) and 50 * int(lengths.max()) * self.documents >= 1 << 63:
            lengths = lengths.astype(object)
        return 20 * (50 + (50 * lengths * self.documents // self.terms).astype(np.int64))


def impact(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """How much a term that occurs ``counts`` times adds, before its weight; grows with counts, falls with length."""
    return 1_000_000_000 * counts // (1000 * counts + norms)


class Shard:
    """The lists of a shard for some terms, with the upper bounds of their blocks."""

    def __init__(self, row: dict, terms: pa.Array, weights: np.ndarray, corpus: Corpus):
        def column(name: str, kind) -> np.ndarray:
            return np.frombuffer(row[name].as_buffer(), kind)

        self.doc_ids = column("doc_ids", np.int64)
        self.norms = corpus.length_norms(column("lengths", np.int64))
        self.places, self.counts = column("places", np.uint8), column("counts", np.uint8)
        self.many = column("many", np.int64).reshape(2, -1)
        self.numbers = column("block_numbers", np.uint8).astype(np.int64)
        self.ends = np.cumsum(column("block_sizes", np.uint16).astype(np.int64))
        block_terms = column("block_terms", np.int32)
        most = column("block_most", np.int32).astype(np.int64)
        # The place of each wanted term among the shard's terms, or null.
        codes = pc.index_in(terms, value_set=row["terms"].values)
        self.lists = {}
        for i, code in enumerate(codes.to_pylist()):
            if code is not None and weights[i]:
                low, high = np.searchsorted(block_terms, [code, code + 1])
                # The first document of a block is its shortest.
                bounds = weights[i] * impact(most[low:high], self.norms[self.numbers[low:high] * BLOCK_DOCUMENTS])
                self.lists[i] = (int(low), int(weights[i]), bounds)

    def postings(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in ``blocks`` and how often they hold the blocks' term."""
        ends = self.ends[blocks]
        starts = np.where(blocks > 0, self.ends[blocks - 1], 0)
        sizes = ends - starts
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        counts = self.counts[at].astype(np.int64)
        large = np.flatnonzero(counts == MANY)
        if len(large):
            counts[large] = self.many[1][np.searchsorted(self.many[0], at[large])]
        return np.repeat(self.numbers[blocks] * BLOCK_DOCUMENTS, sizes) + self.places[at], counts

    def best(self, terms: list[int], threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """``(doc_ids, scores)`` of all documents that score at least ``threshold``, which is above zero."""
        lists = sorted((self.lists[t] for t in terms if t in self.lists), key=lambda x: int(x[2].max()))
        most = np.cumsum([int(bounds.max()) for _, _, bounds in lists])
        optional = int(np.searchsorted(most, threshold))
        scores = np.zeros(len(self.doc_ids), np.int64)
        for first, weight, bounds in lists[optional:]:
            documents, counts = self.postings(np.arange(first, first + len(bounds)))
            scores[documents] += weight * impact(counts, self.norms[documents])
        left = np.flatnonzero(scores)
        for i in range(optional - 1, -1, -1):
            first, weight, bounds = lists[i]
            others = int(most[i - 1]) if i else 0
            here = np.full(SHARD_DOCUMENTS // BLOCK_DOCUMENTS, -1)
            here[self.numbers[first : first + len(bounds)]] = np.arange(len(bounds))
            block = here[left // BLOCK_DOCUMENTS]
            able = scores[left] + np.where(block >= 0, bounds[block], 0) + others >= threshold
            left, block = left[able], block[able]
            wanted = np.unique(block[block >= 0])
            if len(wanted):
                documents, counts = self.postings(first + wanted)
                scores[documents] += weight * impact(counts, self.norms[documents])
        left = left[scores[left] >= threshold]
        return self.doc_ids[left], scores[left]


def _searched(batches: Iterator[pa.RecordBatch], queries, terms, weights, corpus: Corpus, top: int) -> Iterator[pa.RecordBatch]:
    """Each query's best documents of all shards that come in."""
    terms = pa.array(terms, pa.binary())
    heaps = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
    for batch in batches:
        for i in range(batch.num_rows):
            shard = Shard({n: batch.column(n)[i] for n in batch.schema.names}, terms, weights, corpus)
            for q, (_, own) in enumerate(queries):
                ids, scores = heaps[q]
                # A score equal to the last one's still gets in by a smaller id.
                more, theirs = shard.best(own, int(scores[-1]) if len(scores) == top else 1)
                if len(more):
                    ids, scores = np.concatenate([ids, more]), np.concatenate([scores, theirs])
                    order = np.lexsort((ids, -scores))[:top]
                    heaps[q] = (ids[order], scores[order])
    for q, (ids, scores) in enumerate(heaps):
        if len(ids):
            columns = [pa.array(np.full(len(ids), q)), pa.array([queries[q][0]] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])


def search(index: DataFrame, items: DataFrame, top: int = TOP, block_chars: int = QUERY_BLOCK_CHARS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` best documents for the text of each item.

    ``index`` is a saved result of :func:`build_index`.  A document scores by
    the item's distinct terms it holds: rare terms count more, repeats less and
    less, and long documents need more of them.  Equal scores rank by ``doc_id``;
    documents without any of the terms are not listed.  Items go to the tasks in
    blocks of ``block_chars`` characters, each searched in one pass over the
    index.  Equal rows of ``items`` count once; different texts under one id are
    ranked each; items without terms give no rows.
    """
    spark = index.sparkSession
    totals = index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    corpus = Corpus(totals[0] or 0, totals[1] or 0)
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    if not corpus.documents:
        return out
    held = index.select(F.explode(F.arrays_zip("terms", "held")).alias("t")).select("t.terms", "t.held")
    for block in text_blocks(items, "item_id", block_chars):
        own = [(item_id, set(text_terms(text))) for item_id, text in block]
        terms = sorted(set().union(*(t for _, t in own)))
        if not terms:
            continue
        # The block's own terms, so bounded like the block.
        wanted = spark.createDataFrame([(t,) for t in terms], "terms binary")
        counts = {bytes(r["terms"]): r["n"] for r in held.join(F.broadcast(wanted), "terms").groupBy("terms").agg(F.sum("held").alias("n")).collect()}
        place = {t: i for i, t in enumerate(terms)}
        weights = np.array([corpus.weight(counts[t]) if t in counts else 0 for t in terms], np.int64)
        queries = [(item_id, sorted(place[t] for t in texts)) for item_id, texts in own]
        shared = spark.sparkContext.broadcast((queries, terms, weights, corpus, top))
        found = index.mapInArrow(
            lambda batches, shared=shared: _searched(batches, *shared.value), "query long, item_id long, doc_id long, score long"
        )
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        out = out.unionByName(best.select("item_id", "rank", "doc_id", "score"))
    return out


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """:func:`search` for ``items`` in a new index of ``documents``, kept in the shared folder."""
    work = Workspace(documents.sparkSession, "lexical-search")
    return search(work.save(build_index(documents), "index"), items, top)
