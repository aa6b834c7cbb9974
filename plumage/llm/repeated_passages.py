"""Removal of passages that occur more than once in the corpus.

Every 200-byte string of a text is assigned to an anchor: the 64-byte string
within it that has the least hash.  Equal strings have equal anchors, so
consecutive strings with one anchor travel together as one short piece, and
only pieces with the same anchor need to be compared.  Pieces whose anchor
occurs once hold nothing repeated, and equal pieces are repeated throughout;
both are settled by counting hashes.  The texts of the other pieces, where
repeated passages begin, end or differ, are gathered by anchor, and a run-length
index of their suffixes marks the matches.

An anchor shared by very many different pieces would make a large group.  Its
pieces are cut again with anchors as long as the strings themselves, which
leaves only equal strings together and needs counting alone.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.frames import Workspace, groups
from plumage.llm.run_length_index import long_matches
from plumage.llm.shingles import MIX, mixed

MATCH_BYTES = 200
ANCHOR_BYTES = 64
CHUNK_BYTES = 1 << 20
INDEX_BYTES = 1 << 20
GROUP_PIECES = 20_000
BASE = 0xD1342543DE82EF95
PIECES = "id long, key long, start long, count int, anchor long, piece long, copies int"


@functools.lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte, and powers of the base and of its inverse, modulo 2**64."""
    n = CHUNK_BYTES + 1
    inverse = pow(BASE, -1, 1 << 64)
    out = []
    for base in (BASE, inverse):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return mixed(np.arange(1, 257, dtype=np.uint64) * MIX), *out


def cut_pieces(text: np.ndarray, ends: np.ndarray, anchor: int, length: int = MATCH_BYTES):
    """The pieces of texts laid end to end: ``(start, count, anchor, piece)`` arrays.

    ``ends`` holds where each text ends.  A piece stands for ``count``
    consecutive ``length``-byte strings from ``start`` on; the last two arrays
    are hashes of its anchor and of its bytes.
    """
    n = len(text)
    table, powers, inverse = _powers()
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(table[text] * powers[:n], out=sums[1:])

    def hashes(at, size):
        return mixed((sums[at + size] - sums[at]) * inverse[at])

    inside = np.zeros(n + 1, np.int32)
    begins = np.concatenate([[0], ends[:-1]])
    long_ = ends - begins >= length
    np.add.at(inside, begins[long_], 1)
    np.add.at(inside, ends[long_] - length + 1, -1)
    valid = np.cumsum(inside[: n - length + 1]) > 0 if n >= length else np.zeros(0, bool)
    if not valid.any():
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    low = np.uint64(2 * CHUNK_BYTES - 1)
    best = (mixed((sums[anchor:] - sums[:-anchor]) * inverse[: n - anchor + 1]) & ~low) | np.arange(n - anchor + 1, dtype=np.uint64)
    window, width = length - anchor + 1, 1
    while width * 2 <= window:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    if width < window:
        best = np.minimum(best[: len(best) - (window - width)], best[window - width :])
    chosen = (best & low).astype(np.int64)
    edge = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (valid[1:] != valid[:-1])])
    start = np.flatnonzero(edge)
    count = np.diff(np.concatenate([start, [len(chosen)]]))
    keep = valid[start]
    start, count = start[keep], count[keep]
    # Two strings cover the piece, which is shorter than both together.
    piece = mixed(hashes(start, length) + hashes(start + count - 1, length) * MIX + count.astype(np.uint64))
    return start, count, hashes(chosen[start], anchor), piece


def _chunks(rows: Iterator[tuple[int, int, bytes]]) -> Iterator[tuple[list, list, list, bytes]]:
    """Texts laid end to end up to the chunk size; longer ones in parts that overlap by all but one byte of a match."""
    ids, keys, parts, size = [], [], [], 0
    step = CHUNK_BYTES - MATCH_BYTES + 1
    for row_id, key, data in rows:
        for at in range(0, max(1, len(data) - MATCH_BYTES + 1), step):
            part = data[at : at + CHUNK_BYTES]
            if parts and size + len(part) > CHUNK_BYTES:
                yield ids, keys, parts
                ids, keys, parts, size = [], [], [], 0
            ids.append(row_id)
            keys.append(key)
            parts.append((at, part))
            size += len(part)
    if parts:
        yield ids, keys, parts


def _cut(batches: Iterator[pa.RecordBatch], anchor: int) -> Iterator[pa.RecordBatch]:
    """Pieces of all texts.  Pieces found twice in a chunk are counted there and marked as repeated at once.

    Such marks carry no anchor; runs of them are joined.
    """
    rows = (r for b in batches for r in zip(*(b.column(i).to_pylist() for i in range(3)), strict=True))
    names = [c.split()[0] for c in PIECES.split(", ")]
    for ids, keys, parts in _chunks(rows):
        text = np.frombuffer(b"".join(p for _, p in parts), np.uint8)
        ends = np.cumsum([len(p) for _, p in parts])
        start, count, anchors, piece = cut_pieces(text, ends, anchor)
        if not len(start):
            continue
        own = np.searchsorted(ends, start, side="right")
        _, first, which, copies = np.unique(piece, return_index=True, return_inverse=True, return_counts=True)
        known = np.flatnonzero(copies[which] > 1)
        apart = (start[known][1:] != (start + count)[known][:-1]) | (own[known][1:] != own[known][:-1])
        heads = np.concatenate([[0], np.flatnonzero(apart) + 1])[: len(known)]
        runs = np.add.reduceat(count[known], heads) if len(known) else count[:0]
        at = np.concatenate([first, known[heads]])
        shift = np.array([a for a, _ in parts]) - np.concatenate([[0], ends[:-1]])
        marked = np.arange(len(at)) >= len(first)
        columns = [
            pa.array(np.array(ids, np.int64)[own[at]]),
            pa.array(np.array(keys, np.int64)[own[at]]),
            pa.array(start[at] + shift[own[at]]),
            pa.array(np.concatenate([count[first], runs]).astype(np.int32)),
            pa.array(anchors[at].view(np.int64), mask=marked),
            pa.array(piece[at].view(np.int64), mask=marked),
            pa.array(np.concatenate([copies, np.zeros(len(heads), np.int64)]).astype(np.int32)),
        ]
        yield pa.RecordBatch.from_arrays(columns, names)


def _texts_of_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [
            (p["anchor"], p["piece"], data[p["start"] : p["start"] + p["count"] + MATCH_BYTES - 1])
            for data, pieces in zip(batch.column(0), batch.column(1), strict=True)
            for data in [data.as_py()]
            for p in pieces.as_py()
        ]
        for at in range(0, len(out), 10_000):
            columns = zip(*out[at : at + 10_000], strict=True)
            types = [pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["anchor", "piece", "data"]
            )


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated strings of pieces sorted by anchor, found in blocks of whole groups."""

    def matched(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        out = []
        for (anchor, piece, _), found in zip(held, long_matches([d for _, _, d in held], MATCH_BYTES), strict=True):
            for run in np.split(found, np.flatnonzero(np.diff(found) > 1) + 1):
                if len(run):
                    out.append((anchor, piece, int(run[0]), len(run)))
        columns = zip(*out, strict=True) if out else [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["anchor", "piece", "skip", "found"]
        )

    held, size = [], 0
    for table in groups(batches, "anchor"):
        rows = list(zip(*(table.column(c).to_pylist() for c in ("anchor", "piece", "data")), strict=True))
        held += rows
        size += sum(len(d) for _, _, d in rows)
        if size >= INDEX_BYTES:
            yield matched(held)
            held, size = [], 0
    if held:
        yield matched(held)


def _marks(work: Workspace, texts: DataFrame, anchor: int, name: str) -> DataFrame:
    """``(id, key, start, count)``: runs of repeated strings in ``texts`` (``id``, ``key``, ``data``)."""
    pieces = work.save(texts.select("id", "key", "data").mapInArrow(lambda b: _cut(b, anchor), PIECES), f"{name}-pieces")
    repeated = (
        pieces.where("anchor is not null")
        .groupBy("anchor")
        .agg(F.sum("copies").alias("n"), F.min("piece").alias("least"), F.max("piece").alias("most"))
        .where("n > 1")
        .select("anchor", (F.col("least") == F.col("most")).alias("equal"))
    )
    shared = work.save(pieces.join(repeated, "anchor"), f"{name}-shared")
    marks = pieces.where("anchor is null").select("id", "key", "start", "count")
    # A piece with copies in its chunk is marked already.
    marks = marks.unionByName(shared.where("equal and copies = 1").select("id", "key", "start", "count"))
    if anchor == MATCH_BYTES:
        return marks
    variants = (
        shared.where("not equal")
        .groupBy("anchor", "piece")
        .agg(F.min(F.struct("id", "key", "start", "count")).alias("at"), F.sum("copies").alias("n"))
    )
    variants = work.save(variants.select("anchor", "piece", "n", "at.*"), f"{name}-variants")
    places = variants.groupBy("id", "key").agg(F.collect_list(F.struct("anchor", "piece", "start", "count")).alias("pieces"))
    data = work.save(
        texts.join(places, ["id", "key"])
        .dropDuplicates(["id", "key"])
        .select("data", "pieces")
        .mapInArrow(_texts_of_pieces, "anchor long, piece long, data binary"),
        f"{name}-texts",
    )
    large = data.groupBy("anchor").count().where(F.col("count") > GROUP_PIECES).select("anchor")
    found = (
        data.join(large, "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_indexed, "anchor long, piece long, skip int, found int")
    )
    if not large.isEmpty():
        again = data.join(large, "anchor").select(F.col("anchor").alias("id"), F.col("piece").alias("key"), "data")
        inner = _marks(work, again, MATCH_BYTES, f"{name}-large")
        found = found.unionByName(
            inner.select(
                F.col("id").alias("anchor"), F.col("key").alias("piece"), F.col("start").cast("int").alias("skip"), F.col("count").alias("found")
            )
        )
    several = variants.where("n > 1").select("anchor", "piece", F.lit(0).alias("skip"), F.col("count").alias("found"))
    partly = found.join(several, ["anchor", "piece"], "left_anti").unionByName(several)
    inner_marks = (
        shared.where("not equal and copies = 1")
        .join(partly, ["anchor", "piece"])
        .select("id", "key", (F.col("start") + F.col("skip")).alias("start"), F.col("found").alias("count"))
    )
    return marks.unionByName(inner_marks)


def without_marked(data: bytes, marks: list[dict]) -> tuple[bytes, int]:
    """What is left of a text without the marked runs of strings, and how many spans went."""
    spans: list[list[int]] = []
    for start, end in sorted((m["start"], m["start"] + m["count"] + MATCH_BYTES - 1) for m in marks):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    edges = [0, *(x for s in spans for x in s), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), len(spans)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for data, marks in zip(batch.column(1), batch.column(2), strict=True):
            data = data.as_py()
            left, spans = without_marked(data, marks.as_py() or [])
            out.append((len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore")))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        columns = zip(*out, strict=True) if out else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
            ["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"],
        )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Every document with ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``text``.

    Removes each byte that lies in a 200-byte string which also starts at
    another place of the corpus, be it in the same text.  All strings are
    judged on the texts as given.  ``text`` is what is left, without
    the parts of characters that a cut has split; the digest is of the bytes
    with those parts.  The input's columns other than ``text`` are in
    the struct ``row``, so their names cannot clash.  Null texts count as empty;
    repeated rows repeat each other.
    """
    work = Workspace(documents.sparkSession, "repeated-passages")
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    doc_id = F.col("doc_id").cast("long")
    texts = documents.select(
        F.coalesce(doc_id, F.lit(-1)).alias("id"),
        F.xxhash64(doc_id, data).alias("key"),
        data.alias("data"),
        F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text")).alias("row"),
    )
    marks = _marks(work, texts, ANCHOR_BYTES, "texts")
    by_text = marks.groupBy("id", "key").agg(F.collect_set(F.struct("start", "count")).alias("marks"))
    joined = texts.join(by_text, ["id", "key"], "left").select("row", "data", "marks")
    row = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(
        _removed, f"row {row}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"
    )
