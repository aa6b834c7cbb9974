"""Near duplicates by SuperMinHash.

Each document is the set of its word shingles.  SuperMinHash gives every shingle
a random permutation of the signature's slots; in step ``j`` it offers its
``j``-th slot a value between ``j`` and ``j + 1``.  Slots keep the least offer, so work stops at the
first step after which all are filled, and equal slots estimate the Jaccard
similarity with less variance than independent hashes.

Documents with equal sets share one representative.  Bands of the signature
bring similar representatives together; links are confirmed on the full sets, in parts
of bounded size where a bucket is large;
union-find joins them within a bucket and stars of links across buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.llm.components import linked_groups
from plumage.llm.frames import Workspace, groups
from plumage.llm.shingles import MIX, SHINGLE_WORDS, mixed, shingle_hashes

SLOTS = 64
BAND_ROWS = 4
SIMILARITY_PERCENT = 85
MISS_CHANCE = 1e-5
CHUNK_SHINGLES = 200_000
BLOCK_SHINGLES = 1_000_000
BATCH_BYTES = 4 << 20
STEP = np.uint64(1 << 48)
SIGNED = "doc_id long, text_hash long, n_shingles long, digest binary, bands array<long>"


def _signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    out = np.full((len(sets), slots), np.iinfo(np.uint64).max, np.uint64)
    sizes = np.array([len(s) for s in sets])
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = None
    for j in range(slots):
        x = mixed(elements + np.uint64((j + 1) * int(MIX) % 2**64))
        pick = j + ((x & np.uint64(0xFFFF)) % np.uint64(slots - j)).astype(np.int64)
        if j == 0:
            slot = pick
        else:
            at = np.arange(len(elements))
            slot = order[at, pick].astype(np.int64)
            order[at, pick] = order[:, j]
            order[:, j] = slot
        np.minimum.at(out.reshape(-1), owner * slots + slot, np.uint64(j) * STEP + (x >> np.uint64(16)))
        open_ = (out.max(1) >= np.uint64(j + 1) * STEP) & (sizes > 0)
        if not open_.any():
            break
        keep = open_[owner]
        if j == 0:
            pick = pick[keep]
            order = np.tile(np.arange(slots, dtype=np.uint8), (len(pick), 1))
            order[np.arange(len(pick)), pick] = 0
            order[:, 0] = pick
        else:
            order = order[keep]
        elements, owner = elements[keep], owner[keep]
    return out


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """One row of ``slots`` values per set of 64-bit hashes; empty sets get the largest value throughout.

    Sets are worked through in chunks of bounded size.
    """
    out, chunk, size = [], [], 0
    for s in sets:
        chunk.append(s)
        size += len(s)
        if size >= CHUNK_SHINGLES:
            out.append(_signatures(chunk, slots))
            chunk, size = [], 0
    if chunk:
        out.append(_signatures(chunk, slots))
    return np.concatenate(out) if out else np.empty((0, slots), np.uint64)


def slots_for(percent: int, rows: int = BAND_ROWS) -> int:
    """The fewest slots whose bands miss a pair of ``percent`` similarity with at most ``MISS_CHANCE``."""
    same = (percent / 100) ** rows
    return rows * (math.ceil(math.log(MISS_CHANCE) / math.log1p(-same)) if same < 1 else 1)


def band_keys(signature: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key per band of ``rows`` slots; bands never share keys but by chance."""
    bands = signature.reshape(len(signature), -1, rows)
    out = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2]) * MIX
    for i in range(rows):
        out = mixed(out ^ bands[:, :, i]) * MIX
    return out.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 256):
            batch = whole.slice(start, 256)
            sets = [shingle_hashes(t.as_py()) for t in batch.column(1)]
            keys = band_keys(signatures(sets, slots))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array(list(keys), pa.list_(pa.int64())),
                ],
                ["doc_id", "text_hash", "n_shingles", "digest", "bands"],
            )


def similar(common, size_a, size_b, percent: int = SIMILARITY_PERCENT):
    """Whether intersection over union reaches ``percent``, in whole numbers."""
    return 100 * common >= percent * (size_a + size_b - common)


def link_sets(sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> np.ndarray:
    """For each set the index of its group's first member, by links of at least ``percent``.

    Exact: two sets end in different groups only if no chain of links joins
    them.  A set is compared with all others at once through an inverted index.
    Sets that too few shared shingles keep from any link are passed over, and so
    are members of the first group found, since every set outside it is
    compared with them from its own side.
    """
    n = len(sets)
    parent = np.arange(n)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[code] > 1
    owner, code = owner[shared], code[shared]
    reach = np.bincount(owner, minlength=n)
    by_code = np.argsort(code, kind="stable")
    holders = owner[by_code]
    start = np.concatenate([[0], np.cumsum(np.bincount(code, minlength=len(count)))])
    own = np.concatenate([[0], np.cumsum(reach)])
    able = similar(reach, sizes, np.maximum(reach, sizes.min()), percent) & (reach > 0)
    candidates = np.flatnonzero(able)
    candidates = candidates[np.argsort(-(reach / sizes)[candidates], kind="stable")]
    for x in candidates:
        if x != candidates[0] and root(x) == root(candidates[0]):
            continue
        codes = code[own[x] : own[x + 1]]
        lengths = start[codes + 1] - start[codes]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(start[codes] - (ends - lengths), lengths)
        common = np.bincount(holders[places], minlength=n)
        for y in np.flatnonzero(similar(common, sizes[x], sizes, percent)):
            a, b = root(x), root(y)
            parent[max(a, b)] = min(a, b)
    return np.array([root(i) for i in range(n)])


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each representative's set, once for every part of a bucket that it is compared in."""
    names = ["key", "part", "node", "shingles"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def batch_of(rows):
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    rows, size = [], 0
    for batch in batches:
        for node, text, buckets in zip(*(batch.column(i) for i in range(3)), strict=True):
            data = shingle_hashes(text.as_py()).tobytes()
            for b in buckets.as_py():
                for part in b["parts"]:
                    rows.append((b["key"], part, node.as_py(), data))
                    size += len(data)
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
    if rows:
        yield batch_of(rows)


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table in groups(batches, "key", "part"):
        found = dict(zip(table.column("node").to_pylist(), table.column("shingles"), strict=True))
        if len(found) < 2:
            continue
        nodes = np.array(list(found), np.int64)
        first = link_sets([np.frombuffer(s.as_buffer(), np.uint64) for s in found.values()], percent)
        moved = first != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[first[moved]])], ["a", "b"])


def _blocks(shingles) -> Column:
    """In how many parts of about half a block to cut sets of so many shingles."""
    return F.greatest(F.ceil(shingles * 2 / BLOCK_SHINGLES), F.lit(1)).cast("long")


def first_places(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """``(node, key, parts)``: every member in one part of its bucket, and the bucket's first member in all.

    Members of a large group of near copies so meet that one copy, wherever they are, and with it each other.
    """
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    own = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")))
    parts = F.when(F.col("node") == F.col("first"), every).otherwise(own)
    return members.join(buckets, "key").select("node", "key", parts.alias("parts"))


def later_places(members: DataFrame, buckets: DataFrame, found: DataFrame) -> DataFrame:
    """``(node, key, parts)`` for buckets of several parts whose members aren't all in one group yet.

    Members outside the bucket's largest group are compared with all others; those inside have nothing to
    gain from each other.
    """
    large = buckets.where("blocks > 1").select("key")
    inside = members.join(large, "key").join(found, "node", "left").select("key", "node", "size", F.coalesce("component", "node").alias("group"))
    sizes = inside.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles"))
    main = sizes.groupBy("key").agg(F.max(F.struct("n", "group")).alias("most")).select("key", F.col("most.group").alias("main"))
    outside = F.sum(F.when(F.col("group") != F.col("main"), F.col("shingles")))
    cuts = (
        sizes.join(main, "key")
        .groupBy("key", "main")
        .agg(_blocks(F.sum("shingles")).alias("blocks"), outside.alias("outside"))
        .where("outside > 0")
        .withColumn("rows", _blocks(F.col("outside")))
    )
    own, row = F.pmod(F.xxhash64("node"), F.col("blocks")), F.pmod(F.xxhash64("node", F.lit(1)), F.col("rows"))
    zero = F.lit(0).cast("long")
    met = F.transform(F.sequence(zero, F.col("rows") - 1), lambda r: r * F.col("blocks") + own)
    asked = F.transform(F.sequence(zero, F.col("blocks") - 1), lambda c: row * F.col("blocks") + c)
    parts = F.when(F.col("group") != F.col("main"), F.array_union(met, asked)).otherwise(met)
    return inside.join(cuts, "key").select("node", "key", parts.alias("parts"))


def near_duplicates(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept, text_hash, group)`` for every document.

    Two documents are linked when their sets of five-word shingles (A-Z in
    lower case) have a Jaccard similarity of at least ``percent``; ``component_id`` is
    the least ``doc_id`` that links lead to and ``kept`` marks that document.
    With fewer than five words the whole text is one shingle.  Null texts and
    texts without words are linked with nothing, nor are rows without id; these
    have no ``group``, a number that all documents of a component share.
    Repeated rows are copies of each other.  Different texts under one id are
    compared each; ``text_hash`` (Spark's ``xxhash64``) tells them apart.  Very long
    texts count in full; other columns are not read.

    Signatures get as many bands of 4 slots as it takes to miss a pair at the
    threshold with a probability below one in 100,000: 16 at 85%, 22 at 80%.
    """
    slots = slots_for(percent)
    work = Workspace(documents.sparkSession, "near-duplicates")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    signed = work.save(rows.mapInArrow(lambda x: _signed(x, slots), SIGNED), "signed")
    # Different texts may share an id, so sets have numbers of their own.
    sets = work.save(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "text_hash")).alias("first"), F.max("n_shingles").alias("size"), F.first("bands").alias("bands")
        )
        .select("digest", "first.*", "size", "bands", F.monotonically_increasing_id().alias("node")),
        "sets",
    )
    members = sets.select("node", "size", F.explode("bands").alias("key"))
    # Bands that gather the same members need one comparison only.
    buckets = work.save(
        members.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("size").alias("shingles"),
            F.min("node").alias("first"),
            F.bit_xor(F.xxhash64("node")).alias("who"),
            F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("same"),
        )
        .where("n > 1")
        .groupBy("n", "shingles", "first", "who", "same")
        .agg(F.min("key").alias("key"))
        .select("key", "first", F.when(F.col("shingles") <= BLOCK_SHINGLES, F.lit(1)).otherwise(_blocks(F.col("shingles"))).cast("long").alias("blocks")),
        "buckets",
    )

    def compared(places: DataFrame) -> DataFrame:
        wanted = places.groupBy("node").agg(F.collect_list(F.struct("key", "parts")).alias("buckets"))
        return (
            rows.join(wanted.join(sets.select("node", "doc_id", "text_hash"), "node"), ["doc_id", "text_hash"])
            .select("node", "text", "buckets")
            .mapInArrow(_placed, "key long, part long, node long, shingles binary")
            .repartition("key", "part")
            .sortWithinPartitions("key", "part", "node")
            .mapInArrow(lambda x: _linked(x, percent), "a long, b long")
        )

    edges = work.save(compared(first_places(members, buckets)), "edges")
    found = linked_groups(work, edges)
    if not buckets.where("blocks > 1").isEmpty():
        more = compared(later_places(members, buckets, found))
        found = linked_groups(work, edges.unionByName(more), "all-links")
    member = sets.join(found, "node", "left").select("digest", "doc_id", F.coalesce("component", "node").alias("group"))
    least = member.groupBy("group").agg(F.min("doc_id").alias("least"))
    return (
        signed.withColumn("digest", F.when(F.col("doc_id").isNotNull(), F.col("digest")))
        .join(member.join(least, "group").select("digest", "group", "least"), "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), "text_hash", "group")
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash", "group")
    )
