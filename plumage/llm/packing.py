"""Mixture-controlled packing of documents into sequences of fixed length.

Every source is a queue of documents.  Deficit round-robin decides whose turn
it is: in each round, as long as one sequence, a source earns tokens in
proportion to its target share, and it may send a packet (part of a document)
once what it has earned and not yet spent covers the packet.  So each sequence
holds the target mixture up to a packet per source, and what is missing is made
up for in the next ones.

Documents are dealt to shards by hash.  The debts between sources at the start
of a shard follow from the token counts of the shards before it, so shards are scheduled side by
side as if one scheduler had passed from one to the next, and sequences run
across their borders.  A source that runs out before its shard does is owed the
rest in the next one.  Only the last sequence of all is not full.
"""

from __future__ import annotations

import functools
import heapq
import json
import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plumage.llm.frames import Workspace, groups

SEQUENCE_TOKENS = 2048
PACKET_TOKENS = 512
SHARD_DOCUMENTS = 20_000
END_ID = 1
LONG_SPACE = 10_000
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")
PACKED = pa.schema(
    [("doc_id", pa.int64()), ("source", pa.string())]
    + [(n, pa.int64()) for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    + [("ids", pa.binary())]
)
PIECES = "row long, pieces array<struct<start:long,length:long,position:long>>"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte, and that byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Token ids of whole texts as packed integers.

    For a byte-level vocabulary whose merges are numbered in order, the same
    vocabulary is given to ``tiktoken``, which finds the same ids about five
    times faster.  Other tokenizers, texts that hold a special token's name
    and texts with very long white space, for which ``tiktoken`` runs out of
    stack, are encoded by ``tokenizers``.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        added = [t["content"] for t in spec.get("added_tokens") or []]
        self._special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        before, model, self._fast = spec.get("pre_tokenizer") or {}, spec["model"], None
        byte_level = before.get("type") == "ByteLevel" and before.get("use_regex", True)
        if byte_level and not before.get("add_prefix_space") and not spec.get("normalizer") and model["type"] == "BPE":
            vocabulary, letters = model["vocab"], byte_letters()
            merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
            if merged == sorted(merged) and not model.get("ignore_merges"):
                ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t not in added}
                self._fast = tiktoken.Encoding("same", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> list[int]:
        if self._fast and not (len(text) > LONG_SPACE and _LONG_SPACE.search(text)):
            return self._fast.encode_ordinary(text)
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        """The ids as packed integers; a special token's name gives that token."""
        self._tokenizer.encode_special_tokens = False
        special = self._special.search(text)
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids if special else self._ids(text)
        return np.fromiter(ids, self.dtype, len(ids)).tobytes()

    def plain_ids(self, text: str) -> list[int]:
        """The ids with special tokens' names taken as ordinary text."""
        self._tokenizer.encode_special_tokens = True
        return self._ids(text)

    @property
    def splits_at_spaces(self) -> bool:
        """Whether no token crosses from one word to the next at a single space."""
        return self._fast is not None

    def tokens(self) -> list[str]:
        """Each id's entry in the vocabulary."""
        return [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]


@functools.lru_cache(maxsize=2)
def load_encoder(tokenizer_file: str) -> TextEncoder:
    return TextEncoder(tokenizer_file)


def encoded_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, source, tokens, ids)``: each document's ids with the end id, and their number."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file)
        end = np.array([END_ID], encoder.dtype).tobytes()
        for batch in batches:
            ids = [encoder.encode(t.as_py() or "") + end for t in batch.column(2)]
            tokens = pa.array([len(x) // encoder.dtype.itemsize for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), tokens, pa.array(ids, pa.binary())], ["doc_id", "source", "tokens", "ids"]
            )

    source = F.col("source").cast("string") if "source" in documents.columns else F.lit("")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(source, F.lit("")).alias("source"), "text")
    return rows.mapInArrow(encoded, "doc_id long, source string, tokens long, ids binary")


def packets(queues: dict[str, list[tuple[int, int]]], shares: dict[str, float], debts: dict[str, float], round_tokens: int):
    """``(row, start, length)`` in the order of deficit round-robin.

    ``queues`` holds ``(row, tokens)`` per source, ``shares`` the target
    proportions, ``debts`` the tokens owed to each source at the start.  Rounds
    in which no source can send are skipped by working out when each one can.
    """
    heads, turns, earned = {}, [], {}

    def wait(source: str, now: int) -> None:
        row, tokens, start = heads[source]
        size = min(PACKET_TOKENS, tokens - start)
        quantum = max(shares.get(source, 0.0), 1e-9) * round_tokens
        due = max(now, math.ceil((size - earned[source]) / quantum))
        heapq.heappush(turns, (due, source, row, start, size))

    for source, queue in sorted(queues.items()):
        queue.reverse()
        heads[source] = (*queue.pop(), 0)
        earned[source] = debts.get(source, 0.0)
        wait(source, 0)
    while turns:
        now, source, row, start, size = heapq.heappop(turns)
        yield row, start, size
        earned[source] -= size
        tokens = heads[source][1]
        if start + size < tokens:
            heads[source] = (row, tokens, start + size)
        elif queues[source]:
            heads[source] = (*queues[source].pop(), 0)
        else:
            continue
        wait(source, now)


def _scheduled(batches: Iterator[pa.RecordBatch], sequence_tokens: int) -> Iterator[pa.RecordBatch]:
    for table in groups(batches, "shard"):
        queues, shares, debts = defaultdict(list), {}, {}
        for r in table.to_pylist():
            queues[r["source"]].append((r["row"], r["tokens"]))
            shares[r["source"]], debts[r["source"]] = r["share"], r["debt"]
        position = table.column("before")[0].as_py()
        pieces = defaultdict(list)
        for row, start, size in packets(queues, shares, debts, sequence_tokens):
            own = pieces[row]
            while size:
                length = min(size, sequence_tokens - position % sequence_tokens)
                last = own[-1] if own else None
                if last and last["position"] + last["length"] == position and position % sequence_tokens:
                    last["length"] += length
                else:
                    own.append({"start": start, "length": length, "position": position})
                start, size, position = start + length, size - length, position + length
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("position", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(pieces), pa.int64()), pa.array(list(pieces.values()), kind)], ["row", "pieces"]
        )


def schedule(lengths: DataFrame, shares: DataFrame | None, sequence_tokens: int, shard_documents: int) -> DataFrame:
    """``(row, pieces)``: where each part of each document of ``lengths`` goes.

    ``lengths`` has ``row``, ``source`` and ``tokens``; ``shares`` has
    ``source`` and ``share`` or is ``None`` for the corpus's own proportions.
    Only counts per shard and source are added up across shards.
    """
    shards = max(1, -(-lengths.count() // shard_documents))
    rows = lengths.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("long"))
    sums = rows.groupBy("shard", "source").agg(F.sum("tokens").alias("own"))
    if shares is None:
        total = lengths.agg(F.sum("tokens")).first()[0] or 1
        shares = lengths.groupBy("source").agg((F.sum("tokens") / total).alias("share"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard: a shard stands for thousands of documents.
    starts = sums.groupBy("shard").agg(F.sum("own").alias("size")).select(
        "shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")
    )
    sent = F.coalesce(F.sum("own").over(earlier.partitionBy("source").orderBy("shard")), F.lit(0))
    # A source without documents in a shard has no row there; sums of its earlier shards still carry.
    state = (
        sums.withColumn("sent", sent)
        .join(shares, "source", "left")
        .join(starts, "shard")
        .select(
            "shard",
            "source",
            "before",
            F.coalesce(F.col("share"), F.lit(0.0)).cast("double").alias("share"),
            (F.coalesce(F.col("share"), F.lit(0.0)) * F.col("before") - F.col("sent")).cast("double").alias("debt"),
        )
    )
    ready = rows.join(state, ["shard", "source"]).select("shard", "source", "row", "tokens", "before", "share", "debt")
    return (
        ready.repartition("shard")
        .sortWithinPartitions("shard", "source", "row")
        .mapInArrow(lambda batches: _scheduled(batches, sequence_tokens), PIECES)
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    shares: DataFrame | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Pack all documents; one row per piece with the piece's ``ids``.

    Returns ``doc_id``, ``source``, ``start``, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset``, ``ids`` (packed little-endian) and
    ``ids_crc32``, the CRC-32 of the ids as unsigned 32-bit little-endian
    integers.  A null or empty text is its end id alone.  Repeated rows are
    packed each.  A missing source is a source of its own.  If ``shares`` asks
    for more of a source than there is, the others fill its place; nothing is
    left out.
    """
    work = Workspace(documents.sparkSession, "packing")
    encoded = encoded_documents(documents, tokenizer_file).withColumn("row", F.monotonically_increasing_id())
    tokens = work.save(encoded, "tokens")
    placed = schedule(tokens.select("row", "source", "tokens"), shares, sequence_tokens, shard_documents)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = load_encoder(tokenizer_file).dtype
        for batch in batches:
            out = defaultdict(list)
            columns = (batch.column(i) for i in range(batch.num_columns))
            for doc_id, source, size, data, pieces in zip(*columns, strict=True):
                ids = np.frombuffer(data.as_buffer(), dtype)
                for p in pieces.as_py():
                    own = ids[p["start"] : p["start"] + p["length"]]
                    values = (
                        doc_id.as_py(), source.as_py(), p["start"], p["length"], zlib.crc32(own.astype("<u4").tobytes()),
                        size.as_py(), p["position"] // sequence_tokens, p["position"] % sequence_tokens, own.tobytes(),
                    )
                    for field, value in zip(PACKED, values, strict=True):
                        out[field.name].append(value)
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in PACKED], schema=PACKED)

    return tokens.join(placed, "row").select("doc_id", "source", "tokens", "ids", "pieces").mapInArrow(
        cut,
        "doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
