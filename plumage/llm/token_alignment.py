"""Which tokens of one tokenizer overlap which tokens of another.

Both tokenizers cut the same bytes, so each gives an ascending list of token ends.
Merging the two lists tells everything: between two neighbouring ends of the merged
list lies exactly one token of each side, so every distinct end stands for one link,
and an end that both lists hold closes a group of tokens.

The merge is divided by merge path.  The path through both lists crosses each diagonal
once, at a place that a binary search finds without merging anything.  So a batch
of words, or one very long stretch, falls apart into independent pieces of equal work; each
gives its links and common ends, and groups that cross a border are put together from
the running number of common ends.

Both sides' tokens end where a word ends, so a word is merged once however often it
occurs, and a text is the sequence of its words.

Links are counted for the whole corpus by pairs of ids.  Texts travel in
chunks that list each of their words and pairs once, so a frequent pair costs one row per chunk.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.frames import Workspace
from plumage.llm.packing import byte_letters, load_encoder
from plumage.llm.token_counts import SPACE_MARK, load_tokenizer, split_text

PIECE_ENDS = 1 << 16
BATCH_BYTES = 1 << 19
PART_CHARS = 1 << 12
MEMO_WORDS = 60_000
CHUNK_WORDS = 500_000
PAIR_BASE = 1 << 32  # a pair is the first id times this plus the second

CHUNKS = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("totals", pa.binary()),  # int64 rows: tokens of A, tokens of B, groups, links, words
        ("digests", pa.list_(pa.string())),
        ("pairs", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int64())),
        ("words", pa.binary()),  # uint32: the number of each word, text by text
        ("n_links", pa.binary()),  # uint32: the links of each distinct word
        ("links", pa.binary()),  # uint32: for each link its place in ``pairs``, distinct word by word
    ]
)
CHUNK_COLUMNS = (
    "doc_ids array<long>, totals binary, digests array<string>, pairs array<long>, counts array<long>, "
    "words binary, n_links binary, links binary"
)
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def path_pieces(a: np.ndarray, b: np.ndarray, piece_ends: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two ascending lists so that pieces can be merged on their own.

    Piece ``k`` merges ``a[i[k]:i[k + 1]]`` with ``b[j[k]:j[k + 1]]``, about ``piece_ends`` numbers
    in all.  Equal numbers never fall into different pieces.
    """
    diagonals = np.arange(0, len(a) + len(b) + piece_ends, piece_ends).clip(max=len(a) + len(b))
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        right = np.zeros(len(low), bool)
        right[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
    i, j = low, diagonals - low
    # A number of ``a`` goes first; its equal in ``b`` follows it into the piece.
    inner = np.flatnonzero((i > 0) & (j < len(b)))
    j[inner] += a[i[inner] - 1] == b[j[inner]]
    return i, j


def merged_ends(a: np.ndarray, b: np.ndarray, piece_ends: int = PIECE_ENDS):
    """``(ends, in_a, in_b, common)``: all distinct ends, the token of each side that ends or spans there, and whether both end."""
    i, j = path_pieces(a, b, piece_ends)
    out = []
    for a0, a1, b0, b1 in zip(i, i[1:], j, j[1:], strict=False):
        own_a, own_b = a[a0:a1], b[b0:b1]
        ends = np.concatenate([own_a, own_b])
        ends.sort(kind="stable")
        fresh = np.concatenate([[True], ends[1:] != ends[:-1]])[: len(ends)]
        common = np.diff(np.append(np.flatnonzero(fresh), len(ends))) == 2
        ends = ends[fresh]
        out.append((ends, a0 + np.searchsorted(own_a, ends), b0 + np.searchsorted(own_b, ends), common))
    return tuple(map(np.concatenate, zip(*out, strict=True)))


class Tokenizers:
    """Ids of both tokenizers for a word, and the bytes of each id.

    Neither tokenizer has a token that crosses a single space, so texts are encoded
    word by word; where spaces stand in runs, the stretch around them is taken as one word.
    """

    def __init__(self, byte_level_file: str, piece_file: str):
        encoder = load_encoder(byte_level_file)
        letters = byte_letters()
        a = [bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode() for t in encoder.tokens()]
        pieces, splittable = load_tokenizer(piece_file)
        b = []
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            b.append(bytes([int(piece[1:-1], 16)]) if pieces.is_byte(i) else piece.replace(SPACE_MARK, " ").encode())
        self._by_word = splittable and encoder.splits_at_spaces
        self._encoder, self._pieces, self._tokens = encoder, pieces, (a, b)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x], np.int64) for x in (a, b))
        self.a_digits, self.b_digits = _digits(len(a)), _digits(len(b))

    def words(self, text: str | None) -> list[str]:
        """The stretches of a text that can be encoded on their own, each with a space in front."""
        if not text:
            return []
        words = []
        for part in split_text(text, PART_CHARS) if self._by_word else [text]:
            own = part.split(" ")
            words += own if self._by_word and not (SPACE_MARK in part or "" in own or any(map(str.isspace, own))) else [part]
        return words

    def encode(self, words: list[str]) -> Iterator[tuple[list[str], list[np.ndarray] | None]]:
        """Words in groups with both sides' ids, or with ``None`` for a word whose bytes a tokenizer changes.

        Words without white space around them are encoded together.
        """
        together = []
        for word in words:
            if self._by_word and " " not in word and SPACE_MARK not in word and word.strip() == word:
                together.append(word)
            else:
                yield from self._encoded([word])
        if together:
            yield from self._encoded(together)

    def _encoded(self, words: list[str]) -> Iterator[tuple[list[str], list[np.ndarray] | None]]:
        text = " ".join(words)
        ids = self._encoder.plain_ids(" " + text), self._pieces.encode(text, num_threads=1)
        given = (" " + text).encode("utf-8", "surrogatepass")
        if all(b"".join(map(t.__getitem__, own)) == given for t, own in zip(self._tokens, ids, strict=True)):
            yield words, [np.array(own, np.int64) for own in ids]
        elif len(words) == 1:
            yield words, None
        else:
            part = -(-len(words) // 32)
            for start in range(0, len(words), part):
                yield from self._encoded(words[start : start + part])


@functools.lru_cache(maxsize=2)
def load_tokenizers(byte_level_file: str, piece_file: str) -> Tokenizers:
    return Tokenizers(byte_level_file, piece_file)


def _digits(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of each number below ``n`` with room for a separator, and how many they are."""
    width = len(str(n)) + 1
    text = b"".join(str(i).encode().ljust(width) for i in range(n))
    return np.frombuffer(text, np.uint8).reshape(n, width), np.array([len(str(i)) for i in range(n)])


def group_texts(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, tokenizers: Tokenizers) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;a3|b2,b3;`` and where each group's text ends.

    ``a_ends`` and ``b_ends`` count the tokens of each side up to the end of each group.
    """
    a_sizes, b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    order_a = np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)
    order_b = np.arange(len(b)) + np.repeat(a_ends, b_sizes)
    width = max(tokenizers.a_digits[0].shape[1], tokenizers.b_digits[0].shape[1])
    letters = np.zeros((len(a) + len(b), width), np.uint8)
    sizes = np.zeros(len(letters), np.int64)
    for ids, order, ends, last, (digits, lengths) in (
        (a, order_a, a_ends, b"|", tokenizers.a_digits),
        (b, order_b, b_ends, b";", tokenizers.b_digits),
    ):
        marks = np.full(len(ids), ord(","), np.uint8)
        marks[ends - 1] = ord(last)
        letters[order, : digits.shape[1]] = digits[ids]
        letters[order, lengths[ids]] = marks
        sizes[order] = lengths[ids] + 1
    text = letters[np.arange(width) < sizes[:, None]].tobytes()
    return text, np.cumsum(sizes)[a_ends + b_ends - 1]


def _aligned_batch(words: list[str], a: np.ndarray, b: np.ndarray, tokenizers: Tokenizers):
    """``(totals, groups, pairs)`` of words laid end to end: a row of totals and the groups' text per word, the pair of each link."""
    word_ends = np.cumsum([len(word.encode("utf-8", "surrogatepass")) + 1 for word in words])
    a_ends, b_ends = np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])
    ends, in_a, in_b, common = merged_ends(a_ends, b_ends)
    links = np.searchsorted(ends, word_ends) + 1
    groups = np.cumsum(common)[links - 1]
    text, group_ends = group_texts(a, b, in_a[common] + 1, in_b[common] + 1, tokenizers)
    cuts = [0, *group_ends[groups - 1].tolist()]
    texts = [text[x : y - 1] for x, y in zip(cuts, cuts[1:], strict=False)]
    last = [in_a[links - 1] + 1, in_b[links - 1] + 1, groups, links]
    return np.diff(np.stack(last, axis=1), axis=0, prepend=0), texts, a[in_a] * PAIR_BASE + b[in_b]


class AlignedWords:
    """How both sides' tokens overlap in each word, found once per word."""

    def __init__(self, tokenizers: Tokenizers):
        self._tokenizers = tokenizers
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.groups: dict[str, bytes] = {}
        self.changed: set[str] = set()
        self._totals, self._pairs = [np.zeros((0, 4), np.int64)], [np.zeros(0, np.int64)]

    def __len__(self) -> int:
        return len(self.places) + len(self.changed)

    def learn(self, words: set[str]) -> None:
        for new, ids in self._tokenizers.encode(list(words.difference(self.places, self.changed))):
            if ids is None:
                self.changed.update(new)
                continue
            totals, groups, pairs = _aligned_batch(new, *ids, self._tokenizers)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
            self.groups.update(zip(new, groups, strict=True))
            self._totals.append(totals)
            self._pairs.append(pairs)

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """The totals of each word by its place, and the pairs of all words' links in that order."""
        self._totals, self._pairs = [np.concatenate(self._totals)], [np.concatenate(self._pairs)]
        return self._totals[0], self._pairs[0]


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each stretch of ``values``; ``sizes`` holds their lengths."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0, dtype=np.int64)])
    return np.diff(total[np.cumsum(sizes)], axis=0, prepend=total[:1])


def _chunks(batches: Iterator[pa.RecordBatch], byte_level_file: str, piece_file: str) -> Iterator[pa.RecordBatch]:
    tokenizers = load_tokenizers(byte_level_file, piece_file)
    known = AlignedWords(tokenizers)
    doc_ids, sizes, digests, places = [], [], [], []
    held, size, n_words = [], 0, 0

    def align() -> None:
        nonlocal held, size, n_words
        known.learn(set().union(*(words for _, words in held)))
        for doc_id, words in held:
            if known.changed and not known.changed.isdisjoint(words):
                words = []
            doc_ids.append(doc_id)
            sizes.append(len(words))
            places.append(np.fromiter(map(known.places.__getitem__, words), np.int64, len(words)))
            digests.append(hashlib.sha256(b";".join(map(known.groups.__getitem__, words))).hexdigest() if words else "")
            n_words += len(words)
        held, size = [], 0

    def chunk() -> pa.RecordBatch:
        nonlocal n_words
        totals, pairs = known.table()
        words, n = np.concatenate(places), np.array(sizes, np.int64)
        times = np.bincount(words, minlength=len(totals))
        used = np.flatnonzero(times)
        n_links = totals[used, 3]
        first = np.cumsum(totals[:, 3])[used] - n_links
        own = pairs[np.repeat(first - np.cumsum(n_links) + n_links, n_links) + np.arange(n_links.sum())]
        distinct, links = np.unique(own, return_inverse=True)
        counts = np.zeros(len(distinct), np.int64)
        np.add.at(counts, links, np.repeat(times[used], n_links))
        row = [
            doc_ids[:],
            np.column_stack([_sums(totals[words], n), n]).tobytes(),
            digests[:],
            distinct,
            counts,
            (np.cumsum(times > 0) - 1)[words].astype(np.uint32).tobytes(),
            n_links.astype(np.uint32).tobytes(),
            links.astype(np.uint32).tobytes(),
        ]
        for x in (doc_ids, sizes, digests, places):
            x.clear()
        n_words = 0
        if len(known) > MEMO_WORDS:
            known.clear()
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, CHUNKS, strict=True)], schema=CHUNKS)

    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            text = text.as_py()
            held.append((doc_id.as_py(), tokenizers.words(text)))
            size += len(text or "") + 100
            if size >= BATCH_BYTES:
                align()
                if n_words >= CHUNK_WORDS or len(known) > MEMO_WORDS:
                    yield chunk()
    if held:
        align()
    if doc_ids:
        yield chunk()


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text from chunks joined with their pairs' corpus-wide ``values``."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {n: batch.column(n)[i] for n in batch.schema.names}
            totals = np.frombuffer(row["totals"].as_buffer(), np.int64).reshape(-1, 5)
            words, n_links, links = (np.frombuffer(row[c].as_buffer(), np.uint32) for c in ("words", "n_links", "links"))
            count, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
            if row["values"].is_valid:
                values = row["values"].values
                order = np.argsort(values.field("place").to_numpy())
                count = values.field("count").to_numpy()[order]
                best = values.field("best").to_numpy(zero_copy_only=False)[order].astype(np.int64)
            sums = [_sums(_sums(x[links], n_links)[words], totals[:, 4]) for x in (best, count)]
            yield pa.RecordBatch.from_arrays(
                [row["doc_ids"].values, *(pa.array(c, pa.int64()) for c in (*totals.T[:4], *sums)), row["digests"].values],
                [c.split()[0] for c in ALIGNED.split(", ")],
            )


def pair_counts(chunks: DataFrame) -> DataFrame:
    """``(pair, count, second)``: how many links hold each pair of ids, and the pair's id of B."""
    pairs = chunks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
    counts = pairs.agg(F.sum("p.counts").alias("count"))
    return counts.withColumn("second", F.pmod("pair", F.lit(PAIR_BASE)))


def align_tokens(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document.

    A is the byte-level tokenizer of ``byte_level_file``, given each text with a space in front; B
    is the sentencepiece model of ``piece_file``, which adds that space itself.  Names of special
    tokens inside texts are ordinary text.  A link is a token of A and one of B that share bytes.

    Returns ``doc_id``; ``n_a`` and ``n_b``, the tokens of each side; ``n_groups``, the stretches between bytes where tokens
    of both sides end; ``n_links``; ``n_best``, the links whose pair of ids is the commonest in the
    corpus for its id of B; ``count_sum``, the corpus-wide counts of all links' pairs added up;
    and ``groups_sha256``, a digest of the ids group by group.

    Null and empty texts, and texts that a tokenizer changes, have no tokens: zeros and an empty digest.
    Repeated rows count each; other columns are not read.
    """
    work = Workspace(documents.sparkSession, "token-alignment")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cut = rows.mapInArrow(lambda batches: _chunks(batches, byte_level_file, piece_file), CHUNK_COLUMNS)
    chunks = work.save(cut.withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    counts = work.save(pair_counts(chunks), "pairs")
    # One row per id of B, so no more than its vocabulary.
    most = counts.groupBy("second").agg(F.max("count").alias("most"))
    values = counts.join(F.broadcast(most), "second").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    listed = (
        chunks.select("chunk", F.posexplode("pairs").alias("place", "pair"))
        .join(values, "pair")
        .groupBy("chunk")
        .agg(F.collect_list(F.struct("place", "count", "best")).alias("values"))
    )
    return chunks.drop("pairs", "counts").join(listed, "chunk", "left").drop("chunk").mapInArrow(_summed, ALIGNED)
