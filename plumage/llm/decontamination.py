"""Benchmark items found in documents, allowing for edits.

Pigeonhole matching: an item that may differ in ``k`` edits is split into
``k + 1`` pieces, so any occurrence holds at least one piece unchanged.  All
pieces are searched at once in every document.  Pieces are short, so a hit is
first verified together with its neighbours, which rules out most of them; around
the others the whole item is verified.  Both use Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.frames import text_blocks

ERROR_SHARE = 0.1
GROUP_PIECES = 2
BLOCK_CHARS = 1_000_000
COLUMNS = "doc_id long, item_id long, distance int, start long, end long"


def normal_form(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def edit_budget(length: int, error_share: float = ERROR_SHARE) -> int:
    """How many edits an item of ``length`` characters may have."""
    return int(length * error_share)


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` contiguous pieces of about equal length with their offsets."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def piece_groups(offsets: list[int], length: int) -> list[tuple[int, int, int]]:
    """For each piece the ``(start, end, edits)`` of the group of neighbours that it is verified with.

    A group of ``m`` pieces may have ``m - 1`` edits.  If every group had more,
    the item would have at least as many edits as pieces, which is over its
    budget; so any occurrence has a group within its edits, and in that group an
    unchanged piece.
    """
    out = []
    for first in range(0, len(offsets), GROUP_PIECES):
        size = len(offsets[first : first + GROUP_PIECES])
        end = offsets[first + size] if first + size < len(offsets) else length
        out += [(offsets[first], end, size - 1)] * size
    return out


def pattern_masks(item: str) -> dict[str, int]:
    """For each character the positions of the item that hold it, as bits."""
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    return dict(masks)


def best_match(masks: dict[str, int], length: int, text: str, skip: int = 0) -> tuple[int, int]:
    """The least edit distance of the item to any substring of ``text``, and where the first such ends.

    Only the ``length`` characters of the item after the first ``skip`` count.
    """
    ones = (1 << length) - 1
    top = 1 << (length - 1)
    up, down, distance = ones, 0, length
    best, end = length, 0
    for i, c in enumerate(text, 1):
        match = masks.get(c, 0) >> skip & ones
        zero = (((match & up) + up) ^ up) | match | down
        right_up = down | (ones & ~(zero | up))
        right_down = up & zero
        if right_up & top:
            distance += 1
        elif right_down & top:
            distance -= 1
        right_up <<= 1
        right_down <<= 1
        up = (right_down | ~(zero | right_up)) & ones
        down = right_up & zero & ones
        if distance < best:
            best, end = distance, i
    return best, end


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether no letter or digit touches ``text[start:end]`` from outside."""
    return not (text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum())


class ItemSearch:
    """All items of one block, ready to be searched in texts."""

    def __init__(self, items: list[tuple[int | None, str]], error_share: float = ERROR_SHARE):
        self.ids = [item_id for item_id, _ in items]
        self.items = {}
        found = defaultdict(list)
        for n, (_, text) in enumerate(items):
            text = normal_form(text)
            if not text:
                continue
            budget = edit_budget(len(text), error_share)
            self.items[n] = (text, budget, pattern_masks(text))
            parts = pieces(text, budget)
            groups = piece_groups([offset for offset, _ in parts], len(text))
            for (offset, piece), group in zip(parts, groups, strict=True):
                found[piece].append((n, offset, *group))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def matches(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """``(item_id, distance, start, end)`` of each item's best occurrence within its budget.

        Positions count characters of the text's normal form; the start is
        exact up to the edits.
        """
        if not self.items:
            return []
        text = normal_form(text)
        starts = defaultdict(set)
        for last, (size, places) in self.automaton.iter(text):
            for n, offset, first, end, edits in places:
                start = last - size + 1 - offset
                if not self.items[n][1] and not whole_words(text, start, last + 1):
                    continue
                if edits:
                    near = text[max(0, start + first - edits) : start + end + edits]
                    if best_match(self.items[n][2], end - first, near, first)[0] > edits:
                        continue
                starts[n].add(start)
        out = []
        for n, places in starts.items():
            item, budget, masks = self.items[n]
            best = None
            windows: list[list[int]] = []
            for start in sorted(places):
                low, high = max(0, start - budget), start + len(item) + budget
                if windows and low <= windows[-1][1] and start - windows[-1][2] <= 2 * budget:
                    windows[-1][1:] = high, start
                else:
                    windows.append([low, high, start])
            for low, high, _ in windows:
                exact = text.find(item, low, high)
                distance, end = (0, exact + len(item) - low) if exact >= 0 else best_match(masks, len(item), text[low:high])
                if distance <= budget and (best is None or distance < best[0]):
                    best = (distance, max(0, low + end - len(item)), low + end)
                if best and not best[0]:
                    break
            if best:
                out.append((self.ids[n], *best))
        return out


def contaminated(
    documents: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``(doc_id, item_id, distance, start, end)``: each item found in each document.

    An item counts as found when a substring of the document is within 10% of
    its length in edits, ignoring case and amounts of white space.  An item of
    fewer than ten characters may have no edits and is found as whole words only.
    Items go to the tasks in blocks of bounded size, each searched in every whole
    text, however long.  Null and empty items and texts match nothing, and an empty
    table gives no rows.  Repeated documents are reported each, equal items once;
    different items under one id are searched and reported each.  Other columns
    are not read.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    out = None
    for block in text_blocks(benchmark, "item_id", block_chars):
        shared = spark.sparkContext.broadcast(block)

        def found(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(shared.value, error_share)
            for batch in batches:
                ids = batch.column(0).to_pylist()
                hits = [(i, *m) for i, t in zip(ids, batch.column(1), strict=True) for m in search.matches(t.as_py())]
                columns = list(zip(*hits, strict=True)) if hits else [[]] * len(names)
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        hits = rows.mapInArrow(found, COLUMNS)
        out = hits if out is None else out.unionByName(hits)
    return spark.createDataFrame([], COLUMNS) if out is None else out
