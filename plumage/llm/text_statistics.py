"""Counts over whole texts that describe their quality.

One row in, one row out; every count covers the whole text.  A null or empty
text counts as zero everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.shingles import MEMO_WORDS, MIX, WordHashes

WHITESPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
COLUMNS = {
    "n_words": "number of words (runs of anything but ASCII white space)",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows found twice or more",
    "n_lines": "lines with a word",
    "n_upper": "letters A-Z",
    "n_marks": "exclamation and question marks",
    "n_stops": "full stops and commas",
    "n_distinct_words": "distinct words",
    "n_bytes": "bytes of the text in UTF-8",
}
_NOT_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))
_NOT_UPPER = bytes(set(range(256)) - set(UPPER))
_MEMO = WordHashes()


def repeated_words(hashes: np.ndarray) -> int:
    """How many words lie in a three-word window that occurs at least twice."""
    n = len(hashes) - 2
    if n < 2:
        return 0
    keys = hashes[:n] * MIX
    keys = (keys ^ (keys >> np.uint64(31)) ^ hashes[1 : n + 1]) * MIX
    keys = (keys ^ (keys >> np.uint64(29)) ^ hashes[2:]) * MIX
    order = np.sort(keys)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    hit = np.isin(keys, twice)
    covered = np.zeros(n + 2, bool)
    for i in range(3):
        covered[i : i + n] |= hit
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts of :data:`COLUMNS` for one text, in that order."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    if len(_MEMO) > MEMO_WORDS:
        _MEMO.clear()
    hashes = np.fromiter(map(_MEMO.__getitem__, words), np.uint64, len(words))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text) - sum(map(data.count, (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"))),
        len(data.translate(None, _NOT_SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(hashes),
        len(lines),
        len(data.translate(None, _NOT_UPPER)),
        data.count(b"!") + data.count(b"?"),
        data.count(b".") + data.count(b","),
        len(set(words)),
        len(data),
    )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column(1)
        rows = np.array([text_counts(x.as_py()) for x in text], np.int64).reshape(-1, len(COLUMNS))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(rows[:, i]) for i in range(len(COLUMNS)))], ["doc_id", *COLUMNS]
        )


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of :data:`COLUMNS` for every row of ``documents``.

    Uses the columns ``doc_id`` and ``text`` only, so further columns may have
    any names.  Repeated rows are counted each.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_counted, "doc_id long, " + ", ".join(f"{c} long" for c in COLUMNS))


def ratios() -> dict:
    """Size-free measures of quality as Spark expressions over the counts."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    size = F.greatest(F.col("n_bytes"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "upper_share": F.col("n_upper") / size,
        "marks_per_word": F.col("n_marks") / words,
        "stops_per_word": F.col("n_stops") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "distinct_share": F.col("n_distinct_words") / F.sqrt(words),
        "word_length": F.col("word_chars") / words,
        "words": F.log1p("n_words"),
    }
