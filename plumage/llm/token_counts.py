"""Token counts of whole texts without keeping the tokens.

Texts are encoded in batches of about equal bytes inside Arrow functions and
only lengths leave the task.  A long text is split where no token can cross: in
front of a single space between two other characters.  The tokenizer's pieces
hold a space mark only in front, and it puts such a mark before every text, so
the parts without their spaces give the same tokens as the whole.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 20
PART_CHARS = 1 << 14
TOKEN_LIMIT = 4096
SPACE_MARK = "▁"
_BOUNDARY = re.compile(rf"(?<=[^\s{SPACE_MARK}]) (?=[^\s{SPACE_MARK}])")


@functools.lru_cache(maxsize=4)
def load_tokenizer(model_file: str) -> tuple[sentencepiece.SentencePieceProcessor, bool]:
    """The tokenizer, and whether texts may be split in front of single spaces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    crossing = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    starts_marked = model.encode("a", out_type=str) == model.encode(" a", out_type=str)[-1:]
    return model, starts_marked and not any(map(crossing.search, pieces))


def split_text(text: str, part_chars: int = PART_CHARS) -> list[str]:
    """Parts of about ``part_chars`` characters, cut at safe spaces, which are left out.

    A stretch without a safe space stays whole, however long it is.
    """
    parts, start = [], 0
    while len(text) - start > part_chars:
        cut = _BOUNDARY.search(text, start + part_chars)
        if not cut:
            break
        parts.append(text[start : cut.start()])
        start = cut.end()
    parts.append(text[start:])
    return parts


def count_tokens(texts: list[str], model_file: str, batch_bytes: int = BATCH_BYTES) -> list[int]:
    """The number of tokens of each text."""
    model, splittable = load_tokenizer(model_file)
    totals = [0] * len(texts)
    batch, owners, size = [], [], 0

    def flush() -> None:
        for owner, ids in zip(owners, model.encode(batch, num_threads=1), strict=True):
            totals[owner] += len(ids)

    for i, text in enumerate(texts):
        for part in split_text(text) if splittable else [text]:
            batch.append(part)
            owners.append(i)
            size += len(part)
            if size >= batch_bytes:
                flush()
                batch, owners, size = [], [], 0
    flush()
    return totals


def token_counts(documents: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every document.

    ``model_file`` is a sentencepiece model that every executor can read.  No
    begin, end or other special token is added; a special token's name inside a
    text is ordinary text.  A null text counts as empty: no bytes, no tokens.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or "" for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(count_tokens(texts, model_file), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
