"""Tables saved between steps, and Arrow batches read by group."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.session import shared_folder


class Workspace:
    """A new folder in the cluster's shared storage for one run of one operator.

    Saved tables cut the lineage: an executor lost later costs a reread, not a
    recomputation.  ``drop`` removes tables that this run wrote and no longer
    needs; those behind a returned DataFrame stay until the shared folder is
    cleaned, since the caller reads them later.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = os.path.join(shared_folder(spark), "plumage", "llm", f"{job}-{uuid.uuid4().hex}")
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the written table."""
        df.write.parquet(self.path(name))
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            if name in self._made:
                path = jvm.org.apache.hadoop.fs.Path(self.path(name))
                path.getFileSystem(conf).delete(path, True)
                self._made.discard(name)


def text_blocks(items: DataFrame, key: str, block_chars: int) -> Iterator[list[tuple[int | None, str]]]:
    """The distinct ``(key, text)`` of ``items`` in blocks of at most ``block_chars`` characters, or of one item.

    Null texts are left out.  The caller holds one block at a time.
    """
    block, size = [], 0
    rows = items.select(F.col(key).cast("long").alias("key"), "text").where("text is not null").distinct()
    for row in rows.toLocalIterator():
        if block and size + len(row["text"]) > block_chars:
            yield block
            block, size = [], 0
        block.append((row["key"], row["text"]))
        size += len(row["text"])
    if block:
        yield block


def groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The rows of each key in turn, from batches sorted by ``keys``.

    Only one group is held at a time besides the current batch.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(k)).to_pylist() for k in keys]
        start = 0
        for i, key in enumerate(zip(*columns, strict=True)):
            if key != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, key
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
