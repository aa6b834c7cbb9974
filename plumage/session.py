"""Session settings and the shared work folder."""

from __future__ import annotations

import functools
import hashlib
import os

from pyspark.sql import SparkSession

# Settings suited to the record join: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.showConsoleProgress": "false",
    # Parquet is compressed several-fold; scale file sizes up so size estimates
    # (and broadcast decisions made from them) reflect rows in memory.
    "spark.sql.sources.fileCompressionFactor": "4.0",
    # Streaming state (running counts per hybrid, per visit and day) grows with
    # the data; RocksDB keeps it on local disk with changelog checkpoints instead
    # of holding every key in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "plumage", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and saved tables.

    It is the folder named by ``spark.checkpoint.dir``; the job refuses to guess
    one, because a machine-local folder would be lost with its executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return base


def work_folder(spark: SparkSession, job: str, *key_parts) -> str:
    """A stable folder for one job's saved results, keyed by its inputs.

    The same job over the same inputs and parameters always gets the same folder,
    so a rerun after a stop finds what was already saved.
    """
    digest = hashlib.sha1(repr(key_parts).encode()).hexdigest()[:16]
    return os.path.join(shared_folder(spark), "plumage", job, digest)


def inputs_fingerprint(spark: SparkSession, folder: str, names) -> str:
    """A digest of the tables named ``names`` directly under ``folder``.

    Each table (a file or a folder of files, any extension) contributes its
    name, total size, file count and modification time, read from the file
    system's metadata in a few calls per table; no data is read.  The digest
    changes when a table is rewritten, grows or shrinks, so saved results keyed
    by it are reused only over the same inputs.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    wanted = set(names)
    parts = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.split(".", 1)[0] not in wanted:
                continue
            summary = fs.getContentSummary(status.getPath())
            parts.append((name, summary.getLength(), summary.getFileCount(), status.getModificationTime()))
    return hashlib.sha1(repr(sorted(parts)).encode()).hexdigest()[:16]


@functools.lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """A digest of this library's code and SQL files.

    Saved results keyed by it are not reused by a changed library, whose
    results may differ.
    """
    root = os.path.dirname(os.path.abspath(__file__))
    h = hashlib.sha1()
    for folder, dirs, files in sorted(os.walk(root)):
        dirs.sort()
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                path = os.path.join(folder, name)
                h.update(os.path.relpath(path, root).encode())
                with open(path, "rb") as f:
                    h.update(f.read())
    return h.hexdigest()[:16]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_folder(spark), "plumage", "checkpoints"))
    return sc.getCheckpointDir()
