"""Writers for the reports and the saved intermediates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumage.sources.tables import csv_options


def write_csv_report(df: DataFrame, path: str, order_by: list | None = None) -> None:
    """Write a small report as one CSV file with a header line.

    Fields holding commas or quotes are quoted with doubled quotes, null is written
    as ``NA`` and no white space is trimmed, so trailing spaces in names survive.
    The report is sorted into one partition first: reports are taxon- or
    family-sized, never record-sized.
    """
    out = df.coalesce(1)
    if order_by:
        out = df.orderBy(*order_by).coalesce(1)
    (
        out.write.options(**csv_options())
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a report written by :func:`write_csv_report` back with the same dialect."""
    return spark.read.schema(schema).options(**csv_options(), multiLine="true").csv(path)


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new Parquet table; fails if ``path`` exists."""
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written table (its ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    return p.getFileSystem(conf).exists(p)


RETRY_SUFFIX = ".retry"


def _at(spark: SparkSession, path: str):
    """The store that ``path`` is in, and the path as that store takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    store, p = _at(spark, path)
    return store.exists(p)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Paths of what lies directly in a folder; none if there is no such folder."""
    store, p = _at(spark, path)
    return sorted(s.getPath().toString() for s in store.listStatus(p)) if store.exists(p) else []


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; callers pass only folders that they made in the same run."""
    store, p = _at(spark, path)
    store.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file's content; ``None`` if there is no such file."""
    store, p = _at(spark, path)
    if not store.exists(p):
        return None
    stream = store.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text file; fails if there is one."""
    store, p = _at(spark, path)
    stream = store.create(p, False)
    stream.write(bytearray(text.encode()))
    stream.close()


MADE_FROM = "_made_from"


def claim_folder(spark: SparkSession, path: str, key: str) -> None:
    """Make ``path`` the folder for the results that ``key`` stands for.

    A run with the same key goes on from what the folder holds.  A folder with
    results of another key, or with files of unknown origin, is refused, so
    results of other inputs or parameters are never taken for this run's.
    """
    note = f"{path.rstrip('/')}/{MADE_FROM}"
    known = read_text(spark, note)
    if known is None and not list_folder(spark, path):
        write_text(spark, note, key)
    elif known != key:
        raise ValueError(f"{path} holds results of other tables, parameters or code; name a new folder")


def _copies(path: str):
    base = path.rstrip("/")
    yield base
    n = 1
    while True:
        yield f"{base}{RETRY_SUFFIX}{n}"
        n += 1


def completed_copy(spark: SparkSession, path: str) -> str | None:
    """Where the table meant for ``path`` is completely written, or ``None``.

    That is ``path`` itself or, after a stopped run left an incomplete folder
    there, the first completed ``path.retry<N>``.
    """
    for candidate in _copies(path):
        if table_exists(spark, candidate):
            return candidate
        if not _exists(spark, candidate):
            return None
    return None


def write_once(spark: SparkSession, path: str, write) -> str:
    """Call ``write(target)`` unless the table for ``path`` is complete; return its location.

    A complete copy is reused.  Otherwise the table goes where nothing exists
    yet: ``path``, or the next free ``path.retry<N>`` when a stopped run left an
    incomplete folder.  Nothing already written is deleted or overwritten, so a
    path given by a caller never loses what it holds.
    """
    done = completed_copy(spark, path)
    if done:
        return done
    target = next(c for c in _copies(path) if not _exists(spark, c))
    write(target)
    return target


def reuse_or_save(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Return the table saved at ``path``; compute and save ``df`` there first if absent.

    This is how a long report resumes after a stop: saved parts are read back
    instead of being computed again (see :func:`write_once`).  The table is read
    with ``df``'s schema, so a partitioned table with no rows (no files at all)
    still reads as empty, and the columns come back in ``df``'s order.
    """
    done = write_once(spark, path, lambda target: save_table(df, target, partition_by))
    return spark.read.schema(df.schema).parquet(done).select(*df.columns)
