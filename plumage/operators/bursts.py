"""The strongest burst of reports of each hybrid, by a space-time scan.

A window is one cell of a degree and up to 30 days.  It is scored by how far its cases exceed what the
cell's share and the days' share of all cases would give.  Whether chance explains the best window is judged by shuffling the dates among
the cases.  Cases are counted per cell and day first, so a hybrid needs no more rows than
there are cells and days, and the shuffles of one hybrid are spread over many tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumage.operators.clusters import NAME, is_known_place

DAYS = 30
SHUFFLES = 1000
AT_ONCE = 50
# Above so many cases, dates are drawn as counts per day instead of one by one.
SINGLE_DRAWS = 1_000_000
CELL = ["cell_latitude", "cell_longitude"]


def cases_per_day(found: DataFrame) -> DataFrame:
    """``(SCIENTIFIC_NAME, cell_latitude, cell_longitude, day, n)`` from records with their ``outing``.

    A case is an outing in a cell on a date, however many records it has.
    """
    cell = [F.floor(c).cast("int").alias(n) for c, n in zip(("LATITUDE", "LONGITUDE"), CELL, strict=True)]
    cases = found.where(is_known_place()).select(NAME, "outing", *cell, F.unix_date("OBSERVATION_DATE").alias("day")).distinct()
    return cases.groupBy(NAME, *CELL, "day").agg(F.count(F.lit(1)).alias("n"))


def _score(c: Column, m: Column, total: Column) -> Column:
    return c * F.ln(c / m) + F.when(total > c, (total - c) * F.ln((total - c) / (total - m))).otherwise(0.0)


def _windows(counts: DataFrame) -> DataFrame:
    """Every window that begins and ends with a case: its cases, those of its cell, of its days and in all.

    No other window can score higher, since a day without cases in the cell only adds to what is expected.
    """
    by_day = Window.partitionBy(NAME).orderBy("day")
    days = counts.groupBy(NAME, "day").agg(F.sum("n").alias("that_day"))
    days = days.withColumn("until", F.sum("that_day").over(by_day))
    in_cell = Window.partitionBy(NAME, *CELL)
    seen = counts.join(days, [NAME, "day"]).withColumns(
        {"in_cell": F.sum("n").over(in_cell), "cell_until": F.sum("n").over(in_cell.orderBy("day"))}
    )
    ahead = F.collect_list(F.struct("day", "until", "cell_until")).over(in_cell.orderBy("day").rangeBetween(0, DAYS - 1))
    ends = seen.withColumn("ends", ahead).withColumn("end", F.explode("ends"))
    return ends.select(
        NAME,
        *CELL,
        F.date_from_unix_date("day").alias("first_day"),
        F.date_from_unix_date("end.day").alias("last_day"),
        (F.col("end.cell_until") - F.col("cell_until") + F.col("n")).alias("c"),
        (F.col("end.until") - F.col("until") + F.col("that_day")).alias("on_days"),
        "in_cell",
    )


def _shuffled(cells: np.ndarray, per_day: np.ndarray, runs: int, draws: np.random.Generator) -> Iterator[tuple[np.ndarray, ...]]:
    """Cases per cell and day after shuffling dates: ``(run, cell, day, n)`` in this order, each cell whole."""
    total = int(cells.sum())
    if total > SINGLE_DRAWS:
        for run in range(runs):
            left = per_day.copy()
            for cell, size in enumerate(cells):
                n = draws.multivariate_hypergeometric(left, size, method="marginals")
                left -= n
                day = np.flatnonzero(n)
                yield np.full(len(day), run), np.full(len(day), cell), day, n[day]
        return
    days = np.repeat(np.arange(len(per_day)), per_day)
    cell_of = np.repeat(np.arange(len(cells)), cells)
    at_once = max(1, SINGLE_DRAWS // total)
    for start in range(0, runs, at_once):
        run = np.arange(start, min(runs, start + at_once))
        drawn = draws.permuted(np.tile(days, (len(run), 1)), axis=1)
        keys, n = np.unique((run[:, None] * len(cells) + cell_of) * len(per_day) + drawn, return_counts=True)
        place, day = np.divmod(keys, len(per_day))
        yield *np.divmod(place, len(cells)), day, n


def shuffled_scores(cells: np.ndarray, days: np.ndarray, per_day: np.ndarray, runs: int, seed: int) -> np.ndarray:
    """The highest score after each of ``runs`` shuffles; ``cells`` and ``per_day`` hold cases per cell and per day."""
    total = int(cells.sum())
    until = np.cumsum(per_day)
    best = np.zeros(runs)
    for run, cell, day, n in _shuffled(cells, per_day, runs, np.random.default_rng(seed)):
        cell_until = np.cumsum(n)
        for step in range(DAYS):
            a, b = slice(0, len(n) - step), slice(step, len(n))
            same = (run[a] == run[b]) & (cell[a] == cell[b]) & (days[day[b]] - days[day[a]] < DAYS)
            a, b = np.flatnonzero(same), np.flatnonzero(same) + step
            if not len(a):
                break
            c = (cell_until[b] - cell_until[a] + n[a]).astype(float)
            m = cells[cell[a]] * ((until[day[b]] - until[day[a]] + per_day[day[a]]) / total)
            rest = total - c
            more = c > m * (1 + 1e-12)
            c, m, rest, of = c[more], m[more], rest[more], run[a][more]
            score = c * np.log(c / m) + rest * np.log(np.maximum(rest, 1) / (total - m))
            np.maximum.at(best, of, score)
    return best


def _as_strong(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            days, per_day = np.asarray(row.days, np.int64), np.asarray(row.per_day, np.int64)
            seed = zlib.crc32(f"{row.SCIENTIFIC_NAME} {row.part}".encode())
            scores = shuffled_scores(np.asarray(row.cells, np.int64), days, per_day, AT_ONCE, seed)
            out.append((row.SCIENTIFIC_NAME, int((scores >= row.score * (1 - 1e-9)).sum())))
        yield pd.DataFrame(out, columns=[NAME, "as_strong"])


def strongest_bursts(counts: DataFrame) -> DataFrame:
    """Per hybrid its cases, its highest score, a window that reaches it, and the share of shuffles that reach it.

    ``counts`` comes from :func:`cases_per_day`.  Hybrids without a window above expectation have no row.
    """
    cells = counts.groupBy(NAME, *CELL).agg(F.sum("n").alias("n")).groupBy(NAME).agg(
        F.sum("n").alias("cases"), F.sort_array(F.collect_list("n")).alias("cells")
    )
    days = counts.groupBy(NAME, "day").agg(F.sum("n").alias("n")).groupBy(NAME).agg(
        F.sort_array(F.collect_list(F.struct("day", "n"))).alias("by_day")
    )
    total = F.col("cases")
    window = ("first_day", "last_day", *CELL)
    best = (
        _windows(counts)
        .join(cells.select(NAME, "cases"), NAME)
        .where(F.col("c") * total > F.col("in_cell") * F.col("on_days"))
        .withColumn("score", _score(F.col("c"), F.col("in_cell") * F.col("on_days") / total, total))
        .groupBy(NAME)
        .agg(F.max(F.struct("score", *window)).alias("best"))
    )
    margins = cells.join(days, NAME).join(best.select(NAME, "best.score"), NAME)
    tasks = counts.sparkSession.sparkContext.defaultParallelism * 4
    shuffles = (
        margins.select(NAME, "score", "cells", F.col("by_day.day").alias("days"), F.col("by_day.n").alias("per_day"))
        .withColumn("part", F.explode(F.sequence(F.lit(1), F.lit(SHUFFLES // AT_ONCE))))
        .repartition(tasks, NAME, "part")
        .mapInPandas(_as_strong, f"{NAME} string, as_strong long")
        .groupBy(NAME)
        .agg((F.sum("as_strong") / SHUFFLES).alias("p_value"))
    )
    return best.join(cells, NAME).join(shuffles, NAME).select(NAME, "cases", "best.score", *(f"best.{c}" for c in (*CELL, *window[:2])), "p_value")
