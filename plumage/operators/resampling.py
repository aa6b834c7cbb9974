"""Intervals for hybrid rates that allow for a few observers reporting most hybrids.

Records of one observer aren't independent, so whole observers are resampled.  Observers with the same
numbers of records are interchangeable: only how many there are of each kind is needed, and a resample draws how often
each kind comes up.  So the records are aggregated by Spark, and each state's draws work on a short table.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 4000
LEVELS = (0.025, 0.975)
DRAWN_NUMBERS = 4_000_000


def resampled_rates(records: np.ndarray, hybrids: np.ndarray, observers: np.ndarray, seed: int, resamples: int = RESAMPLES) -> np.ndarray:
    """The hybrid rate of each resample; ``observers`` says how many have these ``records`` and ``hybrids``."""
    draws = np.random.default_rng(seed)
    n = int(observers.sum())
    at_once = max(1, DRAWN_NUMBERS // len(observers))
    out = []
    for start in range(0, resamples, at_once):
        times = draws.multinomial(n, observers / n, size=min(at_once, resamples - start))
        out.append(times @ hybrids / (times @ records))
    return np.concatenate(out)


def rate_intervals(per_observer: DataFrame, group: str) -> DataFrame:
    """``(group, observers, rate, low, high)`` from ``records`` and ``hybrid_records`` per group and observer.

    ``low`` and ``high`` hold the middle 95% of the resampled rates.  The same input gives the same interval.
    """
    kinds = per_observer.groupBy(group, "records", "hybrid_records").agg(F.count(F.lit(1)).alias("observers"))

    def intervals(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["records", "hybrid_records"])
        name = found[group].iloc[0]
        records, hybrids, observers = (found[c].to_numpy(np.float64) for c in ("records", "hybrid_records", "observers"))
        rates = resampled_rates(records, hybrids, observers, zlib.crc32(str(name).encode()))
        low, high = np.quantile(rates, LEVELS, method="inverted_cdf")
        rate = (hybrids @ observers) / (records @ observers)
        return pd.DataFrame({group: [name], "observers": [int(observers.sum())], "rate": [rate], "low": [low], "high": [high]})

    return kinds.groupBy(group).applyInPandas(intervals, f"{group} string, observers long, rate double, low double, high double")
