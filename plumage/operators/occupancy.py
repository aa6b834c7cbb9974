"""Where hybrids occur, told apart from where they were merely found.

A site that reports no hybrid may have none, or it was overlooked.  Repeated outings to the same
site in one year tell the two apart.  For the likelihood only the number of units with each
number of outings and of finds matters, so Spark counts these; what is left to fit per hybrid
is a short table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.plans.scope import SITE

STEPS = 200
ZOOMS = 4
FITTED = "SCIENTIFIC_NAME string, units long, units_found long, occupancy double, detection double, log_likelihood double"


def _best_occupancy(detection: np.ndarray, outings: np.ndarray, missed: np.ndarray, found: float) -> tuple[np.ndarray, np.ndarray]:
    """For each detection probability the best occupancy, and the log-likelihood's part that depends on it.

    That part is concave in the occupancy, so halving finds where its slope changes sign.
    """
    seen = -np.expm1(outings * np.log1p(-np.minimum(detection, 1 - 1e-16))[:, None])
    seen[detection == 1] = 1.0
    low, high = np.zeros(len(detection)), np.ones(len(detection))
    for _ in range(50):
        middle = (low + high) / 2
        slope = found / middle - (missed * seen / (1 - middle[:, None] * seen)).sum(1)
        low, high = np.where(slope > 0, middle, low), np.where(slope > 0, high, middle)
    # At the upper end itself a unit without a find may be impossible.
    with np.errstate(divide="ignore", invalid="ignore"):
        whole = np.where(missed > 0, missed * np.log1p(-seen), 0.0).sum(1)
    inner = found * np.log(low) + (missed * np.log1p(-low[:, None] * seen)).sum(1)
    return np.where(whole >= inner, 1.0, low), np.maximum(whole, inner)


def fit_occupancy(outings: np.ndarray, finds: np.ndarray, units: np.ndarray, all_outings: np.ndarray, all_units: np.ndarray):
    """``(occupancy, detection, log_likelihood)`` at the greatest likelihood.

    The first three arrays count the units where the hybrid was found, the last two all units by their number of outings.
    The detection probability is searched over its whole range, then ever more closely around every peak.
    """
    missed = all_units.astype(np.float64)
    np.subtract.at(missed, np.searchsorted(all_outings, outings), units)
    total, hits, blanks = float(units.sum()), float(units @ finds), float(units @ (outings - finds))

    def likelihood(detection: np.ndarray):
        occupancy, value = _best_occupancy(detection, all_outings, missed, total)
        with np.errstate(divide="ignore"):
            rest = blanks * np.log1p(-detection) if blanks else 0.0
        return occupancy, value + hits * np.log(detection) + rest

    # Never below the share of all outings that found it.
    least = hits / float(all_units @ all_outings)
    places = np.append(np.geomspace(least, 1, STEPS)[:-1], 1.0)
    best = (-np.inf, 0.0, 0.0)
    spans = [places]
    for _ in range(ZOOMS):
        closer = []
        for span in spans:
            occupancy, value = likelihood(span)
            top = int(np.argmax(value))
            best = max(best, (value[top], occupancy[top], span[top]))
            padded = np.concatenate([[-np.inf], value, [-np.inf]])
            peaks = np.flatnonzero((value >= padded[:-2]) & (value >= padded[2:]) & np.isfinite(value))
            peaks = peaks[np.argsort(-value[peaks])][:3]
            closer += [np.linspace(span[max(0, k - 1)], span[min(len(span) - 1, k + 1)], 20) for k in peaks]
        spans = closer
    return best[1], best[2], best[0]


def occupancy_rates(outings: DataFrame) -> DataFrame:
    """Per hybrid the share of units that it occupies and the chance that an outing there finds it.

    ``outings`` has ``LOCALITY_ID``, ``OBSERVATION_DATE`` and the list ``hybrids``, one row per outing.  A unit is a
    site in one calendar year.
    """
    dated = outings.select(SITE, F.year("OBSERVATION_DATE").alias("year"), "hybrids")
    units = dated.groupBy(SITE, "year").agg(F.count(F.lit(1)).alias("outings"))
    # One row per number of outings that occurs.
    sizes = units.groupBy("outings").count().orderBy("outings").toPandas()
    all_outings, all_units = (sizes[c].to_numpy(np.int64) for c in ("outings", "count"))
    found = dated.select(SITE, "year", F.explode("hybrids").alias("SCIENTIFIC_NAME")).groupBy("SCIENTIFIC_NAME", SITE, "year")
    kinds = (
        found.agg(F.count(F.lit(1)).alias("finds"))
        .join(units, [SITE, "year"])
        .groupBy("SCIENTIFIC_NAME", "outings", "finds")
        .agg(F.count(F.lit(1)).alias("units"))
    )

    def fitted(own: pd.DataFrame) -> pd.DataFrame:
        columns = (own[c].to_numpy(np.int64) for c in ("outings", "finds", "units"))
        occupancy, detection, value = fit_occupancy(*columns, all_outings, all_units)
        row = (own["SCIENTIFIC_NAME"].iloc[0], int(all_units.sum()), int(own["units"].sum()), occupancy, detection, value)
        return pd.DataFrame([row], columns=[c.split()[0] for c in FITTED.split(", ")])

    return kinds.groupBy("SCIENTIFIC_NAME").applyInPandas(fitted, FITTED)
