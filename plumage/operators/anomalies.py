"""Flag hybrid records that are unusual for their place and season.

A hybrid record is a review candidate when its hybrid is rarely recorded in that
state at all, or rarely in that season there.  A season is the record's month
with its two neighbours (December, January and February belong together).  All
counts are aggregates per (hybrid, state) and (hybrid, state, month); each record
joins to its own aggregate rows, so no group is gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.plans.scope import WEIGHT

MIN_STATE_RECORDS = 3
MIN_SEASON_SHARE = 0.05


def hybrid_anomaly_flags(
    hybrid_records: DataFrame, min_state_records: int = MIN_STATE_RECORDS, min_season_share: float = MIN_SEASON_SHARE
) -> DataFrame:
    """Flagged records with their in-state and in-season counts and the reason."""
    recs = hybrid_records.withColumn("month", F.month("OBSERVATION_DATE"))
    keys = ["SCIENTIFIC_NAME", "STATE_PROVINCE"]
    per_month = recs.groupBy(*keys, "month").agg(F.sum(WEIGHT).alias("n"))
    spread = per_month.select(
        *keys, F.explode(F.array(*[F.pmod(F.col("month") - 1 + d, F.lit(12)) + 1 for d in (-1, 0, 1)])).alias("month"), "n"
    )
    season = spread.groupBy(*keys, "month").agg(F.sum("n").cast("bigint").alias("season_records"))
    state = per_month.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("state_records"))
    # Null-safe on every key: records without a state form their own place.
    st = state.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "state_records")
    se = season.select(*[F.col(k).alias(f"_m_{k}") for k in [*keys, "month"]], "season_records")
    on_state = [recs[k].eqNullSafe(st[f"_s_{k}"]) for k in keys]
    j = recs.join(st, on_state, "left")
    on_season = [j[k].eqNullSafe(se[f"_m_{k}"]) for k in [*keys, "month"]]
    j = j.join(se, on_season, "left")
    reason = F.when(F.col("state_records") < min_state_records, "rare_in_state").when(
        F.col("season_records") < F.col("state_records") * min_season_share, "rare_in_season"
    )
    return (
        j.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "GLOBAL_UNIQUE_IDENTIFIER",
            "SAMPLING_EVENT_IDENTIFIER",
            "SCIENTIFIC_NAME",
            "STATE_PROVINCE",
            "OBSERVATION_DATE",
            "state_records",
            "season_records",
            "reason",
        )
    )
