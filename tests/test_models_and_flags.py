"""Models learn a planted signal on held-out rows; anomaly flags match a brute-force count."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from plumage import jobs, models
from plumage.operators.anomalies import hybrid_anomaly_flags
from tests.conftest import tables_dir


def test_review_model_finds_a_planted_signal(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(4000):
        hybrid = rnd.random() < 0.3
        minutes = rnd.choice([5, 10, 30, 60, 120, 240])
        # Made-up review outcomes for the test: short visits are rejected more often.
        rejected = rnd.random() < (0.7 if minutes <= 10 else 0.1)
        rows.append(
            (
                f"OBS{i}",
                "Aus bus x cus" if hybrid else "Aus bus",
                "hybrid" if hybrid else "species",
                str(rnd.randint(1, 9)),
                0 if rejected else 1,
                1 if i % 4 else 0,
                dt.date(2015, 1 + i % 12, 1 + i % 28),
                minutes,
                1 + i % 3,
                i % 2,
                "Traveling",
                float(rnd.randint(1, 500)),
                float(rnd.randint(1, 50)),
            )
        )
    schema = (
        "GLOBAL_UNIQUE_IDENTIFIER string, SCIENTIFIC_NAME string, CATEGORY string, OBSERVATION_COUNT string, "
        "APPROVED int, REVIEWED int, OBSERVATION_DATE date, DURATION_MINUTES int, NUMBER_OBSERVERS int, "
        "ALL_SPECIES_REPORTED int, PROTOCOL_TYPE string, taxon_records double, observer_records double"
    )
    feats = models.review_features(spark.createDataFrame(rows, schema))
    out, auc = models.review_model(feats)
    assert auc is not None and auc > 0.75
    scored = out.collect()
    assert scored and all(0.0 <= r.rejection_probability <= 1.0 for r in scored)
    assert {r.SCIENTIFIC_NAME for r in scored} == {"Aus bus x cus"}


def test_reporting_model_gives_rates_per_state_year(spark):
    out = jobs.hybrid_reporting_model(spark, tables_dir("sf0.001")).collect()
    assert out
    for r in out:
        assert r.checklists > 0
        assert 0.0 <= r.observed_rate <= 1.0 and 0.0 <= r.modelled_rate <= 1.0 and 0.0 <= r.standard_effort_rate <= 1.0


def test_anomaly_flags_match_brute_force(spark):
    rnd = random.Random(8)
    rows = []
    for i in range(600):
        name = rnd.choice(["Aus bus x cus", "Aus bus x Dus eus", "Eus fus x gus"])
        state = rnd.choice(["US-NY", "US-CA", "US-TX", None])
        month = rnd.choice([1, 2, 5, 6, 6, 6, 7, 12]) if name != "Eus fus x gus" else rnd.choice([6, 11])
        if state == "US-TX" and rnd.random() < 0.9:
            continue
        rows.append((f"OBS{i}", f"S{i}", name, state, dt.date(2016, month, 10), 1))
    # Odd rows: a hybrid seen once in one state, and a summer hybrid seen once in winter.
    rows.append(("OBS-alaska", "S-a", "Aus bus x cus", "US-AK", dt.date(2016, 6, 1), 1))
    rows += [(f"OBS-june{i}", f"S-j{i}", "Hus ius x jus", "US-NY", dt.date(2016, 6, 2), 1) for i in range(40)]
    rows.append(("OBS-winter", "S-w", "Hus ius x jus", "US-NY", dt.date(2016, 12, 24), 1))
    rows += [(f"OBS-nostate{i}", f"S-n{i}", "Kus lus x mus", None, dt.date(2016, 6, 3), 1) for i in range(30)]
    rows.append(("OBS-nostate-winter", "S-nw", "Kus lus x mus", None, dt.date(2016, 12, 3), 1))
    df = spark.createDataFrame(
        rows, "GLOBAL_UNIQUE_IDENTIFIER string, SAMPLING_EVENT_IDENTIFIER string, SCIENTIFIC_NAME string, STATE_PROVINCE string, OBSERVATION_DATE date, weight long"
    )
    got = {r.GLOBAL_UNIQUE_IDENTIFIER: r.reason for r in hybrid_anomaly_flags(df).collect()}
    per_state = Counter((r[2], r[3]) for r in rows)
    per_month = Counter((r[2], r[3], r[4].month) for r in rows)
    want = {}
    for r in rows:
        n_state = per_state[(r[2], r[3])]
        m = r[4].month
        n_season = sum(per_month[(r[2], r[3], (m - 1 + d) % 12 + 1)] for d in (-1, 0, 1))
        if n_state < 3:
            want[r[0]] = "rare_in_state"
        elif n_season < 0.05 * n_state:
            want[r[0]] = "rare_in_season"
    assert got == want
    assert want["OBS-alaska"] == "rare_in_state"
    assert want["OBS-winter"] == "rare_in_season"
    assert want["OBS-nostate-winter"] == "rare_in_season"


def test_reporting_model_finds_a_planted_signal(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(4000):
        # Made-up visits: long ones report a hybrid far more often, and one state makes longer visits.
        state = rnd.choice(["US-NY", "US-CA"])
        minutes = rnd.choice([10, 60, 240] if state == "US-NY" else [10, 10, 60])
        seen = int(rnd.random() < {10: 0.05, 60: 0.2, 240: 0.6}[minutes])
        rows.append((f"S{i}", state, dt.date(2015, 1 + i % 12, 5), seen, minutes, 1.0, 1, "Traveling", 40.0, -100.0))
    schema = (
        "SAMPLING_EVENT_IDENTIFIER string, STATE_PROVINCE string, OBSERVATION_DATE date, has_hybrid int, DURATION_MINUTES int, "
        "EFFORT_DISTANCE_KM double, NUMBER_OBSERVERS int, PROTOCOL_TYPE string, LATITUDE double, LONGITUDE double"
    )
    out, auc = models.reporting_model(models.reporting_features(spark.createDataFrame(rows, schema)))
    rates = {r.STATE_PROVINCE: r for r in out.collect()}
    assert auc > 0.7
    assert all(abs(r.observed_rate - r.modelled_rate) < 0.03 for r in rates.values())
    # At equal effort the states differ much less than observed.
    observed = rates["US-NY"].observed_rate - rates["US-CA"].observed_rate
    assert abs(rates["US-NY"].standard_effort_rate - rates["US-CA"].standard_effort_rate) < observed / 2
