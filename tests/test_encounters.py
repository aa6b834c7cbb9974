"""Hybrids beside their parents, with expected rows written out by hand."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from plumage.operators import encounters, nearest, occupancy, outings, rates, resampling, revisions, surface
from plumage.schema import SAMPLES
from tests.fixtures import SPECIES_ROWS, _rows, edge_tables

D = dt.date


def found_at(spark, rows):
    fields = "LOCALITY_ID string, LATITUDE double, LONGITUDE double, SCIENTIFIC_NAME string, is_hybrid boolean"
    return spark.createDataFrame([(*r, " x " in r[3]) for r in rows], fields)


def test_parent_distance_over_the_date_line_and_by_the_pole(spark):
    km = math.pi * 6371 / 180
    rows = [
        ("L1", 0.0, 179.0, "Aus bus x cus"),
        ("L2", 0.0, -179.0, "Aus bus"),
        ("L3", 0.0, 170.0, "Aus bus"),
        ("L4", 89.0, 0.0, "Aus bus x Dus eus"),
        ("L5", 89.0, 180.0, "Dus eus"),
        ("L6", 10.0, -180.0, "Aus bus x Dus eus"),
        ("L7", 10.0, 180.0, "Aus bus"),
        ("L8", None, 5.0, "Aus bus x cus"),
        ("L9", 91.0, 5.0, "Aus cus"),
        ("L1", 0.0, 179.0, "Aus bus x cus"),
    ]
    got = {(x[0], x[1]): x[2:] for x in encounters.parent_distances(found_at(spark, rows)).collect()}
    assert set(got) == {("L1", "Aus bus x cus"), ("L4", "Aus bus x Dus eus"), ("L6", "Aus bus x Dus eus")}
    assert got["L1", "Aus bus x cus"] == ("Aus bus", "Aus cus", pytest.approx(2 * km), None)
    assert got["L4", "Aus bus x Dus eus"][3] == pytest.approx(2 * km)
    assert got["L6", "Aus bus x Dus eus"][2:] == (0.0, pytest.approx(79 * km + 2 * km, abs=3 * km))


def haversine(a, b):
    p, q = map(math.radians, (a[0], b[0]))
    half = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def test_nearest_matches_brute_force(spark):
    """Clusters, lone points, poles and both sides of the date line."""
    r = random.Random(1)

    def place():
        if r.random() < 0.5:
            return 40 + r.gauss(0, 0.2), -100 + r.gauss(0, 0.2)
        return r.choice([90.0, -90.0, r.uniform(-90, 90)]), r.choice([180.0, -180.0, r.uniform(-180, 180)])

    kinds = "abcd"
    points = [(r.choice(kinds[:3]), *place()) for _ in range(400)] + [("d", 12.0, 12.0)]
    searches = [(r.choice(kinds + "e"), *place()) for _ in range(300)] + points[:20]
    fields = "kind string, lat double, lon double"
    got = nearest.nearest_km(spark.createDataFrame(searches, fields), spark.createDataFrame(points, fields)).collect()
    want = {s: min(haversine(s[1:], p[1:]) for p in points if p[0] == s[0]) for s in searches if s[0] != "e"}
    assert {(x.kind, x.lat, x.lon): x.km for x in got} == {k: pytest.approx(v, abs=1e-6) for k, v in want.items()}
    assert len(got) == len(want)


def test_parent_recency(spark):
    rows = [
        ("L1", D(2015, 5, 10), "Aus bus x cus"),
        ("L1", D(2015, 5, 10), "Aus bus"),
        ("L1", D(2015, 5, 1), "Aus bus"),
        ("L1", D(2015, 4, 30), "Aus cus"),
        ("L1", D(2015, 5, 11), "Aus cus"),
        ("L2", D(2015, 5, 9), "Aus bus"),
        ("L2", D(2015, 5, 8), "Aus bus x cus"),
        ("L2", D(2015, 5, 20), "Aus bus x cus"),
    ]
    found = spark.createDataFrame([(*r, " x " in r[2]) for r in rows * 2], "LOCALITY_ID string, OBSERVATION_DATE date, SCIENTIFIC_NAME string, is_hybrid boolean")
    got = sorted((x[0], x[1], x.days_since_1, x.days_since_2) for x in encounters.parent_recency(found).collect())
    assert got == [("L1", D(2015, 5, 10), 0, 10), ("L2", D(2015, 5, 8), None, None), ("L2", D(2015, 5, 20), 11, None)]


def test_congener_rates(spark):
    fields = "SAMPLING_EVENT_IDENTIFIER string, SCIENTIFIC_NAME string"
    lists = {"S1": ["Aus bus", "Aus cus", "Dus eus"], "S2": ["Aus bus", "Aus cus", "Aus dus"], "S3": ["Aus bus"], "S4": ["Dus eus"]}
    species = spark.createDataFrame([(v, n) for v, names in lists.items() for n in names * 2], fields)
    hybrids = [("S3", "Aus cus x bus"), ("S3", "Aus bus x cus"), ("S9", "Aus bus x Aus cus"), ("S9", "Aus hybrid"), ("S2", "Aus bus x Dus eus")]
    got = sorted(map(tuple, encounters.congener_rates(species, spark.createDataFrame(hybrids, fields)).collect()))
    assert got == [("Aus bus", "Aus cus", 2, 2, 1.0), ("Aus bus", "Aus dus", 1, 0, 0.0), ("Aus cus", "Aus dus", 1, 0, 0.0)]


def test_an_outing_with_both_parents_counts_once(spark):
    rows = [("G1", "Aus bus x cus"), ("G1", "Aus bus"), ("G1", "Aus cus"), ("S2", "Aus cus"), ("S3", "Aus bus x Dus eus"), ("S4", "Aus bus"), ("S5", "Xus x")]
    found = spark.createDataFrame([(*r, " x" in r[1]) for r in rows * 2], "outing string, SCIENTIFIC_NAME string, is_hybrid boolean")
    got = sorted(map(tuple, outings.rates_per_parent_outing(found).collect()))
    assert got == [
        ("Aus bus x Dus eus", "Aus bus", "Dus eus", 1, 2, 0.5),
        ("Aus bus x cus", "Aus bus", "Aus cus", 1, 3, pytest.approx(1 / 3)),
        ("Xus x", "Xus x", None, 1, 1, 1.0),
    ]


def test_detections_per_outing(spark):
    names = ["SAMPLING_EVENT_IDENTIFIER", "GROUP_IDENTIFIER", "LOCALITY_ID", "DURATION_MINUTES"]
    rows = [("S10", "G1", "L1", None), ("S2", "G1", "L2", 5), ("S3", None, "L3", 7)]
    visits = spark.createDataFrame(rows, "SAMPLING_EVENT_IDENTIFIER string, GROUP_IDENTIFIER string, LOCALITY_ID string, DURATION_MINUTES int")
    for column in set(outings.OUTING_COLUMNS) - set(names):
        visits = visits.selectExpr("*", f"cast(null as string) as {column}")
    hybrids = spark.createDataFrame([("S2", "b x c"), ("S10", "a x b"), ("S2", "a x b"), ("S99", "z")], "SAMPLING_EVENT_IDENTIFIER string, SCIENTIFIC_NAME string")
    got = {x.outing: (x.visits, x.SAMPLING_EVENT_IDENTIFIER, x.LOCALITY_ID, x.DURATION_MINUTES, x.hybrids) for x in outings.detections(visits, hybrids).collect()}
    assert got == {"G1": (2, "S10", "L1", None, ["a x b", "b x c"]), "S3": (1, "S3", "L3", 7, [])}


def test_reidentifications(spark):
    """Taxa 4 and 6 are hybrids, 1 to 3 are not, 99 is unknown; the versions are out of order and repeated."""
    versions = {"R1": [1, 4, 1], "R2": [4, 4, None], "R3": [1, 3], "R4": [99, 6], "R5": [4], "R6": [4, 6, 4], "R7": [1, 2, 4]}
    rows = [
        {"GLOBAL_UNIQUE_IDENTIFIER": i, "TAXONOMIC_ORDER": t, "LAST_EDITED_DATE": dt.datetime(2015, 1, 1 + k)}
        for i, taxa in versions.items()
        for k, t in enumerate(taxa)
    ]
    samples = spark.createDataFrame(_rows(SAMPLES, rows[::-1] + rows), SAMPLES)
    species = edge_tables(spark, species=SPECIES_ROWS).species
    got = {(x.from_name, x.to_name): (x.changes, x.records) for x in revisions.reidentifications(samples, species).collect()}
    one, other = "Aus bus x cus", "Aus bus x Dus eus"
    assert got == {("Aus bus", one): (2, 2), (one, "Aus bus"): (1, 1), (one, None): (1, 1), (None, other): (1, 1), (one, other): (1, 1), (other, one): (1, 1)}


def test_surface_over_the_date_line_and_by_the_pole(spark):
    """Cells on both sides of the date line and across the pole share their counts."""
    rows = [(10.1, 179.9, ["h"]), (10.1, -180.0, []), (10.1, 180.0, []), (90.0, 3.0, ["h"]), (89.9, -120.0, []), (0.0, 0.0, ["h"]), (None, 1.0, [])]
    got = {(x.latitude, x.longitude): x for x in surface.smoothed_rates(spark.createDataFrame(rows, "LATITUDE double, LONGITUDE double, hybrids array<string>")).collect()}
    assert set(got) == {(10.25, 179.75), (10.25, -179.75), (89.75, 3.25), (89.75, -119.75)}
    near = math.exp(-((haversine((10.25, 0), (10.25, 0.5)) / 50) ** 2) / 2)
    assert got[10.25, 179.75].smoothed_rate == pytest.approx(1 / (1 + 2 * near))
    assert got[10.25, -179.75].smoothed_rate == pytest.approx(near / (2 + near)) and got[10.25, -179.75].outings == 2
    over = math.exp(-((haversine((89.75, 3.25), (89.75, -119.75)) / 50) ** 2) / 2)
    assert got[89.75, 3.25].smoothed_rate == pytest.approx(1 / (1 + over))


def test_occupancy_finds_the_greatest_likelihood():
    """Against a fine grid over both probabilities, for planted and for extreme tables."""
    r = np.random.default_rng(3)
    k = r.integers(1, 9, 4000)
    d = np.where(r.random(4000) < 0.3, r.binomial(k, 0.4), 0)
    cases = [(k, d), (np.array([1, 1, 3]), np.array([1, 0, 0])), (np.array([2, 2]), np.array([2, 2])), (np.array([5, 1, 1]), np.array([1, 0, 0]))]
    for outings_, finds in cases:
        kinds, units = np.unique(np.stack([outings_, finds])[:, finds > 0], axis=1, return_counts=True)
        o, p, value = occupancy.fit_occupancy(*kinds, units, *np.unique(outings_, return_counts=True))

        def likelihood(o, p):
            with np.errstate(all="ignore"):
                return np.log(o * p**finds * (1 - p) ** (outings_ - finds) + np.where(finds == 0, 1 - o, 0)).sum()

        grid = np.append(np.linspace(0.004, 1, 250), [0.999])
        best = max(likelihood(a, b) for a in grid for b in grid)
        assert value >= best - 1e-4 * abs(best) - 1e-9 and value == pytest.approx(likelihood(o, p), abs=1e-6)
        if finds is d:
            assert o == pytest.approx(0.3, abs=0.04) and p == pytest.approx(0.4, abs=0.04)


def test_intervals_over_observers(spark):
    rows = [("A", "o1", 10, 5)] + [("B", f"o{i}", 10, 10 if i < 2 else 0) for i in range(10)] + [(None, "o1", 4, 0), (None, "o2", 4, 0)]
    found = spark.createDataFrame(rows, "STATE_PROVINCE string, OBSERVER_ID string, records long, hybrid_records long")
    got = {x[0]: tuple(x[1:]) for x in resampling.rate_intervals(found, "STATE_PROVINCE").collect()}
    # In B the rate is a tenth of a binomial number of 10 draws at 0.2, whose 2.5% and 97.5% quantiles are 0 and 5.
    assert got == {"A": (1, 0.5, 0.5, 0.5), "B": (10, 0.2, 0.0, 0.5), None: (2, 0.0, 0.0, 0.0)}


def test_trend_of_a_straight_line(spark):
    rows = [("A", 2011 + k, "hybrid", k + 1) for k in range(3)] + [("A", 2011 + k, "species", 9 - k) for k in range(3)] + [("B", 2011, "hybrid", 1), (None, 2011, "species", 1)]
    got = rates.hybrid_rate_trend(spark.createDataFrame(rows, "STATE_PROVINCE string, year int, CATEGORY string, N long")).collect()
    assert [tuple(x) for x in got] == [("A", 3, pytest.approx(0.1), pytest.approx(0.1 - 2011 * 0.1))]
