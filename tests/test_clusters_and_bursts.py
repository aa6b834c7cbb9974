"""Birds, zones and bursts, by hand and against direct versions over all pairs."""

import datetime as dt
import itertools
import math
import random
import re

import numpy as np
import pytest

from plumage.operators import bursts, clusters

DAY = dt.date(2015, 1, 1)
H = "Aus bus x cus"


def km_between(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    half = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def grouped(ids, linked):
    """The least id of each id's group, by merging every linked pair."""
    name = {i: i for i in ids}
    for a, b in itertools.combinations(ids, 2):
        if name[a] != name[b] and linked(a, b):
            low, high = sorted((name[a], name[b]))
            name = {i: low if n == high else n for i, n in name.items()}
    return name


def reports(spark, rows):
    fields = (
        "SCIENTIFIC_NAME string, SAMPLING_EVENT_IDENTIFIER string, LOCALITY_ID string, LATITUDE double, LONGITUDE double,"
        "OBSERVATION_DATE date, OBSERVER_ID string"
    )
    return spark.createDataFrame(rows, fields)


def test_birds_by_hand(spark):
    """A stay in steps of 14 days, a near site, a far one, and sites without known place."""
    day = [DAY + dt.timedelta(n) for n in range(60)]
    rows = [
        (H, "S3", "L1", 40.0, -100.0, day[0], "o1"),
        (H, "S2", "L1", 40.0, -100.0, day[14], "o1"),
        (H, "S9", "L2", 40.08, -100.0, day[28], "o2"),
        (H, "S9", "L2", 40.08, -100.0, day[28], "o2"),
        (H, "S4", "L1", 40.0, -100.0, day[43], "o1"),
        (H, "S5", "L3", 40.1, -100.0, day[0], "o1"),
        (H, "S6", "L4", None, -100.0, day[0], "o1"),
        (H, "S7", "L4", None, -100.0, day[3], "o3"),
        (H, "S8", "L5", 0.0, 0.0, day[0], "o1"),
        ("Aus bus x Dus eus", "S3", "L1", 40.0, -100.0, day[0], "o1"),
    ]
    got = sorted(tuple(r) for r in clusters.individual_birds(spark, reports(spark, rows)).collect())
    assert got == [
        ("Aus bus x Dus eus", "S3", day[0], day[0], 1, 1, 1),
        (H, "S2", day[0], day[28], 3, 2, 2),
        (H, "S4", day[43], day[43], 1, 1, 1),
        (H, "S5", day[0], day[0], 1, 1, 1),
        (H, "S6", day[0], day[3], 2, 1, 2),
        (H, "S8", day[0], day[0], 1, 1, 1),
    ]


def test_birds_match_all_pairs(spark):
    """Crowded and thin areas, by the date line and the pole too."""
    r = random.Random(4)
    centres = [(40, -100, 0.1), (40, 180, 0.15), (89.95, 0, 0.05), (10, 10, 0.3)]
    rows = []
    for i in range(500):
        lat, lon, spread = r.choice(centres)
        lat = min(90.0, lat + r.gauss(0, spread))
        lon = r.uniform(-180, 180) if lat > 89 else (lon + r.gauss(0, spread) + 180) % 360 - 180
        rows.append((r.choice("ab"), f"S{i:03}", f"L{i}", lat, lon, DAY + dt.timedelta(r.randrange(250)), "o"))
    want = set()
    for name in "ab":
        own = {x[1]: x for x in rows if x[0] == name}
        near = lambda a, b: abs((own[a][5] - own[b][5]).days) <= 14 and km_between(own[a][3:5], own[b][3:5]) <= 10
        birds = grouped(list(own), near)
        want |= {(name, b, sum(v == b for v in birds.values())) for b in birds.values()}
    got = clusters.individual_birds(spark, reports(spark, rows)).collect()
    assert len(want) > 50 and max(n for *_, n in want) > 10
    assert {(x.SCIENTIFIC_NAME, x.bird, x.reports) for x in got} == want


@pytest.mark.parametrize("spread", [1.0, 4.0])
def test_zones_match_all_pairs(spark, spread):
    r = random.Random(int(spread))
    sites = {}
    for i in range(250):
        lat, lon = r.choice([(40, -100), (45, 179.5), (-60, 20)])
        sites[f"L{i:03}"] = (lat + r.gauss(0, spread), (lon + r.gauss(0, 2 * spread) + 180) % 360 - 180)
    km = {(a, b): km_between(sites[a], sites[b]) for a in sites for b in sites}
    core = [a for a in sites if sum(km[a, b] <= 100 for b in sites) >= 4]
    zone = grouped(core, lambda a, b: km[a, b] <= 100)
    want = {a: (True, zone[a]) for a in core}
    for a in sites.keys() - zone.keys():
        best = min(((km[a, b], b) for b in core if km[a, b] <= 100), default=None)
        want[a] = (False, zone[best[1]] if best else None)
    rows = [(H, a, *p) for a, p in sites.items()]
    rows += rows[:9] + [(H, "LX", None, 1.0), (H, "LY", 0.0, 0.0), (H, "LZ", 95.0, 1.0)]
    table = spark.createDataFrame(rows, "SCIENTIFIC_NAME string, LOCALITY_ID string, LATITUDE double, LONGITUDE double")
    got = clusters.hybrid_zones(spark, table).collect()
    assert len(got) == len(sites) and len(set(zone.values())) > 1
    assert {x.LOCALITY_ID: (x.core, x.zone) for x in got} == want


def test_close_cubes_meet_once_for_eight_copies_of_a_row(spark):
    r = random.Random(3)
    cubes = {(k, *(r.randrange(9) for _ in "xyz")) for k in "ab" for _ in range(80)} | {("a", 0, 0, 0), ("b", 4, 3, 4)}
    packed = lambda c: (c[1] * clusters.ROW + c[2]) * clusters.ROW + c[3]
    table = spark.createDataFrame([(c[0], packed(c)) for c in cubes], "kind string, cube long")
    met = clusters._with_close_cubes(table, clusters._other(table))
    close = lambda a, b: a[0] == b[0] and all(abs(i - j) <= 2 for i, j in zip(a[1:], b[1:]))
    want = sorted((a[0], packed(a), packed(b)) for a in cubes for b in cubes if close(a, b))
    assert sorted((x.kind, x.cube, x.to_cube) for x in met.collect()) == want
    copied = re.search(r"explode\(array\((.*)\)\)", met._jdf.queryExecution().analyzed().toString())
    assert copied[1].count("shiftright(cube") == 8 * 2


def test_no_reports_no_birds_and_no_zones(spark):
    none = reports(spark, [])
    assert clusters.individual_birds(spark, none).count() == 0
    assert clusters.hybrid_zones(spark, none.select("SCIENTIFIC_NAME", "LOCALITY_ID", "LATITUDE", "LONGITUDE")).count() == 0


def highest(cases):
    """The best score over all cells and spans of up to 30 days; ``cases`` are pairs of cell and day."""
    n, best = len(cases), 0.0
    for cell in {c for c, _ in cases}:
        own = [d for c, d in cases if c == cell]
        for first, last in itertools.product(own, own):
            if 0 <= last - first < 30:
                c = sum(first <= d <= last for d in own)
                m = len(own) * sum(first <= d <= last for _, d in cases) / n
                if c > m + 1e-9:
                    best = max(best, c * math.log(c / m) + ((n - c) * math.log((n - c) / (n - m)) if n > c else 0))
    return best


def test_bursts_match_a_direct_scan(spark):
    r = random.Random(2)
    even = [((r.randrange(30, 34), -100), r.randrange(600)) for _ in range(80)]
    found = {"even": even, "burst": even[:60] + [((50, -90), 300 + r.randrange(12)) for _ in range(15)], "lone": [((1, 1), 5)]}
    rows = [
        (name, f"o{i}", c[0] + 0.5, c[1] + 0.5, DAY + dt.timedelta(d))
        for name, cases in found.items()
        for i, (c, d) in enumerate(cases)
        for _ in range(1 + i % 2)
    ]
    rows.append(("even", "o", None, 1.0, DAY))
    table = spark.createDataFrame(rows, "SCIENTIFIC_NAME string, outing string, LATITUDE double, LONGITUDE double, OBSERVATION_DATE date")
    got = {x.SCIENTIFIC_NAME: x for x in bursts.strongest_bursts(bursts.cases_per_day(table)).collect()}
    assert set(got) == {"even", "burst"}
    for name, x in got.items():
        cases = found[name]
        assert x.cases == len(cases) and x.score == pytest.approx(highest(cases))
        days = [d for _, d in cases]
        as_strong = []
        for _ in range(150):
            r.shuffle(days)
            as_strong.append(highest([(c, d) for (c, _), d in zip(cases, days, strict=True)]) >= x.score - 1e-9)
        assert x.p_value == pytest.approx(np.mean(as_strong), abs=0.13)
    best = got["burst"]
    assert (best.cell_latitude, best.cell_longitude) == (50, -90) and best.p_value < 0.01
    assert DAY + dt.timedelta(300) <= best.first_day <= best.last_day < DAY + dt.timedelta(312)


def test_both_ways_of_shuffling_agree(monkeypatch):
    cells, days, per_day = np.array([5, 9, 16]), np.array([0, 4, 29, 31, 90]), np.array([3, 8, 9, 4, 6])
    singly = bursts.shuffled_scores(cells, days, per_day, 3000, 1)
    monkeypatch.setattr(bursts, "SINGLE_DRAWS", 0)
    by_counts = bursts.shuffled_scores(cells, days, per_day, 3000, 2)
    assert np.quantile(singly, [0.1, 0.5, 0.9]) == pytest.approx(np.quantile(by_counts, [0.1, 0.5, 0.9]), rel=0.1)
