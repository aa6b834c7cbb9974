"""Sketch estimates, approximate quantiles and visit sampling, checked by brute force."""

import random

from pyspark.sql import functions as F

from plumage import jobs
from plumage.operators import approx, rates
from plumage.plans.scope import WEIGHT
from tests.conftest import tables_dir


def test_distinct_estimates_are_exact_when_small_and_close_when_large(spark):
    rnd = random.Random(3)
    rows = []
    sizes = {}
    for g in range(60):
        n = rnd.choice([1, 5, 40, 99, 150, 3000, 20000])
        sizes[g] = n
        rows += [(f"h{g}", f"obsr{rnd.randrange(10**12)}", 1) for _ in range(n)]
    df = spark.createDataFrame(rows, "SCIENTIFIC_NAME string, OBSERVER_ID string, weight long")
    exact = {r[0]: r[1] for r in df.groupBy("SCIENTIFIC_NAME").agg(F.count_distinct("OBSERVER_ID")).collect()}
    for r in approx.approx_hybrid_observers(df).collect():
        e = exact[r.SCIENTIFIC_NAME]
        if e < 100:
            assert r.observers == e
        else:
            assert abs(r.observers - e) <= 0.05 * e


def test_checklists_per_taxon_within_five_percent(spark):
    est = jobs.approx_checklists_per_taxon(spark, tables_dir("sf0.01")).collect()
    t = jobs._tables(spark, tables_dir("sf0.01"))
    from plumage.plans.scope import Scope, scoped_records

    recs = scoped_records(t, Scope(), visit_columns=[], sample_columns=["SAMPLING_EVENT_IDENTIFIER", "TAXONOMIC_ORDER"])
    named = recs.join(t.species.select("TAXONOMIC_ORDER", "COMMON_NAME", "SCIENTIFIC_NAME"), "TAXONOMIC_ORDER", "left")
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in named.groupBy("COMMON_NAME", "SCIENTIFIC_NAME")
        .agg(F.count_distinct("SAMPLING_EVENT_IDENTIFIER"), F.sum(WEIGHT))
        .collect()
    }
    assert len(est) == len(exact)
    for r in est:
        visits, records = exact[(r.COMMON_NAME, r.SCIENTIFIC_NAME)]
        assert r.records == records
        assert abs(r.checklists - visits) <= max(0.05 * visits, 0)


def test_quantiles_fall_within_one_percent_of_rank(spark):
    rnd = random.Random(5)
    vals = [rnd.randint(1, 500) for _ in range(5000)] + [7] * 300
    rows = [("h", str(v), 1) for v in vals] + [("h", "X", 1), ("h", " 2", 1), ("h", None, 1)]
    df = spark.createDataFrame(rows, "SCIENTIFIC_NAME string, OBSERVATION_COUNT string, weight long")
    r = approx.approx_flock_size_quantiles(df).first()
    s = sorted(vals)
    n = len(s)
    assert r.n == n
    tol = max(1, int(0.01 * n))
    for q, got in ((0.5, r.median), (0.9, r.p90)):
        lo, hi = s[max(0, int(q * n) - tol)], s[min(n - 1, int(q * n) + tol)]
        assert lo <= got <= hi


def test_visit_sample_is_deterministic_and_complete_at_one(spark):
    t = jobs._tables(spark, tables_dir("sf0.01"))
    a = rates.sample_visits(t.checklists, 0.3, 11).select("SAMPLING_EVENT_IDENTIFIER").collect()
    b = rates.sample_visits(t.checklists.repartition(5), 0.3, 11).select("SAMPLING_EVENT_IDENTIFIER").collect()
    assert sorted(a) == sorted(b)
    total = t.checklists.select("SAMPLING_EVENT_IDENTIFIER").distinct().count()
    kept = rates.sample_visits(t.checklists, 0.3, 11).select("SAMPLING_EVENT_IDENTIFIER").distinct().count()
    assert 0.2 * total < kept < 0.4 * total
    full = jobs.sampled_hybrid_rate(spark, tables_dir("sf0.01"), fraction=1.0).first()
    exact = jobs.hybrid_rate_overall(spark, tables_dir("sf0.01")).first()
    assert abs(full.rate - exact.rate) < 1e-12


def test_sampled_rate_is_near_the_full_rate(spark):
    d = tables_dir("sf0.1")
    exact = jobs.hybrid_rate_overall(spark, d).first()
    if exact.hybrid_records < 2000:
        return
    est = jobs.sampled_hybrid_rate(spark, d).first()
    assert abs(est.rate - exact.rate) <= 0.3 * exact.rate
