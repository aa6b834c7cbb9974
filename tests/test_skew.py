"""A visit holding a third of all records: counts stay exact and the join can be split."""

from pyspark.sql import functions as F

from plumage.plans.scope import Tables, visits_without_samples
from plumage.plans.taxa import taxon_order_counts
from tests.fixtures import CHECKLIST_ROWS, SITE_ROWS, SPECIES_ROWS, edge_tables


def test_hot_visit_counts_exactly_and_the_join_is_split(spark):
    hot = [
        {"SAMPLING_EVENT_IDENTIFIER": "S4", "TAXONOMIC_ORDER": 1 + i % 6, "GLOBAL_UNIQUE_IDENTIFIER": f"H{i}"}
        for i in range(30000)
    ]
    cold = [
        {"SAMPLING_EVENT_IDENTIFIER": f"V{i}", "TAXONOMIC_ORDER": 1 + i % 6, "GLOBAL_UNIQUE_IDENTIFIER": f"C{i}"}
        for i in range(60000)
    ]
    visits = CHECKLIST_ROWS + [
        {"SAMPLING_EVENT_IDENTIFIER": f"V{i}", "LOCALITY_ID": "L2", "OBSERVATION_DATE": CHECKLIST_ROWS[4]["OBSERVATION_DATE"]}
        for i in range(60000)
    ]
    t = edge_tables(spark, sites=SITE_ROWS, checklists=visits, samples=hot + cold, species=SPECIES_ROWS)
    t = Tables(t.sites, t.checklists.repartition(8), t.samples.repartition(8), t.species)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        df = taxon_order_counts(t)
        got = {r.TAXONOMIC_ORDER: r.N for r in df.collect()}
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    # S2, S3 and S5 have no samples here, so each is one record of the null taxon.
    assert sum(got.values()) == 30000 + 60000 + 3
    assert got[None] == 3
    assert got[1] == 5000 + 10000
    assert "skew=true" in plan


def test_empty_visits_are_found_without_sorting_all_visit_ids(spark):
    t = edge_tables(
        spark,
        sites=SITE_ROWS,
        checklists=CHECKLIST_ROWS,
        samples=[{"SAMPLING_EVENT_IDENTIFIER": "S4", "TAXONOMIC_ORDER": 1, "GLOBAL_UNIQUE_IDENTIFIER": f"R{i}"} for i in range(5)],
        species=SPECIES_ROWS,
    )
    df = taxon_order_counts(t)
    assert {r.TAXONOMIC_ORDER: r.N for r in df.collect()} == {1: 5, None: 3}
    assert "LeftAnti" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_samples_meet_their_visits_without_being_sorted(spark):
    df = taxon_order_counts(edge_tables(spark), keep_empty_visits=False)
    assert {r.TAXONOMIC_ORDER: r.N for r in df.collect()} == {1: 2, 2: 1, 3: 1, 4: 2, 5: 1, 6: 1, 99: 1}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort [SAMPLING_EVENT_IDENTIFIER" not in plan


def test_an_id_with_a_third_of_the_rows_keeps_only_its_newest_version(spark):
    import datetime as dt

    from plumage.operators.quality import latest_versions

    base = dt.datetime(2015, 1, 1)
    hot = [("R-hot", f"v{i}", base + dt.timedelta(minutes=i)) for i in range(20000)]
    cold = [(f"R{i}", f"v{j}", base + dt.timedelta(days=j)) for i in range(10000) for j in range(4)]
    odd = [(None, "null-id-old", base), (None, "null-id-new", base + dt.timedelta(days=1))]
    copies = [("R1", "v3", base + dt.timedelta(days=3))] * 3
    rows = hot + cold + odd + copies
    df = spark.createDataFrame(rows, "id string, value string, edited timestamp").repartition(8)
    latest = latest_versions(df, "id", "edited")
    got = {r.id: r.value for r in latest.collect()}
    want = {}
    for rid, value, edited in rows:
        if rid not in want or edited > want[rid][1]:
            want[rid] = (value, edited)
    assert got == {k: v for k, (v, _) in want.items()}
    assert latest.count() == len(want)
    # The newest-row limit also runs before the shuffle, so the hot id crosses it as one row per task.
    assert "WindowGroupLimit" in latest._jdf.queryExecution().executedPlan().toString()


def test_the_search_for_empty_visits_keeps_its_partitions(spark):
    visits = spark.createDataFrame([(f"V{i}", 1 + i % 2) for i in range(1000)], "SAMPLING_EVENT_IDENTIFIER string, weight long")
    samples = spark.createDataFrame([(f"V{i % 900}",) for i in range(5000)] + [(None,)], "SAMPLING_EVENT_IDENTIFIER string")
    empty = visits_without_samples(visits, samples)
    assert sorted(map(tuple, empty.collect())) == [(f"V{i}", 1 + i % 2) for i in range(900, 1000)]
    # Few bytes may hold many visits, so their number of tasks must not follow from their bytes.
    assert empty.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
