"""Connected components against union-find; JDBC range predicates; flat and normalised inputs agree."""

import os
import random

from pyspark.sql import functions as F

from plumage import jobs
from plumage.operators import complexes
from plumage.operators.complexes import connected_components
from plumage.plans.scope import Tables, observation_records
from plumage.plans.taxa import taxon_category_counts
from plumage.sources import sinks
from plumage.sources.jdbc import connection_properties, key_ranges, table_ranges
from tests.conftest import tables_dir


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_components_match_union_find(spark):
    rnd = random.Random(9)
    nodes = [f"Genus{i:03d} sp{i}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    chain = [(nodes[i], nodes[i + 1]) for i in range(100, 119)]
    edges += chain
    got = connected_components(
        spark,
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "a string, b string"),
    )
    assert {r.node: r.component for r in got.collect()} == union_find(nodes, edges)


def test_key_ranges_cover_every_id_once(spark):
    ids = [(f"S{i}",) for i in range(0, 2500, 7)] + [(None,), ("X12",), ("S",), ("S12a",)]
    df = spark.createDataFrame(ids, "SAMPLING_EVENT_IDENTIFIER string")
    df.createOrReplaceTempView("jdbc_ids")
    preds = key_ranges("SAMPLING_EVENT_IDENTIFIER", ["S2", "S5", "S8"])
    assert len(table_ranges("samples")) == 90 and table_ranges("species") is None
    seen = []
    for p in preds:
        seen += [r[0] for r in spark.sql(f"SELECT SAMPLING_EVENT_IDENTIFIER FROM jdbc_ids WHERE {p}").collect()]
    assert sorted(map(str, seen)) == sorted(str(i[0]) for i in ids)


def test_connection_settings_come_from_the_environment():
    # Made-up connection settings for the test.
    env = {"PLUMAGE_JDBC_URL": "jdbc:mariadb://db.example/sightings", "PLUMAGE_JDBC_USER": "reader", "PLUMAGE_JDBC_PASSWORD": "not-a-real-secret"}
    assert connection_properties(env) == {"url": env["PLUMAGE_JDBC_URL"], "user": "reader", "password": "not-a-real-secret"}


def test_flat_export_of_the_observations_gives_the_same_counts(spark, scratch):
    d = tables_dir("sf0.001")
    t = Tables.read(spark, d)
    flat_dir = os.path.join(scratch, "flat")
    observation_records(t).write.parquet(flat_dir)
    flat = spark.read.parquet(flat_dir)
    direct = taxon_category_counts(t)
    via_flat = jobs.flat_taxa(flat)
    assert sorted(map(tuple, direct.collect()), key=str) == sorted(map(tuple, via_flat.collect()), key=str)


def test_flat_source_format_does_not_change_results(spark, scratch):
    from plumage.sources.tables import read_flat_records, read_taxonomy

    d = tables_dir("sf0.001")
    flat = read_flat_records(spark, os.path.join(d, "flat_records.parquet"))
    csv_dir = os.path.join(scratch, "flat_csv")
    from plumage.sources.tables import csv_options

    flat.write.options(**csv_options()).csv(csv_dir)
    tax = read_taxonomy(spark, os.path.join(d, "taxonomy.parquet"), na_is_null=False)
    a = jobs.flat_report_run(spark, flat, tax, os.path.join(scratch, "a")).collect()
    b = jobs.flat_report_run(spark, read_flat_records(spark, csv_dir, "csv"), tax, os.path.join(scratch, "b")).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_missing_required_column_fails(spark, scratch):
    import pytest

    from plumage.schema import MissingColumnsError
    from plumage.sources.tables import read_table

    path = os.path.join(scratch, "broken")
    spark.read.parquet(os.path.join(tables_dir("sf0.001"), "species.parquet")).drop("CATEGORY").write.parquet(path)
    with pytest.raises(MissingColumnsError, match="CATEGORY"):
        read_table(spark, path, "species")


def test_timestamps_are_cut_to_their_day(spark):
    from plumage.schema import CHECKLISTS, conform

    df = spark.createDataFrame([("S1", "2010-01-01 08:00:00")], "SAMPLING_EVENT_IDENTIFIER string, OBSERVATION_DATE string")
    df = df.withColumn("OBSERVATION_DATE", F.to_timestamp("OBSERVATION_DATE"))
    out = conform(df, CHECKLISTS)
    assert str(out.schema["OBSERVATION_DATE"].dataType) == "DateType()"
    assert out.where(F.col("OBSERVATION_DATE") > F.lit("2010-01-01").cast("date")).count() == 0


def test_taxonomy_csv_with_spaced_headers(spark, scratch):
    from plumage.sources.tables import read_taxonomy

    path = os.path.join(scratch, "checklist.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('sort v2018,category,English name,scientific name,order,family\n')
        f.write('1,species,Common Ostrich, Struthio camelus ,Struthioniformes,"Struthionidae (Ostriches)"\n')
        f.write('2,species,Somali Ostrich,Struthio molybdophanes,Struthioniformes,NA\n')
        f.write('3,species,Greater Rhea,Rhea americana,Rheiformes,"Rheidae (Rheas, ""big"" birds)"\n')
        f.write('4,slash,,,Rheiformes,\n')
    got = [tuple(r) for r in read_taxonomy(spark, path, fmt="csv").orderBy("sort_order").collect()]
    assert got == [
        (1, "Struthio camelus", "Struthionidae (Ostriches)"),
        (2, "Struthio molybdophanes", None),
        (3, "Rhea americana", 'Rheidae (Rheas, "big" birds)'),
        (4, None, None),
    ]


def test_a_chain_longer_than_any_round_limit_settles_exactly(spark):
    # The least name sits at the far end of a 300-node chain.
    nodes = [f"Genus{i:04d} sp" for i in range(300)]
    edges = [(nodes[i + 1], nodes[i]) for i in range(299)] + [("Other a", "Other b")]
    got = connected_components(
        spark,
        spark.createDataFrame([(n,) for n in nodes + ["Other a", "Other b", "Lone c"]], "node string"),
        spark.createDataFrame(edges, "a string, b string"),
    )
    labels = {r.node: r.component for r in got.collect()}
    assert labels == union_find(nodes + ["Other a", "Other b", "Lone c"], edges)
    assert {labels[n] for n in nodes} == {nodes[0]}
    assert labels["Lone c"] == "Lone c"


def test_a_wide_net_settles_in_few_rounds_of_shrinking_size(spark, monkeypatch):
    """Names from left to right: the least one is 59 links away from the far side."""
    links_left = []

    def counted(df, path):
        sinks.save_table(df, path)
        if "/links" in path:
            links_left.append(spark.read.schema(df.schema).parquet(path).count())

    monkeypatch.setattr(complexes, "save_table", counted)
    name = {(x, y): f"n{x:02}{y}" for x in range(60) for y in range(5)}
    edges = [(name[a], name[b]) for a in name for b in ((a[0] + 1, a[1]), (a[0], a[1] + 1)) if b in name]
    nodes = spark.createDataFrame([(n,) for n in name.values()], "node string")
    got = connected_components(spark, nodes, spark.createDataFrame(edges, "a string, b string"))
    assert {r.component for r in got.collect()} == {"n000"}
    assert 0 < len(links_left) < 12 and sum(links_left) < 2 * links_left[0]


def test_odd_nodes_and_links_of_components(spark):
    """Repeated and missing names, a link to itself, and links through a name that is not listed."""
    nodes = [("a",), ("b",), ("b",), ("c",), ("d",), (None,)]
    edges = [("b", "a"), ("a", "b"), ("c", "c"), ("c", "x"), ("x", "d"), ("c", None), (None, "d")]
    got = connected_components(spark, spark.createDataFrame(nodes, "node string"), spark.createDataFrame(edges, "a string, b string"))
    assert sorted(map(tuple, got.collect()), key=str) == [("a", "a"), ("b", "a"), ("c", "c"), ("d", "d"), (None, None)]


def test_estimated_size_of_components_does_not_grow_with_the_rounds(spark):
    names = [f"n{(i * 37) % 101:03}" for i in range(101)]
    found = connected_components(
        spark,
        spark.createDataFrame([(n,) for n in names], "node string"),
        spark.createDataFrame(list(zip(names, names[1:])), "a string, b string"),
    )
    assert {r.component for r in found.collect()} == {"n000"}
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**7


def test_a_large_csv_file_is_read_by_several_tasks(spark, scratch):
    from plumage.sources.tables import csv_options, read_flat_records

    flat = read_flat_records(spark, os.path.join(tables_dir("sf0.001"), "flat_records.parquet"))
    flat.coalesce(1).write.options(**csv_options()).csv(os.path.join(scratch, "flat"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        back = read_flat_records(spark, os.path.join(scratch, "flat"), "csv")
        assert back.rdd.getNumPartitions() > 3
        assert read_flat_records(spark, os.path.join(scratch, "flat"), "csv", {"multiLine": "true"}).rdd.getNumPartitions() == 1
        assert back.count() == flat.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_database_load_copies_every_table_by_ranges(spark, scratch):
    """A reader of Parquet files with the same WHERE clauses stands for the database."""
    source, ranges = tables_dir("sf0.001"), {}

    def read(session, name, connection, predicates):
        assert connection == {"url": "made-up"}
        ranges[name] = len(predicates or [])
        table = session.read.parquet(os.path.join(source, f"{name}.parquet"))
        if not predicates:
            return table
        hits = " + ".join(f"CAST(coalesce({p}, false) AS INT)" for p in predicates)
        return table.withColumn("_hits", F.expr(hits)).withColumn("_hits", F.explode(F.array_repeat(F.lit(1), F.col("_hits")))).drop("_hits")

    written = {r.table: r.rows for r in jobs.load_database(spark, scratch, {"url": "made-up"}, read).collect()}
    assert ranges["samples"] == 90 and ranges["species"] == 0
    assert written == {n: spark.read.parquet(os.path.join(source, f"{n}.parquet")).count() for n in written} and len(written) == 4
    assert jobs.total_observations(spark, scratch).first() == jobs.total_observations(spark, source).first()
