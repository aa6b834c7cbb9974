"""Plan shape: filters reach the scans, columns are pruned, no Python UDFs or Cartesian products."""

from plumage import jobs
from tests.conftest import tables_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scope_filters_are_pushed_into_the_scans(spark):
    p = plan(jobs.hybrid_summary(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(Country), EqualTo(Country,United States)" in p
    assert "GreaterThan(OBSERVATION_DATE,2010-01-01)" in p
    assert "EqualTo(CATEGORY,hybrid)" in p


def test_samples_scan_reads_only_needed_columns(spark):
    p = plan(jobs.counts_by_name_category(spark, tables_dir("sf0.001")))
    samples_scans = [line for line in p.splitlines() if "samples.parquet" in line]
    assert samples_scans
    for line in samples_scans:
        assert "SPECIES_COMMENTS" not in line
        assert "OBSERVATION_COUNT" not in line


def test_no_python_udfs_or_cartesian_products(spark):
    d = tables_dir("sf0.001")
    for name in (
        "full_hybrid_report_run",
        "hybrid_parent_cooccurrence",
        "hybrid_rate_per_family",
        "bird_count_totals",
        "sampled_hybrid_rate",
    ):
        df = getattr(jobs, name)(spark, d)
        p = plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in p, (name, bad)


def test_the_report_run_scans_samples_once(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(jobs.reports, "write_reports", lambda spark, taxa, *rest: taken.append(taxa))
    jobs.full_hybrid_report_run(spark, tables_dir("sf0.001"))
    assert _scans(plan(taken[0]), "samples") == 1


def test_review_features_scan_samples_once(spark, monkeypatch):
    saved = []
    monkeypatch.setattr(jobs, "reuse_or_save", lambda spark, df, path: saved.append(df) or df.limit(0))
    features = jobs._review_features(spark, tables_dir("sf0.001"))
    assert _scans(plan(saved[0]), "samples") == 1 and len(saved) == 1 and features.columns


def _scans(p: str, table: str) -> int:
    return sum(1 for line in p.splitlines() if "FileScan parquet" in line and f"{table}.parquet" in line)


def test_cooccurrence_scopes_the_hybrid_visits_at_most_twice(spark):
    p = plan(jobs.hybrid_parent_cooccurrence(spark, tables_dir("sf0.001")))
    assert _scans(p, "sites") <= 2
    assert _scans(p, "checklists") <= 2
    assert "LeftSemi" in p


def test_observation_table_is_rebalanced_by_year_before_its_write(spark):
    p = plan(jobs.observation_table_rows(spark, tables_dir("sf0.001")))
    assert "REBALANCE_PARTITIONS_BY_COL" in p


def test_observation_table_scans_the_visits_with_an_id_once(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(jobs.observation_table_rows(spark, tables_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    scans = [line for line in p.splitlines() if "FileScan parquet" in line and "checklists.parquet" in line]
    assert sum(" IsNull(SAMPLING_EVENT_IDENTIFIER)" not in line for line in scans) == 1
