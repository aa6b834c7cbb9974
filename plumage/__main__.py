"""Command line: write the four hybrid reports for a folder of sighting tables.

    python -m plumage --tables /data/sightings --out /shared/reports \\
        [--country "United States"] [--after 2010-01-01] [--until 2018-12-31] \\
        [--flat --format csv] [--master local[8]] [--shared hdfs:///shared/plumage]

    python -m plumage --load --out /data/sightings

The second form copies the record tables from the database that the
``PLUMAGE_JDBC_*`` variables name.

In the first, the output folder receives ``summary``, ``species_key``, ``number_obs_species``
and ``family_summary`` as CSV, plus the saved taxon aggregate; running the same
command again after a stop resumes from what was saved.
"""

from __future__ import annotations

import argparse

from plumage import jobs
from plumage.plans.scope import Scope
from plumage.schema import DEFAULT_COUNTRY, DEFAULT_CUTOFF
from plumage.session import build_session


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="plumage", description=__doc__.splitlines()[0])
    source = ap.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding <table>.<format>")
    source.add_argument("--load", action="store_true", help="copy the tables from the database to --out")
    ap.add_argument("--out", required=True, help="output folder")
    ap.add_argument("--country", default=DEFAULT_COUNTRY)
    ap.add_argument("--after", default=DEFAULT_CUTOFF, help="strict lower date bound")
    ap.add_argument("--until", default=None, help="inclusive upper date bound")
    ap.add_argument("--flat", action="store_true", help="read the flat export instead of the four tables")
    ap.add_argument("--format", default="parquet", help="source format of the flat export")
    ap.add_argument("--master", default=None)
    ap.add_argument("--shared", default=None, help="shared folder for saved results, when the cluster names none")
    a = ap.parse_args(argv)
    spark = build_session(a.master, conf={"spark.checkpoint.dir": a.shared} if a.shared else None)
    if a.load:
        for r in jobs.load_database(spark, a.out).collect():
            print(f"{r.table}\t{r.rows}")
        return
    if a.flat:
        written = jobs.flat_full_report_run(spark, a.tables, a.format, out_dir=a.out)
    else:
        written = jobs.full_hybrid_report_run(spark, a.tables, Scope(a.country, a.after, a.until), out_dir=a.out)
    for r in written.collect():
        print(f"{r.report}\t{r.rows}\t{'' if r.total is None else r.total}")


if __name__ == "__main__":
    main()
