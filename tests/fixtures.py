"""A hand-sized set of sighting tables with the awkward cases spelled out."""

from __future__ import annotations

import datetime as dt

from plumage.plans.scope import Tables
from plumage.schema import CHECKLISTS, SAMPLES, SITES, SPECIES


def _rows(schema, rows):
    names = [f.name for f in schema.fields]
    out = []
    for r in rows:
        d = dict.fromkeys(names)
        d.update(r)
        out.append(tuple(d[n] for n in names))
    return out


D = dt.date

SITE_ROWS = [
    {"LOCALITY_ID": "L1", "Country": "United States", "LOCALITY": "a"},
    {"LOCALITY_ID": "L2", "Country": "United States", "LOCALITY": "b"},
    {"LOCALITY_ID": "L3", "Country": "Canada", "LOCALITY": "c"},
    {"LOCALITY_ID": "L4", "Country": None, "LOCALITY": "d"},
]
CHECKLIST_ROWS = [
    {"SAMPLING_EVENT_IDENTIFIER": "S1", "LOCALITY_ID": "L1", "OBSERVATION_DATE": D(2010, 1, 1)},
    {"SAMPLING_EVENT_IDENTIFIER": "S2", "LOCALITY_ID": "L1", "OBSERVATION_DATE": D(2010, 1, 2), "GROUP_IDENTIFIER": "G1"},
    {"SAMPLING_EVENT_IDENTIFIER": "S3", "LOCALITY_ID": "L1", "OBSERVATION_DATE": D(2010, 1, 2), "GROUP_IDENTIFIER": "G1"},
    {"SAMPLING_EVENT_IDENTIFIER": "S4", "LOCALITY_ID": "L1", "OBSERVATION_DATE": D(2019, 6, 1)},
    {"SAMPLING_EVENT_IDENTIFIER": "S5", "LOCALITY_ID": "L1", "OBSERVATION_DATE": D(2015, 5, 5)},
    {"SAMPLING_EVENT_IDENTIFIER": "S6", "LOCALITY_ID": "L3", "OBSERVATION_DATE": D(2015, 5, 5)},
    {"SAMPLING_EVENT_IDENTIFIER": "S7", "LOCALITY_ID": "L1", "OBSERVATION_DATE": None},
    {"SAMPLING_EVENT_IDENTIFIER": "S8", "LOCALITY_ID": "L4", "OBSERVATION_DATE": D(2015, 5, 5)},
]
SAMPLE_ROWS = [
    {"SAMPLING_EVENT_IDENTIFIER": v, "TAXONOMIC_ORDER": t, "OBSERVATION_COUNT": c, "GLOBAL_UNIQUE_IDENTIFIER": f"OBS{i}"}
    for i, (v, t, c) in enumerate(
        [
            ("S1", 1, "1"),
            ("S2", 1, "50"),
            ("S2", 4, "1"),
            ("S3", 1, "50"),
            ("S3", 4, "1"),
            ("S4", 2, "X"),
            ("S4", 3, "2"),
            ("S4", 5, "1"),
            ("S4", 6, "1"),
            ("S4", 99, "1"),
            ("S6", 4, "1"),
            ("S7", 1, "1"),
            ("S8", 1, "1"),
        ]
    )
]
SPECIES_ROWS = [
    {"TAXONOMIC_ORDER": 1, "COMMON_NAME": "Alpha", "SCIENTIFIC_NAME": "Aus bus", "CATEGORY": "species"},
    {"TAXONOMIC_ORDER": 2, "COMMON_NAME": "Alpha", "SCIENTIFIC_NAME": "Aus bus", "CATEGORY": "issf"},
    {"TAXONOMIC_ORDER": 3, "COMMON_NAME": "Beta", "SCIENTIFIC_NAME": "Aus cus", "CATEGORY": "species"},
    {"TAXONOMIC_ORDER": 4, "COMMON_NAME": "Alpha x Beta", "SCIENTIFIC_NAME": "Aus bus x cus", "CATEGORY": "hybrid"},
    {"TAXONOMIC_ORDER": 5, "COMMON_NAME": "Aus sp.", "SCIENTIFIC_NAME": "Aus sp.", "CATEGORY": "spuh"},
    {"TAXONOMIC_ORDER": 6, "COMMON_NAME": "Alpha x Delta", "SCIENTIFIC_NAME": "Aus bus x Dus eus", "CATEGORY": "hybrid"},
]
TAXONOMY_ROWS = [("Aus bus", "Auidae"), ("Aus cus", "Auidae"), ("Aus bus x cus", "Auidae"), ("Dus eus", "Duidae")]


def edge_tables(spark, sites=SITE_ROWS, checklists=CHECKLIST_ROWS, samples=SAMPLE_ROWS, species=SPECIES_ROWS) -> Tables:
    return Tables(
        spark.createDataFrame(_rows(SITES, sites), SITES),
        spark.createDataFrame(_rows(CHECKLISTS, checklists), CHECKLISTS),
        spark.createDataFrame(_rows(SAMPLES, samples), SAMPLES),
        spark.createDataFrame(_rows(SPECIES, species), SPECIES),
    )


def edge_taxonomy(spark, rows=TAXONOMY_ROWS):
    return spark.createDataFrame(rows, "SCIENTIFIC_NAME string, family string")
