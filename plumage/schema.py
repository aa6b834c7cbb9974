"""Declared schemas of the source tables and the analysis defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Country and strict lower date bound of the analysis scope.
DEFAULT_COUNTRY = "United States"
DEFAULT_CUTOFF = "2010-01-01"

# Taxon categories that count towards the record total (the hybrid-rate denominator).
COUNTABLE_CATEGORIES = ("species", "issf", "hybrid", "intergrade", "form", "domestic")

HYBRID = "hybrid"

# Parent strings that word-position splitting yields but that name no species.
PARENT_BLOCKLIST = (
    "Anser sp.",
    "cyanoptera (F1",
    "cyanoptera (F2",
    "type) x",
    "cygnoides (Domestic",
    "Selasphorus sp.",
)

# The 20 columns of one observation record, in their customary order.
OBSERVATION_COLUMNS = (
    "SAMPLING_EVENT_IDENTIFIER",
    "COMMON_NAME",
    "SCIENTIFIC_NAME",
    "OBSERVATION_COUNT",
    "STATE_PROVINCE",
    "LOCALITY_ID",
    "LOCALITY_TYPE",
    "LATITUDE",
    "LONGITUDE",
    "OBSERVATION_DATE",
    "CATEGORY",
    "TIME_OBSERVATIONS_STARTED",
    "OBSERVER_ID",
    "PROTOCOL_TYPE",
    "DURATION_MINUTES",
    "EFFORT_DISTANCE_KM",
    "EFFORT_AREA_HA",
    "NUMBER_OBSERVERS",
    "ALL_SPECIES_REPORTED",
    "GROUP_IDENTIFIER",
)

S, D, I, L, DT, TS = (
    T.StringType(),
    T.DoubleType(),
    T.IntegerType(),
    T.LongType(),
    T.DateType(),
    T.TimestampType(),
)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SITES = _struct(
    [
        ("LOCALITY_ID", S),
        ("LOCALITY", S),
        ("Country", S),
        ("STATE_PROVINCE", S),
        ("LOCALITY_TYPE", S),
        ("LATITUDE", D),
        ("LONGITUDE", D),
    ]
)

CHECKLISTS = _struct(
    [
        ("SAMPLING_EVENT_IDENTIFIER", S),
        ("LOCALITY_ID", S),
        ("OBSERVATION_DATE", DT),
        ("TIME_OBSERVATIONS_STARTED", S),
        ("OBSERVER_ID", S),
        ("PROTOCOL_TYPE", S),
        ("DURATION_MINUTES", I),
        ("EFFORT_DISTANCE_KM", D),
        ("EFFORT_AREA_HA", D),
        ("NUMBER_OBSERVERS", I),
        ("ALL_SPECIES_REPORTED", I),
        ("GROUP_IDENTIFIER", S),
        ("LAST_EDITED_DATE", TS),
    ]
)

SAMPLES = _struct(
    [
        ("GLOBAL_UNIQUE_IDENTIFIER", S),
        ("SAMPLING_EVENT_IDENTIFIER", S),
        ("TAXONOMIC_ORDER", L),
        ("OBSERVATION_COUNT", S),
        ("SPECIES_COMMENTS", S),
        ("APPROVED", I),
        ("REVIEWED", I),
        ("LAST_EDITED_DATE", TS),
    ]
)

SPECIES = _struct(
    [
        ("TAXONOMIC_ORDER", L),
        ("CATEGORY", S),
        ("COMMON_NAME", S),
        ("SCIENTIFIC_NAME", S),
    ]
)

TAXONOMY = _struct(
    [
        ("sort_order", L),
        ("taxon_category", S),
        ("english_name", S),
        ("latin_name", S),
        ("order_name", S),
        ("family", S),
        ("extinct", I),
    ]
)

FLAT_RECORDS = _struct(
    [
        ("SAMPLING_EVENT_IDENTIFIER", S),
        ("COMMON_NAME", S),
        ("SCIENTIFIC_NAME", S),
        ("OBSERVATION_COUNT", S),
        ("STATE_PROVINCE", S),
        ("LOCALITY_ID", S),
        ("LOCALITY_TYPE", S),
        ("LATITUDE", D),
        ("LONGITUDE", D),
        ("OBSERVATION_DATE", DT),
        ("CATEGORY", S),
        ("TIME_OBSERVATIONS_STARTED", S),
        ("OBSERVER_ID", S),
        ("PROTOCOL_TYPE", S),
        ("DURATION_MINUTES", I),
        ("EFFORT_DISTANCE_KM", D),
        ("EFFORT_AREA_HA", D),
        ("NUMBER_OBSERVERS", I),
        ("ALL_SPECIES_REPORTED", I),
        ("GROUP_IDENTIFIER", S),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "sites": SITES,
    "checklists": CHECKLISTS,
    "samples": SAMPLES,
    "species": SPECIES,
    "taxonomy": TAXONOMY,
    "flat_records": FLAT_RECORDS,
}

# Columns each table must carry for the analysis to run at all.
REQUIRED: dict[str, tuple[str, ...]] = {
    "sites": ("LOCALITY_ID", "Country", "STATE_PROVINCE", "LOCALITY_TYPE", "LATITUDE", "LONGITUDE"),
    "checklists": (
        "SAMPLING_EVENT_IDENTIFIER",
        "LOCALITY_ID",
        "OBSERVATION_DATE",
        "TIME_OBSERVATIONS_STARTED",
        "OBSERVER_ID",
        "PROTOCOL_TYPE",
        "DURATION_MINUTES",
        "EFFORT_DISTANCE_KM",
        "EFFORT_AREA_HA",
        "NUMBER_OBSERVERS",
        "ALL_SPECIES_REPORTED",
        "GROUP_IDENTIFIER",
    ),
    "samples": ("SAMPLING_EVENT_IDENTIFIER", "TAXONOMIC_ORDER", "OBSERVATION_COUNT"),
    "species": ("TAXONOMIC_ORDER", "CATEGORY", "COMMON_NAME", "SCIENTIFIC_NAME"),
    "taxonomy": ("latin_name", "family"),
    "flat_records": OBSERVATION_COLUMNS,
}


class MissingColumnsError(ValueError):
    """A source table lacks columns the analysis needs."""


def require_columns(df: DataFrame, columns, table: str) -> DataFrame:
    """Fail fast, naming the table, when ``df`` lacks any of ``columns``."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise MissingColumnsError(f"table {table!r} lacks required columns: {', '.join(missing)}")
    return df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the columns that ``schema`` declares to their declared types.

    Columns the schema does not name pass through unchanged.  Timestamps cast to a
    date column are cut to their day, so a visit at 08:00 on the cutoff day does not
    pass a strict date bound.  Casts that are no-ops are removed by Catalyst.
    """
    from pyspark.sql import functions as F

    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for name in df.columns:
        target = declared.get(name)
        current = df.schema[name].dataType
        if target is None or current == target:
            cols.append(F.col(name))
        elif isinstance(target, T.DateType):
            cols.append(F.to_date(F.col(name)).alias(name))
        else:
            cols.append(F.col(name).cast(target).alias(name))
    return df.select(*cols)
