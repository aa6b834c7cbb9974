"""plumage: Spark jobs that measure how often hybrid birds appear in sighting records.

The library reads bird-sighting tables (sites, checklists, samples, species and a
taxonomy checklist, or one flat pre-joined export), scopes the records by country
and date, and derives record counts per taxon, category and family, hybrid
summaries, the parents of each hybrid and the counts of those parents.  Every
function is a DataFrame-to-DataFrame step built from Spark's own expressions, so
Catalyst prunes columns, pushes filters into the scans and plans the joins.
"""

from plumage.schema import (
    COUNTABLE_CATEGORIES,
    DEFAULT_COUNTRY,
    DEFAULT_CUTOFF,
    OBSERVATION_COLUMNS,
    PARENT_BLOCKLIST,
)
from plumage.plans.scope import Scope, Tables

__all__ = [
    "COUNTABLE_CATEGORIES",
    "DEFAULT_COUNTRY",
    "DEFAULT_CUTOFF",
    "OBSERVATION_COLUMNS",
    "PARENT_BLOCKLIST",
    "Scope",
    "Tables",
]
