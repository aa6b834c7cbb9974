"""Reference SQL statements that state what several jobs return.

Each ``<name>.sql`` file is plain SQL over views named after the source tables
(``sites``, ``checklists``, ``samples``, ``species``, ``taxonomy``,
``flat_records``).  It is an independent, direct statement of the job's result,
written with outer joins and no optimisation, used to check the Spark plans.
A ``{scoped_records}`` marker expands to the scoped-record common table
expression shared by most statements, and ``{statement:<name>}`` to the whole
text of another statement, for statements that summarise others.
"""

from __future__ import annotations

import re
from importlib import resources

SCOPED_MARKER = "{scoped_records}"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str) -> str:
    """The SQL of ``name`` with the shared scoped-record expression expanded."""
    text = _read(name)
    text = re.sub(r"\{statement:(\w+)\}", lambda m: statement(m.group(1)), text)
    if SCOPED_MARKER in text:
        text = text.replace(SCOPED_MARKER, _read("scoped_records").strip())
    return text


def names() -> list[str]:
    """All statements except the shared expression."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != "scoped_records.sql"
    )
