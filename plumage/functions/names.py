"""Split hybrid scientific names into parent species names.

A hybrid name such as ``Anas platyrhynchos x rubripes`` or
``Anas platyrhynchos x Aythya americana`` names two parents.  The classic rule
reads them off by word position: the first parent is words 1-2; the second is
words 4-5 when the name has at least five words, else word 1 and word 4 (the
genus is shared).  Words are the pieces between single spaces, empty pieces
included.  The rule mangles names with bracketed qualifiers, so
:func:`split_on_x` offers a repair that splits at the `` x `` sign instead.

All functions return Spark ``Column`` expressions and run inside whole-stage
code generation; nothing here is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(name) -> Column:
    return F.col(name) if isinstance(name, str) else name


def words(name) -> Column:
    """The pieces of ``name`` between single spaces, empty pieces kept."""
    return F.split(_c(name), " ", -1)


def word_count(name) -> Column:
    """Number of space-separated pieces; null for a null name."""
    return F.when(_c(name).isNotNull(), F.size(words(name)))


def parent_1(name) -> Column:
    """Words 1-2 of the name; null when it has fewer than two words."""
    w = words(name)
    return F.when(F.size(w) >= 2, F.concat(w.getItem(0), F.lit(" "), w.getItem(1)))


def parent_2(name) -> Column:
    """Words 4-5 when there are five or more, else words 1 and 4 when there are four."""
    w = words(name)
    n = F.size(w)
    return F.when(n >= 5, F.concat(w.getItem(3), F.lit(" "), w.getItem(4))).when(
        n == 4, F.concat(w.getItem(0), F.lit(" "), w.getItem(3))
    )


def x_position(name) -> Column:
    """1-based position of the first word that is exactly ``x``; null if none."""
    pos = F.array_position(words(name), "x")
    return F.when(pos > 0, pos.cast("int"))


def regular_shape(name) -> Column:
    """True for the ``G a x b`` and ``G a x H b`` shapes the word rule handles."""
    n = word_count(name)
    return F.coalesce(n.isin(4, 5) & (x_position(name) == 3), F.lit(False))


def strip_brackets(name) -> Column:
    """Remove each ``(`` and what follows up to the next ``)`` or the end, then trim."""
    return F.trim(F.regexp_replace(_c(name), r"\([^)]*\)?", ""))


def split_on_x(name) -> tuple[Column, Column]:
    """Parents found at the first `` x `` of the bracket-free name.

    Without an `` x `` the whole cleaned name is the first parent and the second
    is null.  A one-word right side inherits the left side's genus.
    """
    clean = strip_brackets(name)
    at = F.instr(clean, " x ")
    left = F.trim(F.substring_index(clean, " x ", 1))
    right = F.trim(clean.substr(at + 3, F.length(clean)))
    genus = F.split(left, " ", -1).getItem(0)
    second = F.when(F.instr(right, " ") > 0, right).otherwise(F.concat(genus, F.lit(" "), right))
    p1 = F.when(at > 0, left).otherwise(clean)
    p2 = F.when(at > 0, second)
    return p1, p2
