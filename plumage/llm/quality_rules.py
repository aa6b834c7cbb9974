"""Quality rules learned as a decision list.

Sequential covering (as in RIPPER): a rule is a conjunction of thresholds on
document statistics.  It is grown condition by condition on two thirds of the
labelled rows to gain the most information, pruned on the rest while precision
does not fall, and kept if it is precise enough on all of them; the rows it covers
are then set aside and the next rule is learned.  The list becomes one ordered Spark conditional
expression, so applying it needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.llm.frames import Workspace
from plumage.llm.labels import agreed_labels
from plumage.llm.text_statistics import ratios, text_statistics

TRAINING_ROWS = 20_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        x = columns[self.measure]
        return x > self.threshold if self.above else x <= self.threshold

    def expression(self, measures: dict[str, Column]) -> Column:
        x = measures[self.measure]
        return x > F.lit(self.threshold) if self.above else x <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, columns: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """The members of ``rows`` (indices) for which every condition holds."""
    for c in rule:
        rows = rows[c.holds({c.measure: columns[c.measure][rows]})]
    return rows


def _best_condition(columns, bad, rows) -> tuple[float, Condition | None]:
    """The threshold with the highest FOIL gain among ``rows``."""
    p0, n0 = bad[rows].sum(), len(rows)
    best, found = 0.0, None
    base = np.log2(p0 / n0)
    for name, column in columns.items():
        x = column[rows]
        order = np.argsort(x, kind="stable")
        x, y = x[order], bad[rows][order]
        cut = np.flatnonzero(x[1:] > x[:-1])
        if not len(cut):
            continue
        p_low, n_low = np.cumsum(y)[cut], cut + 1
        for above, p, n in ((False, p_low, n_low), (True, p0 - p_low, n0 - n_low)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - base), 0.0)
            i = int(gain.argmax())
            if gain[i] > best + 1e-9:
                best = float(gain[i])
                found = Condition(name, above, float((x[cut[i]] + x[cut[i] + 1]) / 2))
    return best, found


def _precision(rule: Rule, columns, bad, rows) -> float:
    hit = covers(rule, columns, rows)
    return (bad[hit].sum() + 0.5) / (len(hit) + 1)


def learn_rules(
    columns: dict[str, np.ndarray],
    bad: np.ndarray,
    min_precision: float = 0.9,
    max_conditions: int = 4,
    max_rules: int = 20,
    seed: int = 7,
) -> list[Rule]:
    """An ordered list of rules, each marking rows as bad.

    ``columns`` holds one value per row for each measure, ``bad`` whether the
    row is bad.  Without bad or without good rows there is nothing to learn and
    the list is empty.
    """
    bad = np.asarray(bad, bool)
    if bad.all() or not bad.any():
        return []
    part = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    grow, prune = np.flatnonzero(part), np.flatnonzero(~part)
    rules: list[Rule] = []
    while len(rules) < max_rules and bad[grow].any():
        rule: Rule = ()
        rows = grow
        while len(rule) < max_conditions and not bad[rows].all():
            _, condition = _best_condition(columns, bad, rows)
            if condition is None:
                break
            rule += (condition,)
            rows = covers((condition,), columns, rows)
        while len(rule) > 1 and _precision(rule[:-1], columns, bad, prune) >= _precision(rule, columns, bad, prune):
            rule = rule[:-1]
        if not rule or _precision(rule, columns, bad, np.concatenate([grow, prune])) < min_precision:
            break
        rules.append(rule)
        grow = np.setdiff1d(grow, covers(rule, columns, grow))
        prune = np.setdiff1d(prune, covers(rule, columns, prune))
    return rules


def first_rule(rules: list[Rule], measures: dict[str, Column]) -> Column:
    """The text of the first rule that holds, as an ordered conditional; null if none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = F.lit(True)
        for c in rule:
            holds = holds & c.expression(measures)
        out = F.when(holds, F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def apply_quality_rules(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Judge every document by fixed base rules, then by rules learned from ``labels.quality``.

    At most about ``training_rows`` labelled documents, chosen by a hash of
    their id, are used for learning; the rules then judge all documents.
    Returns ``doc_id``, the counts, ``base_failed`` (fewer than 50 words, or
    more than half of them in repeated three-word windows), ``kept`` and
    ``rule`` (the learned rule that rejected the document, else null).  Null
    and empty texts have no words and fail the base rules.  Without usable
    labels only the base rules apply.
    """
    work = Workspace(documents.sparkSession, "quality-rules")
    counts = work.save(text_statistics(documents), "counts")
    known = agreed_labels(labels, "quality")
    share = min(1.0, training_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # Length of text and of words tells languages apart rather than good from bad.
    measures = {n: m for n, m in ratios().items() if n not in ("words", "word_length")}
    table = counts.join(chosen, "doc_id").select("label", *(m.alias(n) for n, m in measures.items())).toPandas()
    rules = learn_rules({n: table[n].to_numpy(float) for n in measures}, table["label"].to_numpy() == 0)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rule = first_rule(rules, measures)
    return counts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & rule.isNull()).alias("kept"),
        rule.alias("rule"),
    )
