"""Small made-up tables with odd rows, and brute-force versions of the operators' results."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ba ke li mo nu pa re si to vu chá dé".split()

# Names that the operators use inside; as extra input columns they must not matter.
CLASHING = ["gone", "row", "node", "key", "id", "data", "digest", "bands", "score", "label", "words", "shard", "size", "tokens"]


def sentence(r: random.Random, words: int) -> str:
    return " ".join("".join(r.choice(SYLLABLES) for _ in range(r.randint(1, 4))) for _ in range(words))


def odd_texts(seed: int = 5) -> list[tuple[int | None, str | None]]:
    """Made-up texts: null, empty, blank, very long, copies, near copies, shared passages, null and repeated ids."""
    r = random.Random(seed)
    base, passage = sentence(r, 120), sentence(r, 60)
    rows = [(i, sentence(r, r.randint(1, 90))) for i in range(1, 25)]
    rows += [(30, None), (31, ""), (32, " \t\n "), (33, sentence(r, 40_000)), (34, "one"), (35, "one"), (36, "\x00 　 😀 é")]
    rows += [(40, base), (41, base), (42, base + " end"), (43, base.replace(" ", "  ", 3)), (44, base.upper())]
    rows += [(50, sentence(r, 30) + "\n" + passage), (51, passage + "\n" + sentence(r, 30)), (52, "ha " * 300)]
    return rows + [(40, base), (7, "another text under a used id"), (None, base), (None, "no id")]


def documents(spark, rows=None, extra=False):
    rows = odd_texts() if rows is None else rows
    fields = "doc_id long, text string, lang string, source string, n_chars long"
    sources = ["a", "b", None]
    data = [(i, t, ["en", None][k % 2], sources[k % 3], None if t is None else len(t)) for k, (i, t) in enumerate(rows)]
    if extra:
        fields += ", " + ", ".join(f"{c} string" for c in CLASHING)
        data = [(*d, *["x"] * len(CLASHING)) for d in data]
    return spark.createDataFrame(data, fields)


def word_shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(zip(*(words[k:] for k in range(5)), strict=False))


def components(rows, percent: int = 85) -> dict[int, int]:
    """The least id reachable by links of at least ``percent`` between full shingle sets."""
    sets = [(i, word_shingles(t)) for i, t in rows if i is not None]
    parent = {i: i for i, _ in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, s in sets:
        for b, t in sets:
            common = len(s & t)
            if common and 100 * common >= percent * len(s | t):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in parent}


def without_repeats(texts: list[bytes], length: int) -> list[bytes]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone.update(range(i, i + length))
        out.append(bytes(c for i, c in enumerate(t) if i not in gone))
    return out


def statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    groups = defaultdict(int)
    for x in lines:
        groups[x] += 1
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(groups), len(repeated)
