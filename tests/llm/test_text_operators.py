import hashlib
import math
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plumage.llm import (
    components,
    decontamination,
    frames,
    lexical_search,
    licences,
    mixing,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    run_length_index,
    text_statistics,
    token_alignment,
    token_counts,
    toxicity,
    warc,
)
from plumage.llm.queries import tokenizer_path
from tests.llm import made_up

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def benchmark(spark, rows=()):
    return spark.createDataFrame(list(rows), "item_id long, text string")


OPERATORS = {
    "licences": lambda s, d: licences.licence_matches(d),
    "rules": lambda s, d: quality_rules.apply_quality_rules(d, labels(s)),
    "quality": lambda s, d: quality_classifier.quality_scores(d, labels(s)),
    "leaks": lambda s, d: decontamination.contaminated(d, benchmark(s, [(1, "one two three four"), (2, None), (3, "")])),
    "repeats": lambda s, d: repeated_passages.remove_repeated_passages(d),
    "packing": lambda s, d: packing.pack_documents(d, tokenizer_path(BYTE_BPE)),
    "toxicity": lambda s, d: toxicity.toxicity_scores(d, labels(s)),
    "tokens": lambda s, d: token_counts.token_counts(d, tokenizer_path(PIECE_BPE)),
    "near": lambda s, d: near_duplicates.near_duplicates(d),
    "search": lambda s, d: lexical_search.rank_documents(d, benchmark(s, [(1, "ba keli"), (2, None), (3, ""), (None, "ba")])),
    "mixing": lambda s, d: mixing.mix_documents(d),
    "alignment": lambda s, d: token_alignment.align_tokens(d, tokenizer_path(BYTE_BPE), tokenizer_path(PIECE_BPE)),
}
PER_DOCUMENT = {"rules", "quality", "repeats", "toxicity", "tokens", "near", "mixing", "alignment"}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_clashing_columns(spark, name):
    docs = made_up.documents(spark, extra=True)
    rows = OPERATORS[name](spark, docs).collect()
    if name in PER_DOCUMENT:
        assert len(rows) == docs.count()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark, made_up.documents(spark, [])).collect() == []


def test_text_counts_match_brute_force():
    texts = [t for _, t in made_up.odd_texts()] + ["a b\na b\n\n#x |y| a b c a b c", "l\nl\n \n \nl"]
    assert [text_statistics.text_counts(t)[:5] for t in texts] == [made_up.statistics(t) for t in texts]


def test_licence_spellings_lines_and_whole_texts(spark):
    mit = next(t for n, t in licences.KNOWN_LICENCES if n == "MIT")
    changed = "Copyright (c) 2020 Someone\n" + mit.upper().replace("LICENSE", "LICENCE").replace(",", " ,").replace("\n\n", "\n")
    rows = [(1, changed), (2, "Some text.\n* released under the MIT licence!\nMore."), (3, mit + " except on Mondays"), (4, mit), (5, None)]
    found = {(r.doc_id, r.licence, r.scope) for r in licences.licence_matches(made_up.documents(spark, rows)).collect()}
    assert found == {(1, "MIT", "text"), (2, "MIT", "line"), (4, "MIT", "text")}


def test_licences_without_title_or_with_bullets(spark):
    texts = {name: text for name, text in reversed(licences.KNOWN_LICENCES)}
    mit, bsd = texts["MIT"].split("\n\n", 1), texts["BSD-2-Clause"].split("\n\n", 1)
    bullets = bsd[1].replace("1. ", "* ").replace("2. ", "  - ")
    wrapped = "\n".join(textwrap.wrap(bsd[1], 50))
    versions = [f"Licensed under the GNU General Public License, version {n}. Enjoy" for n in (2, 3)]
    rows = [(1, mit[1]), (2, "The MIT License (MIT)\n\nCopyright (c) 2011 A. Nobody\n\n" + mit[1]), (3, bsd[1]), (4, "Simplified BSD License\n" + bullets), (5, wrapped)]
    found = {(r.doc_id, r.licence) for r in licences.licence_matches(made_up.documents(spark, rows)).collect() if r.scope == "text"}
    assert found == {(1, "MIT"), (2, "MIT"), (3, "BSD-2-Clause"), (4, "BSD-2-Clause"), (5, "BSD-2-Clause")}
    forms = made_up.documents(spark, list(enumerate(versions))).select(licences.canonical_lines(F.col("text"))).distinct()
    assert forms.count() == 2


def test_licences_with_lines_wrapped_anywhere(spark):
    """Sentences stay whole where a line begins with the word copyright; statements of years and holders go."""
    # Made-up copyright statements.
    statements = [
        "Copyright (c) 2020 Someone", "copyright 1999-2003 someone", "Copyright The Example Authors", "(c) Example Ltd",
        "© 2020 Someone\nAll rights reserved.", "# Copyright: Example Ltd", "(C) Copyright 2001, Someone", "Copyright [yyyy] [name]",
    ]
    rows, names = [], []
    for name, text in licences.KNOWN_LICENCES:
        for k, width in enumerate((50, 60, 65, 70, 72, 75, 79, 10_000)):
            paragraphs = [
                p if re.search(r"(?im)^\W*copyright \(c\)|^\W*copyright \[", p) else textwrap.fill(" ".join(p.split()), width, break_long_words=False, break_on_hyphens=False)
                for p in re.split(r"\n\s*\n", text)
            ]
            rows.append((len(rows), "\n\n".join([statements[k], *paragraphs])))
            names.append((name, width))
    found = {x.doc_id: x.licence for x in licences.licence_matches(made_up.documents(spark, rows)).where("scope = 'text'").collect()}
    assert [n for i, n in enumerate(names) if found.get(i) != n[0]] == []


def test_equivalent_phrases_across_lines(spark):
    known = spark.createDataFrame([("x", "May be sublicensed by the copyright holders at ten percent.")], "licence string, text string")
    rows = [(1, "May be sub-\nlicensed by the copyright\nowners at ten per\n# cent."), (2, "May be sub-licensed by the copyright owners at ten per cent.")]
    found = licences.licence_matches(made_up.documents(spark, rows), known).collect()
    assert sorted((x.doc_id, x.scope) for x in found) == [(1, "text"), (2, "text")]


def test_long_licences_as_whole_documents(spark):
    wanted = {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"}
    texts = [(n, t) for n, t in licences.KNOWN_LICENCES if n in wanted and len(t) > 5000]
    assert {n for n, _ in texts} == wanted
    rows = [(i, t.replace("\n", "\r\n")) for i, (_, t) in enumerate(texts)]
    found = {x.doc_id: x.licence for x in licences.licence_matches(made_up.documents(spark, rows)).where("scope = 'text'").collect()}
    assert found == {i: n for i, (n, _) in enumerate(texts)}


def test_licence_scan_runs_no_python(spark):
    plan = licences.licence_matches(made_up.documents(spark))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_learned_rules_cover_what_is_bad():
    r = np.random.default_rng(0)
    columns = {"a": r.random(3000), "b": r.random(3000), "noise": r.random(3000)}
    bad = ((columns["a"] > 0.7) & (columns["b"] <= 0.4)) | (columns["a"] < 0.1)
    rules = quality_rules.learn_rules(columns, bad)
    every = np.arange(3000)
    hit = np.unique(np.concatenate([quality_rules.covers(rule, columns, every) for rule in rules]))
    assert bad[hit].mean() > 0.97 and len(hit) > 0.95 * bad.sum()
    assert all(c.measure != "noise" for rule in rules for c in rule)
    assert quality_rules.learn_rules(columns, bad & False) == []


def junk_and_prose(n=300):
    """Made-up documents: prose of quality 1, symbol-ridden, repeated and shouted text of quality 0; every fifth is toxic."""
    r = random.Random(3)
    docs, marks = [], []
    for i in range(n):
        text, good = made_up.sentence(r, r.randint(60, 150)) + ".", i % 3 != 0
        if not good:
            text = [text.replace(" ", "### "), "buy now " * 60, text.upper().replace(" ", "!! ")][i // 3 % 3]
        if i % 5 == 0:
            words = text.split(" ")
            words.insert(r.randrange(len(words)), "zorg" + r.choice(made_up.SYLLABLES))
            text = " ".join(words)
        docs.append((i, text))
        marks.append((i, int(good), int(i % 5 == 0)))
    return docs, marks


def test_classifiers_on_held_out_documents(spark):
    docs, marks = junk_and_prose()
    marks_table, table = labels(spark, [*marks, (None, 1, 1), (900, None, None)]), made_up.documents(spark, docs)
    for operator, column, rest in ((quality_classifier.quality_scores, 1, (3, 1)), (toxicity.toxicity_scores, 2, (4, 2))):
        rows = operator(table, marks_table).collect()
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % rest[0] == rest[1]) for r in rows)
        assert all(0 <= r.score <= 1 for r in rows)
        held = [r for r in rows if r.held_out]
        assert sum(r.predicted == marks[r.doc_id][column] for r in held) > 0.9 * len(held)
    verdicts = {r.doc_id: r for r in quality_rules.apply_quality_rules(table, marks_table).collect()}
    assert sum(v.kept == marks[i][1] for i, v in verdicts.items()) > 0.95 * len(docs)


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archive_round_trip(spark):
    same, small = "<p>é</p>" * 30, "<p>small</p>"
    rows = [(5, "http://a\r\nX: y", same), (3, None, same), (9, "u", same), (1, "u", small), (2, "u", small), (4, "u", None), (6, "u", "x" * 3_000_000)]
    found = {r.page_id: r for r in warc.archive_round_trip(pages(spark, rows)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("response", None), 4: ("response", None),
        5: ("revisit", 3), 6: ("response", None), 9: ("revisit", 3),
    }
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert warc.archive_round_trip(pages(spark, [])).collect() == []


def test_single_records_by_index(spark, scratch):
    texts = {i: f"<p>{i}</p>" * 50 for i in range(200)}
    index = warc.write_archives(pages(spark, [(i, "u", t) for i, t in texts.items()]), scratch, frame_bytes=2000, bundle_bytes=4000)
    places = spark.createDataFrame(index.collect(), index.schema)
    assert places.select("bundle").distinct().count() > 1
    found = warc.read_records(places.where("page_id in (7, 150)"), scratch).collect()
    assert {r.page_id: bytes(r.payload).decode() for r in found} == {i: texts[i] for i in (7, 150)}
    import zstandard

    name = sorted(os.listdir(scratch))[0]
    with open(os.path.join(scratch, name), "rb") as f:
        plain = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
    assert plain.startswith(b"WARC/1.1\r\n")


def edit_distance_within(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, x in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != x)))
        row = new
    return min(row)


def test_leaks_match_brute_force():
    """Every item within 10% of its length in edits is found, and no other."""
    r = random.Random(2)
    items = [(i, made_up.sentence(r, 15)) for i in range(4)]
    search = decontamination.ItemSearch(items)
    for _ in range(60):
        item = list(r.choice(items)[1])
        for _ in range(r.randint(0, 14)):
            at = r.randrange(len(item))
            item[at : at + r.randint(0, 1)] = r.choice(["", "x", "yz"])
        text = decontamination.normal_form(made_up.sentence(r, 5) + " " + "".join(item) + " " + made_up.sentence(r, 5))
        found = {i: d for i, d, _, _ in search.matches(text)}
        expected = {i: edit_distance_within(t, text) for i, t in items}
        assert found == {i: d for i, d in expected.items() if 10 * d <= len(items[i][1])}


@pytest.mark.parametrize("length", [9, 10, 25, 95, 233, 1000])
def test_leaks_with_a_tenth_of_the_characters_changed(length):
    """Made-up text, changed on purpose at even distances, which leaves the shortest unchanged pieces."""
    item = made_up.sentence(random.Random(length), length)[:length].replace(" ", "-")
    search = decontamination.ItemSearch([(1, item)])
    for edits in (length // 10, length // 10 + 1):
        changed = list(item)
        for k in range(edits):
            changed[(2 * k + 1) * length // (2 * edits)] = "#"
        found = [(i, d) for i, d, _, _ in search.matches(f"before {''.join(changed)} after")]
        assert found == ([(1, edits)] if 10 * edits <= length else [])


def test_leaks_in_blocks(spark):
    r = random.Random(4)
    items = [(i, made_up.sentence(r, 12)) for i in range(6)]
    docs = made_up.documents(spark, [(i, f"Start. {t.upper()} end") for i, t in items] + [(99, "clean")])
    rows = decontamination.contaminated(docs, benchmark(spark, items), block_chars=100).collect()
    assert sorted((x.doc_id, x.item_id, x.distance) for x in rows) == [(i, i, 0) for i, _ in items]


def test_run_length_index_matches_brute_force():
    r = random.Random(0)
    for _ in range(200):
        strings = ["".join(r.choice("ab") for _ in range(r.randint(0, 40))).encode() for _ in range(r.randint(1, 6))]
        length = r.randint(2, 10)
        seen = [s[i : i + length] for s in strings for i in range(len(s) - length + 1)]
        expected = [[i for i in range(len(s) - length + 1) if seen.count(s[i : i + length]) > 1] for s in strings]
        assert [x.tolist() for x in run_length_index.long_matches(strings, length)] == expected


@pytest.mark.parametrize("group", [20_000, 3])
def test_repeated_passages_match_brute_force(spark, monkeypatch, group):
    """With small groups, anchors shared by many pieces take the way for large ones."""
    monkeypatch.setattr(repeated_passages, "GROUP_PIECES", group)
    r = random.Random(8)
    shared = [made_up.sentence(r, 40) for _ in range(3)]
    rows = [(i, made_up.sentence(r, 20) + r.choice(shared) + made_up.sentence(r, r.randint(0, 30))) for i in range(30)]
    rows += [(i, t) for i, t in made_up.odd_texts() if i != 33]
    found = repeated_passages.remove_repeated_passages(made_up.documents(spark, rows)).collect()
    texts = [(t or "").encode() for _, t in rows]
    expected = sorted(
        (i or -1, len(t), len(t) - len(k), hashlib.sha256(k).hexdigest())
        for (i, _), t, k in zip(rows, texts, made_up.without_repeats(texts, 200), strict=True)
    )
    assert sorted((x.row.doc_id or -1, x.n_bytes, x.n_removed, x.kept_sha256) for x in found) == expected


@pytest.mark.parametrize("shard", [90, 1000])
def test_packing_keeps_every_token_and_the_mixture(spark, shard):
    from tokenizers import Tokenizer

    r = random.Random(1)
    rows = [(i, made_up.sentence(r, r.randint(1, 400))) for i in range(400)] + [(900, None), (901, "a <|endoftext|> b")]
    packed = packing.pack_documents(made_up.documents(spark, rows), tokenizer_path(BYTE_BPE), shard_documents=shard).collect()
    reader = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    for doc_id, text in rows:
        pieces = sorted((p for p in packed if p.doc_id == doc_id), key=lambda p: p.start)
        ids = [*reader.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u2").tolist() == ids
        assert all(zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes()) == p.ids_crc32 for p in pieces)
    packed.sort(key=lambda p: (p.sequence_id, p.offset))
    position, sent = 0, dict.fromkeys(["a", "b", ""], 0)
    share = {s: sum(p.length for p in packed if p.source == s) / sum(p.length for p in packed) for s in sent}
    for p in packed:
        assert (p.sequence_id, p.offset) == divmod(position, 2048)
        position += p.length
        sent[p.source] += p.length
        # Towards the end of a small shard a source can run out of documents.
        assert shard < 1000 or all(abs(n - share[s] * position) < 2 * packing.PACKET_TOKENS for s, n in sent.items())


def test_token_counts_match_whole_texts(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE_BPE))
    rows = [*made_up.odd_texts(), (60, "<s> </s>"), (61, "x" * 30_000)]
    found = token_counts.token_counts(made_up.documents(spark, rows), tokenizer_path(PIECE_BPE)).collect()
    expected = sorted((i or -1, len((t or "").encode()), len(model.encode(t or ""))) for i, t in rows)
    assert sorted((x.doc_id or -1, x.n_bytes, x.n_tokens) for x in found) == expected
    assert all(x.over_limit == (x.n_tokens > 4096) for x in found)


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_match_brute_force(spark, monkeypatch, percent):
    """Small blocks make the large groups go through pairs of chunks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2_000)
    r = random.Random(6)
    rows = [(i, t) for i, t in made_up.odd_texts() if i not in (33, None, 40, 7)]
    for group in range(3):
        words = made_up.sentence(r, 120).split()
        for k in range(40):
            own = list(words)
            for at in r.sample(range(120), r.randint(0, 5)):
                own[at] = made_up.sentence(r, 1)
            rows.append((1000 + 100 * group + k, " ".join(own)))
    expected = made_up.components(rows, percent)
    found = near_duplicates.near_duplicates(made_up.documents(spark, rows), percent).collect()
    assert {x.doc_id: x.component_id for x in found} == expected
    assert all(x.kept == (x.doc_id == x.component_id) for x in found)


def test_bands_rarely_miss_pairs_at_the_threshold():
    for percent in (80, 85):
        bands = near_duplicates.slots_for(percent) // near_duplicates.BAND_ROWS
        assert (1 - (percent / 100) ** 4) ** bands < 1e-5


def test_signatures_estimate_similarity():
    r = np.random.default_rng(1)
    for n in (3, 80, 2000):
        errors = []
        for _ in range(40):
            a = r.integers(0, 2**63, n).astype(np.uint64)
            b = a.copy()
            b[: n // 3] = r.integers(0, 2**63, n // 3)
            s = near_duplicates.signatures([np.unique(a), np.unique(b)])
            common = n - n // 3
            errors.append((s[0] == s[1]).mean() - common / (2 * n - common))
        assert abs(np.mean(errors)) < 0.04


def test_texts_that_share_an_id_are_compared_each(spark):
    r = random.Random(3)
    a, b = made_up.sentence(r, 60), made_up.sentence(r, 60)
    rows = [(7, a), (7, b), (8, a), (9, b + " end"), (9, a)]
    found = near_duplicates.near_duplicates(made_up.documents(spark, rows)).collect()
    hashes = {t: {x.group for x in found if x.text_hash == h} for t, h in ((t, spark.sql("select xxhash64(:t)", {"t": t}).first()[0]) for t in (a, b))}
    assert len(hashes[a]) == len(hashes[b]) == 1 and hashes[a] != hashes[b]
    assert {x.group for x in found} == hashes[a] | hashes[b]
    assert {x.component_id for x in found} == {7}


def test_groups_of_chains_and_stars(spark):
    r = random.Random(4)
    chain, star = list(range(0, 80)), list(range(100, 160))
    links = [*zip(chain, chain[1:], strict=False), *((159, x) for x in star), (5, 5), (200, 201)]
    links = [(a, b) if r.random() < 0.5 else (b, a) for a, b in links]
    found = components.linked_groups(frames.Workspace(spark, "test"), spark.createDataFrame(links, "a long, b long")).collect()
    assert {x.node: x.component for x in found} == {**dict.fromkeys(chain[1:], 0), **dict.fromkeys(star[1:], 100), 201: 200}


def test_benchmark_items_that_share_an_id(spark):
    r = random.Random(6)
    a, b = made_up.sentence(r, 12), made_up.sentence(r, 12)
    docs = made_up.documents(spark, [(1, made_up.sentence(r, 20) + " " + a), (2, b + " " + made_up.sentence(r, 20)), (3, "I know nothing"), (4, "say no!")])
    found = decontamination.contaminated(docs, benchmark(spark, [(1, a), (1, b), (1, b), (5, "no")])).collect()
    assert sorted((x.doc_id, x.item_id) for x in found) == [(1, 1), (2, 1), (4, 5)]


def test_very_long_white_space_is_packed(spark):
    texts = [(1, " " * 1_500_000), (2, "a" + "\n" * 1_500_000 + "b")]
    packed = packing.pack_documents(made_up.documents(spark, texts), tokenizer_path(BYTE_BPE))
    encoder = packing.load_encoder(tokenizer_path(BYTE_BPE))
    sizes = {x.doc_id: x.doc_tokens for x in packed.select("doc_id", "doc_tokens").distinct().collect()}
    assert sizes == {i: len(encoder._tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in texts}


def ranked(docs, items, top):
    """Every document scored for every item, term by term."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    bags = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, n_terms = len(bags), sum(sum(b.values()) for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n_docs // n_terms
            own = [(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))), bag[t]) for t in set(terms(text)) if t in bag]
            score = sum(w * (1_000_000_000 * tf // (1000 * tf + 20 * m)) for w, tf in own)
            if score:
                scores.append((-score, doc_id))
        out += [(item_id, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(out)


def test_search_matches_brute_force(spark, monkeypatch):
    r = random.Random(8)
    monkeypatch.setattr(lexical_search, "SHARD_TERMS", 4_000)  # seen by the index below, which is built here
    words = [made_up.sentence(r, 1) for _ in range(300)]
    rows = [(i, " ".join(words[min(299, int(r.expovariate(0.02)))] for _ in range(r.randint(1, 200)))) for i in range(1500)]
    rows += [(2000, words[3] + "-" + words[4] * 1 + " "), (2001, (words[5] + ".") * 300), (2002, None), (2003, "..."), (2004, rows[7][1])]
    items = [(k, " ".join(r.choices(words, k=12))) for k in range(8)] + [(8, words[0]), (9, "?"), (10, "notfound"), (11, words[5].upper())]
    batches = spark.createDataFrame(rows, "doc_id long, text string").toArrow().to_batches(max_chunksize=100)
    shards = pa.Table.from_batches(lexical_search._indexed(iter(batches)))
    assert shards.num_rows > 10
    found = lexical_search.search(spark.createDataFrame(shards), benchmark(spark, items), 20).collect()
    assert sorted(map(tuple, found)) == ranked(rows, items, 20)


def test_bounds_reject_blocks_without_decoding_them(spark, monkeypatch):
    """Postings of a common term are decoded only where a document can still get into the ranking."""
    rows = [(i, "common " + "pad " * (i % 50) + ("rare" if i % 997 == 0 else "")) for i in range(20_000)]
    table = pa.table({"doc_id": [i for i, _ in rows], "text": [t for _, t in rows]})
    (row,) = lexical_search._indexed(iter(table.to_batches()))
    corpus = lexical_search.Corpus(row["n_documents"][0].as_py(), row["n_terms"][0].as_py())
    shard = lexical_search.Shard({n: row.column(n)[0] for n in row.schema.names}, pa.array([b"common", b"rare"]), np.array([1, 7000]), corpus)
    decoded, postings = [], shard.postings
    monkeypatch.setattr(shard, "postings", lambda blocks: decoded.append(len(blocks)) or postings(blocks))
    ids, _ = shard.best([0, 1], 7000 * 400_000)
    assert len(ids) and sum(decoded) < 60


def test_targets_stop_at_twice_the_size(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 500)], "source string, source_size long")
    found = {x.source: x.target for x in mixing.source_targets(sizes).collect()}
    # 2415 words in all; a and c are full at 200 and 20, b and the missing source share the rest 1 to 3, but the latter stops at 1000.
    assert found == {"a": 200.0, "b": pytest.approx(1195.0), "c": 20.0, None: 1000.0}


def test_mix_comes_near_its_targets(spark):
    r = random.Random(2)
    rows = [(i, " x" * int(min(5000, r.paretovariate(0.9) * 10)), "hot" if i % 3 else f"s{i % 5}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_documents(docs).collect()
    assert sorted((x.doc_id, x.size) for x in mixed) == [(i, len(t) // 2) for i, t, _ in rows]
    assert all(x.taken in (0, x.size, 2 * x.size) for x in mixed)
    for source in {x.source for x in mixed}:
        own = [x for x in mixed if x.source == source]
        assert sum(x.size for x in own) == own[0].source_size
        assert abs(sum(x.taken for x in own) - own[0].target) <= max(0.02 * own[0].target, 1)
    again = mixing.mix_documents(docs.repartition(7))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, mixed))
    drawn = mixing.drawn_documents(docs, again).groupBy("doc_id").count().collect()
    assert {x.doc_id: x["count"] for x in drawn} == {x.doc_id: x.copies for x in mixed if x.copies}


def test_merge_path_pieces_are_independent():
    r = np.random.default_rng(1)
    for size, piece in ((1, 3), (50, 1), (400, 7), (3000, 64)):
        a, b = (np.unique(np.append(r.integers(1, 4 * size, size), 4 * size)) for _ in range(2))
        i, j = token_alignment.path_pieces(a, b, piece)
        assert (np.diff(i) + np.diff(j)).max() <= piece + 1 and (i[0], j[0], i[-1], j[-1]) == (0, 0, len(a), len(b))
        ends, in_a, in_b, common = token_alignment.merged_ends(a, b, piece)
        assert ends.tolist() == sorted({*a.tolist(), *b.tolist()})
        assert in_a.tolist() == [int((a < e).sum()) for e in ends] and in_b.tolist() == [int((b < e).sum()) for e in ends]
        assert ends[common].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def overlaps(docs):
    """The same results token by token."""
    first = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE_BPE))
    letters, pairs, found = packing.byte_letters(), Counter(), []
    for doc_id, text in docs:
        data = (" " + (text or "")).encode()
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(data.decode(), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or b"".join(t for _, t in b) != data:
            found.append((doc_id, [], [], []))
            continue
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            spans.append([(i, start, end) for (i, _), start, end in zip(side, [0, *ends], ends, strict=False)])
        links = [(x, y) for x, s, e in spans[0] for y, u, v in spans[1] if s < v and u < e]
        pairs.update(links)
        found.append((doc_id, *spans, links))
    most = Counter()
    for (_, y), n in pairs.items():
        most[y] = max(most[y], n)
    out = []
    for doc_id, a, b, links in found:
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        parts = ["|".join(",".join(str(i) for i, s, e in side if s >= low and e <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts, strict=False)]
        digest = hashlib.sha256(";".join(parts).encode()).hexdigest() if a else ""
        out.append((doc_id, len(a), len(b), len(cuts), len(links), sum(pairs[p] == most[p[1]] for p in links), sum(pairs[p] for p in links), digest))
    return sorted(out, key=str)


def test_token_alignment_matches_brute_force(spark):
    r = random.Random(12)
    texts = [made_up.sentence(r, r.randint(1, 60)) for _ in range(40)]
    texts += ["", None, " ", "a  b", " lead", "trail ", "x \xa0 \xa0 y", "tab\there\n\nnew  line ", "x<|endoftext|>y <s> </s>", "▁ mark", "日本語 text 😀é", "\x00", "<0x41>"]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, texts[0])]
    found = token_alignment.align_tokens(made_up.documents(spark, rows), tokenizer_path(BYTE_BPE), tokenizer_path(PIECE_BPE))
    assert sorted(map(tuple, found.collect()), key=str) == overlaps(rows)


def test_token_alignment_keeps_the_links_of_a_word_once():
    """What a text adds to a chunk is one number a word, however many tokens the word has."""
    text = " ".join(["hippopotomonstrosesquipedaliophobia", "counterrevolutionaries"] * 5_000)
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array([1, 2]), "text": [text, text]})
    (chunk,) = token_alignment._chunks(iter([batch]), tokenizer_path(BYTE_BPE), tokenizer_path(PIECE_BPE))
    row = chunk.to_pylist()[0]
    assert sum(row["counts"]) > 3 * 20_000
    assert sum(len(v) for v in row.values() if isinstance(v, bytes)) < 5 * 20_000


def test_comparisons_grow_with_a_group_of_near_copies(spark, monkeypatch):
    """Twice the near copies, all linked with the first, cost about twice the places."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 10_000)
    totals = []
    for n in (2_000, 4_000):
        members = spark.range(n).selectExpr("id node", "100L size", "1L key")
        buckets = spark.createDataFrame([(1, 0, n * 100 * 2 // 10_000)], "key long, first long, blocks long")
        first = near_duplicates.first_places(members, buckets)
        linked = spark.range(1, n - 10).selectExpr("id node", "0L component")
        later = near_duplicates.later_places(members, buckets, linked)
        totals.append([x.selectExpr("sum(size(parts))").first()[0] for x in (first, later)])
    assert all(b <= 2.1 * a for a, b in zip(*totals, strict=True))


def test_toxicity_learns_from_every_labelled_text_in_several_parts(spark):
    # Made-up texts: every third holds a made-up insult, and each of 30 words stands in ten texts.
    texts = [f"word{i % 30}x is here with {'zorgface' if i % 3 == 0 else 'friends'} today" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit(docs, known, 50)
    assert {toxicity.word_buckets(f"word{i}x") >> 32 for i in range(30)} <= set(model.known.tolist())
    model.prepare()
    assert model.score("you zorgface") > 0.5 > model.score("my friends")


def test_toxicity_rounds_read_texts_in_place(spark, monkeypatch):
    # Made-up texts, every third with a made-up insult.
    texts = [f"word{i % 30}x is here with {'zorgface' if i % 3 == 0 else 'friends'} today" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    plans, together = [], toxicity._train_together

    def watched(rows, *rest):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return together(rows, *rest)

    monkeypatch.setattr(toxicity, "_train_together", watched)
    exchanged = []
    grouped = type(docs).repartitionByRange
    monkeypatch.setattr(type(docs), "repartitionByRange", lambda self, *a: exchanged.append(a) or grouped(self, *a))
    assert toxicity.fit(docs, known, 50) is not None
    assert len(plans) == toxicity.ROUNDS
    assert not exchanged and not any("Exchange" in plan for plan in plans)
