"""Toxicity scores from a small convolutional text classifier.

A word's embedding is the sum of two hashed ones, of the word and of its first
letters, so inflected forms share what is learned of their stem.  Filters one, two and three words wide slide
over the whole text; each filter keeps its largest response, so a single insult
counts in a text of any length; a logistic layer makes the score.  The
network learns from every labelled text: parts of a few thousand texts each train a copy of it
in numpy, and the average of the copies is where the next round starts.  Since a filter is linear in
the embeddings, its response to every known word is tabulated once, and scoring
a text only looks up and adds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.frames import Workspace, groups
from plumage.llm.labels import agreed_labels, held_out

FILTERS = {1: 8, 2: 4, 3: 4}  # filter width in words: number of filters
PAD = max(FILTERS) - 1
STEM_LETTERS = 4
DIMENSIONS = 12
PART_ROWS = 6_000
TRAINING_STEPS = 800
ROUNDS, ROUND_STEPS = 3, 160
VOCABULARY = 200_000
HELD_OUT = (4, 2)
SCORE_LIMIT = 0.3
EDGES = ".,;:!?\"'()[]{}*#$%&|<>-_~"
MEMO_WORDS = 400_000


@lru_cache(maxsize=100_000)
def word_buckets(word: str) -> int:
    """Two 32-bit hash buckets in one integer: the word's and its stem's.

    Case and surrounding punctuation do not count.
    """
    word = word.strip(EDGES).lower()
    stem = "^" + word[:STEM_LETTERS]
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) << 32 | zlib.crc32(stem.encode("utf-8", "surrogatepass"))


def text_buckets(text: str | None) -> np.ndarray:
    """The buckets of each word of the whole text, in two rows: words and stems."""
    words = (text or "").split()
    both = np.fromiter(map(word_buckets, words), np.uint64, len(words))
    return np.stack([both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)]).astype(np.int64)


def embedding_rows(buckets: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The embedding row of each bucket given the sorted known ones; 0 for others.

    An empty text counts as one unknown word, and unknown words pad the end so
    that every filter fits at every word.
    """
    out = np.zeros((2, max(1, buckets.shape[1]) + PAD), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, buckets), len(known) - 1)
        out[:, : buckets.shape[1]] = np.where(known[at] == buckets, at + 1, 0)
    return out


class WordRows(dict):
    """Word to its two embedding rows, packed in one integer."""

    def __init__(self, known: np.ndarray):
        super().__init__()
        self.known = {int(b): i + 1 for i, b in enumerate(known)}

    def __missing__(self, word: str) -> int:
        both = word_buckets(word)
        row = self[word] = self.known.get(both >> 32, 0) << 32 | self.known.get(both & 0xFFFFFFFF, 0)
        return row


@dataclass
class ToxicityModel:
    known: np.ndarray
    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    filter_bias: dict[int, np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = SCORE_LIMIT

    def prepare(self) -> None:
        """Tabulate what each filter position responds to each known word and stem."""
        self._rows = WordRows(self.known)
        self._table = np.hstack([self.embeddings @ part for w in self.filters.values() for part in w])

    def score_rows(self, rows: np.ndarray) -> float:
        """The score of a text given the embedding rows of its words and stems."""
        response = self._table.take(rows[0], 0)
        response += self._table.take(rows[1], 0)
        n, at, pooled = rows.shape[1] - PAD, 0, []
        for width, bias in self.filter_bias.items():
            size = len(bias)
            total = response[:n, at : at + size]
            for j in range(1, width):
                total = total + response[j : j + n, at + j * size : at + (j + 1) * size]
            at += width * size
            pooled.append(np.maximum(total.max(0) + bias, 0))
        logit = float(np.concatenate(pooled) @ self.weights + self.bias)
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))

    def score(self, text: str | None) -> float:
        words = (text or "").split()
        if len(self._rows) > MEMO_WORDS:
            self._rows.clear()
        rows = np.zeros((2, max(1, len(words)) + PAD), np.int64)
        both = np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))
        rows[0, : len(words)] = both >> 32
        rows[1, : len(words)] = both & 0xFFFFFFFF
        return self.score_rows(rows)


def first_weights(known: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    """Random weights to start from, with an embedding for each known bucket."""
    rng = np.random.default_rng(seed)
    params = {
        "E": rng.normal(0, 0.05, (len(known) + 1, DIMENSIONS)),
        "v": rng.normal(0, 0.3, sum(FILTERS.values())),
        "c": np.array([-1.0]),
    }
    for w, size in FILTERS.items():
        params[f"W{w}"] = rng.normal(0, 0.3, (w, DIMENSIONS, size))
        params[f"b{w}"] = np.full(size, 0.1)
    params["E"][0] = 0
    return params


def train(
    texts: list[np.ndarray],
    toxic: np.ndarray,
    known: np.ndarray,
    start: dict[str, np.ndarray],
    steps: int = TRAINING_STEPS,
    batch: int = 32,
    rate: float = 0.01,
    seed: int = 3,
) -> dict[str, np.ndarray]:
    """The weights after training by Adam from ``start`` on texts given as word and stem buckets.

    All texts are gone through at least once, and few texts more often, until ``steps`` batches are done.
    """
    rng = np.random.default_rng(seed)
    rows = [embedding_rows(t, known) for t in texts]
    params = {k: x.copy() for k, x in start.items()}
    moments = {k: (np.zeros_like(x), np.zeros_like(x)) for k, x in params.items()}
    step = 0
    while step < steps:
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            grad = {k: np.zeros_like(x) for k, x in params.items() if k != "E"}
            touched, pulls = [], []
            for i in chosen:
                r = rows[i]
                n = r.shape[1] - PAD
                x = params["E"][r[0]] + params["E"][r[1]]
                tops, peaks = [], {}
                for w, size in FILTERS.items():
                    response = sum(x[j : j + n] @ params[f"W{w}"][j] for j in range(w))
                    peaks[w] = response.argmax(0)
                    tops.append(response[peaks[w], np.arange(size)] + params[f"b{w}"])
                top = np.concatenate(tops)
                hidden = np.maximum(top, 0)
                logit = hidden @ params["v"] + params["c"][0]
                error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - toxic[i]) / len(chosen)
                grad["v"] += error * hidden
                grad["c"] += error
                back = np.split(error * params["v"] * (top > 0), np.cumsum(list(FILTERS.values()))[:-1])
                for w, g in zip(FILTERS, back, strict=True):
                    grad[f"b{w}"] += g
                    for j in range(w):
                        at = peaks[w] + j
                        grad[f"W{w}"][j] += (x[at] * g[:, None]).T
                        pull = g[:, None] * params[f"W{w}"][j].T
                        touched += [r[0, at], r[1, at]]
                        pulls += [pull, pull]
            step += 1
            scale = rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, g in grad.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                params[k] -= scale * m / (np.sqrt(v) + 1e-8)
            hit, where = np.unique(np.concatenate(touched), return_inverse=True)
            g = np.zeros((len(hit), DIMENSIONS))
            np.add.at(g, where, np.concatenate(pulls))
            m, v = moments["E"]
            m[hit] += 0.1 * (g - m[hit])
            v[hit] += 0.001 * (g * g - v[hit])
            params["E"][hit] -= scale * m[hit] / (np.sqrt(v[hit]) + 1e-8)
            params["E"][0] = 0
    return params


def as_model(known: np.ndarray, params: dict[str, np.ndarray]) -> ToxicityModel:
    return ToxicityModel(
        known,
        params["E"].astype(np.float32),
        {w: params[f"W{w}"].astype(np.float32) for w in FILTERS},
        {w: params[f"b{w}"].astype(np.float32) for w in FILTERS},
        params["v"].astype(np.float32),
        float(params["c"][0]),
    )


def best_threshold(scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray, default: float) -> float:
    """The threshold with the highest F1; ``default`` without examples of both kinds.

    ``toxic`` of the ``texts`` with each of the distinct ``scores`` are toxic.
    """
    if not 0 < toxic.sum() < texts.sum():
        return default
    order = np.argsort(-scores)
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(texts[order]) + toxic.sum())
    best = int(f1.argmax())
    below = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((scores[order[best]] + below) / 2)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts in the last column compressed, which take less room than their buckets."""
    for batch in batches:
        *others, texts = batch.columns
        data = [zlib.compress((text or "").encode("utf-8", "surrogatepass")) for text in texts.to_pylist()]
        yield pa.RecordBatch.from_arrays([*others, pa.array(data, pa.binary())], [*batch.schema.names[:-1], "packed"])


def _unpacked(packed: bytes) -> np.ndarray:
    """The buckets of a compressed text."""
    return text_buckets(zlib.decompress(packed).decode("utf-8", "surrogatepass"))


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a batch hold each bucket."""
    for batch in batches:
        found = [np.unique(_unpacked(p)) for p in batch.column(0).to_pylist()]
        seen, texts = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(texts, pa.int64())], ["bucket", "texts"])


def _flat(params: dict[str, np.ndarray]) -> np.ndarray:
    """All weights but the embeddings, in rows as wide as an embedding."""
    flat = np.concatenate([params[k].ravel() for k in sorted(params) if k != "E"])
    return np.pad(flat, (0, -len(flat) % DIMENSIONS)).reshape(-1, DIMENSIONS)


def _train_together(rows: DataFrame, known: np.ndarray, params: dict[str, np.ndarray], steps: int) -> dict[str, np.ndarray]:
    """Train a copy of the network on each part and average the copies.

    The rows of a part follow each other in one partition, so no round exchanges texts.
    An embedding is averaged over the parts that changed it, so rare words learn as fast as common ones.
    """
    shared = rows.sparkSession.sparkContext.broadcast((known, params))
    names = [f"v{i}" for i in range(DIMENSIONS)]

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = shared.value
        for part in groups(batches, "part"):
            words = (_unpacked(p).astype("<u4").tobytes() for p in part["packed"].to_pylist())
            both = sorted(zip(words, part["toxic"].to_pylist(), strict=True))
            texts = [np.frombuffer(w, "<u4").reshape(2, -1) for w, _ in both]
            own = train(texts, np.array([t for _, t in both], bool), known, start, steps)
            changed = np.flatnonzero((own["E"] != start["E"]).any(1))
            flat = _flat(own)
            values = np.vstack([flat, own["E"][changed]])
            at = np.concatenate([-1 - np.arange(len(flat)), changed])
            weights = {n: values[:, i] for i, n in enumerate(names)}
            yield from pa.table({"row": at, "texts": np.full(len(at), len(both)), **weights}).to_batches()

    trained = rows.select("part", "toxic", "packed").mapInArrow(copies, "row long, texts long, " + ", ".join(f"{n} double" for n in names))
    means = [(F.sum(F.col(n) * F.col("texts")) / F.sum("texts")).alias(n) for n in names]
    mean = trained.groupBy("row").agg(*means).toArrow()
    at, values = mean["row"].to_numpy(), np.stack([mean[n].to_numpy() for n in names], 1)
    out = {"E": params["E"].copy()}
    out["E"][at[at >= 0]] = values[at >= 0]
    flat = values[at < 0][np.argsort(-at[at < 0])].ravel()
    for k in sorted(params):
        if k != "E":
            out[k], flat = flat[: params[k].size].reshape(params[k].shape), flat[params[k].size :]
    return out


def fit(documents: DataFrame, labels: DataFrame, part_rows: int = PART_ROWS) -> ToxicityModel | None:
    """Train on all labelled documents that are not held out, in parts of about ``part_rows``.

    A fifth of them only calibrates the threshold of each language.  Buckets found in a single text get
    no embedding of their own, nor do the rarest beyond ``VOCABULARY``.  Only weights and counts come to
    the driver.  Returns ``None`` when the labels do not hold both kinds.
    """
    work = Workspace(documents.sparkSession, "toxicity")
    known = agreed_labels(labels, "toxic").where(~held_out("doc_id", *HELD_OUT))
    parts = max(1, round(known.count() * 0.8 / part_rows))
    draw = F.xxhash64("doc_id")
    place = F.shiftright(draw, 8)
    learns = F.pmod(draw, F.lit(5)) > 0
    lang = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None).cast("string")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), lang.alias("lang"), "text").where(~held_out("doc_id", *HELD_OUT))
    texts = texts.mapInArrow(_packed, "doc_id long, lang string, packed binary")
    # A task holds its labels and lets the texts pass; a merge join would sort the texts.
    rows = texts.join(known.hint("shuffle_hash"), "doc_id").select(
        F.when(learns, F.pmod(place, F.lit(parts))).otherwise(-1).cast("int").alias("part"),
        F.when(learns, F.pmod(place, F.lit(parts))).otherwise(parts + F.pmod(place, F.lit(-(-parts // 4)))).cast("int").alias("_file"),
        F.col("label").alias("toxic"),
        "lang",
        "packed",
    )
    # Each part is a file of its own, read anew in each round.
    rows = work.save(rows.repartitionById(parts + -(-parts // 4), "_file").drop("_file"), "texts")
    kinds = {(r["aside"], r["toxic"]) for r in rows.select((F.col("part") < 0).alias("aside"), "toxic").distinct().collect()}
    if len({toxic for _, toxic in kinds}) < 2:
        return None
    learn = rows.where("part >= 0")
    if not {(False, 0), (False, 1)} <= kinds:
        learn = rows.withColumn("part", F.greatest("part", F.lit(0))).repartition(parts, "part").sortWithinPartitions("part")
    found = learn.select("packed").mapInArrow(_buckets, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    found = found.where("texts > 1").orderBy(F.desc("texts"), "bucket").limit(VOCABULARY).toArrow()
    vocabulary = np.sort(found["bucket"].to_numpy())
    params = first_weights(vocabulary)
    # A full part goes through its texts once a round; a single part learns in one go.
    for _ in range(ROUNDS if parts > 1 else 1):
        params = _train_together(learn, vocabulary, params, ROUND_STEPS if parts > 1 else TRAINING_STEPS)
    model = as_model(vocabulary, params)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        own.prepare()
        for batch in batches:
            found = [own.score_rows(embedding_rows(_unpacked(w), own.known)) for w in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.float64())], ["toxic", "lang", "score"])

    aside = rows.where("part < 0").select("toxic", "lang", "packed").mapInArrow(scores, "toxic int, lang string, score double")
    # A few thousand distinct scores say enough for a threshold, however many texts there are.
    aside = aside.groupBy(F.coalesce("lang", F.lit("")).alias("lang"), F.round("score", 3).alias("score"))
    table = aside.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")).toPandas()
    total = table.groupby("score", as_index=False)[["toxic", "texts"]].sum()
    model.threshold = best_threshold(*(total[c].to_numpy() for c in ("score", "toxic", "texts")), SCORE_LIMIT)
    for name, own in table.groupby("lang"):
        model.thresholds[name] = best_threshold(*(own[c].to_numpy() for c in ("score", "toxic", "texts")), model.threshold)
    work.drop("texts")
    return model


def toxicity_scores(documents: DataFrame, labels: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score``, ``predicted``, ``threshold``, ``flagged``.

    ``predicted`` compares the score with 0.3, ``flagged`` with the threshold
    calibrated for the document's language (a missing or unknown language uses
    the one for all).  Language is no input of the score.  Null and empty texts
    are scored as texts without words.  Without labels of both kinds every
    score is 0.
    """
    model = fit(documents, labels, part_rows)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *(["lang"] if "lang" in documents.columns else []))
    if model is None:
        scored = rows.select("doc_id", F.lit(0.0).alias("score"), F.lit(SCORE_LIMIT).alias("threshold"))
    else:
        shared = documents.sparkSession.sparkContext.broadcast(model)

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = shared.value
            own.prepare()
            for batch in batches:
                langs = batch.column(2).to_pylist() if batch.num_columns > 2 else [None] * batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array([own.score(t.as_py()) for t in batch.column(1)], pa.float64()),
                        pa.array([own.thresholds.get(x or "", own.threshold) for x in langs], pa.float64()),
                    ],
                    ["doc_id", "score", "threshold"],
                )

        scored = rows.mapInArrow(scores, "doc_id long, score double, threshold double")
    return scored.select(
        "doc_id",
        held_out("doc_id", *HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= SCORE_LIMIT).cast("int").alias("predicted"),
        "threshold",
        (F.col("score") >= F.col("threshold")).alias("flagged"),
    )
