"""A toxicity classifier that does not hold the mention of a group against a text.

Logistic regression on the words and word beginnings that a text contains. Training
swaps identity terms for others of their kind and penalises the change of score, so
that a neutral mention of any group weighs the same.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from parity.llm.batches import in_slices

# Groups of terms that can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "atheists"),
    ("gay", "straight", "lesbian", "transgender"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "natives"),
)
_WORD = re.compile(r"[^\W\d_]+")
REMEMBERED = 200_000


def features(word: str) -> list[str]:
    """The word and its beginnings of four to eight letters."""
    return [word, *(word[:n] + "*" for n in range(4, min(8, len(word)) + 1))]


def words(text: str | None) -> set[str]:
    return set(_WORD.findall(text.lower())) if text else set()


def swapped(found: set[str]) -> set[str]:
    """The words with each identity term replaced by the next of its kind."""
    following = {term: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, term in enumerate(kind)}
    return {following.get(word, word) for word in found}


def _numbers(found: set[str], index: dict[str, int]) -> list[int]:
    return sorted({index[f] for word in found for f in features(word) if f in index})


def learn_toxicity(labelled: DataFrame, sample_rows: int = 10_000, most_features: int = 5_000, fairness: float = 3.0,
                   text: str = "text", label: str = "toxic") -> dict[str, float]:
    """Weights of features ('' has the constant), from about ``sample_rows`` labelled texts at most."""
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic")).where("toxic is not null")
    share = min(1.0, sample_rows / max(1, rows.count()))
    rows = rows.where(F.expr(f"pmod(xxhash64(text), 1000000) < {share * 1e6:.0f}")).checkpoint()
    total, bad = rows.selectExpr("count(*)", "coalesce(sum(toxic), 0)").first()
    if not bad or bad == total:
        return {"": -5.0 if not bad else 5.0}

    def count(batches):
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for one, mark in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = {f for word in words(one) for f in features(word)}
                seen.update(found)
                if mark:
                    toxic.update(found)
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64()), pa.array([toxic[f] for f in seen], pa.int64())], ["feature", "n", "bad"])

    rate = bad / total
    told = (rows.mapInArrow(count, "feature string, n long, bad long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
            .where("n >= 3").withColumn("z", F.expr(f"abs(bad - n * {rate}D) / sqrt(n * {rate * (1 - rate)}D)")).where("z >= 3")
            .orderBy(F.desc("z"), "feature").limit(most_features).select("feature").toPandas()["feature"])
    names = list(dict.fromkeys([*told, *(f for kind in IDENTITY_TERMS for term in kind for f in features(term))]))
    index = {name: i for i, name in enumerate(names)}

    def encode(batches):
        for batch in batches:
            found = [words(t) for t in batch.column(0).to_pylist()]
            own, other = ([_numbers(w, index) for w in some] for some in (found, map(swapped, found)))
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(own, kind), pa.array(other, kind), batch.column(1)], ["own", "other", "toxic"])

    data = rows.mapInArrow(encode, "own array<int>, other array<int>, toxic int").toPandas()
    return dict(zip([*names, ""], _fit(data, len(names), fairness).tolist()))


def _fit(data, size: int, fairness: float, rounds: int = 1_000) -> np.ndarray:
    """Gradient steps with momentum on log loss, squared weights and squared changes of score under swaps."""
    def matrix(column):
        return np.repeat(np.arange(len(column)), [len(x) for x in column]), np.concatenate([np.asarray(x, dtype=int) for x in column] or [np.empty(0, int)])

    toxic = data["toxic"].to_numpy(dtype=float)
    rows, cols = matrix(data["own"])
    differs = [tuple(a) != tuple(b) for a, b in zip(data["own"], data["other"])]
    some = data[differs]
    (r1, c1), (r2, c2) = matrix(some["own"]), matrix(some["other"])
    weights, speed, n = np.zeros(size + 1), np.zeros(size + 1), len(toxic)
    weights[-1] = np.log(toxic.mean() / (1 - toxic.mean()))
    scale = 1 / np.sqrt(np.bincount(cols, minlength=size) / n + 1 / n)  # rare features take larger steps
    step = 0.1 / (1 + fairness)  # swaps add to the curvature
    for _ in range(rounds):
        score = np.bincount(rows, weights[cols], n) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic
        slope = np.append(np.bincount(cols, error[rows], size) / n + 1e-4 * weights[:-1], error.mean())
        if len(some):
            change = np.bincount(r1, weights[c1], len(some)) - np.bincount(r2, weights[c2], len(some))
            slope[:-1] += fairness * (np.bincount(c1, change[r1], size) - np.bincount(c2, change[r2], size)) / n
        speed = 0.9 * speed - step * slope * np.append(np.minimum(scale, 10), 1)
        weights += speed
    return weights


def score_toxicity(docs: DataFrame, weights: dict[str, float], text: str = "text", to: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    docs = docs.drop(to)
    at = docs.columns.index(text)
    known: dict[str, tuple[str, ...]] = {}

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        table, scores = shared.value, []
        for one in batch.column(at).to_pylist():
            found: set[str] = set()
            for word in words(one):
                if (own := known.get(word)) is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    own = known[word] = tuple(f for f in features(word) if f in table)
                if own:
                    found.update(own)
            total = table[""] + sum(table[f] for f in sorted(found))
            scores.append(1 / (1 + np.exp(-min(30.0, max(-30.0, total)))))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, to])

    return docs.mapInArrow(in_slices(work), docs.selectExpr("*", f"0D as `{to}`").schema)
