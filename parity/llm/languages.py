"""The languages of a text, as a mixture.

Each language has probabilities of letter trigrams, learned from labelled texts.
Expectation-maximisation estimates in what proportions the languages make up a text; the
languages kept are those that raise the likelihood by more than a penalty for each.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from parity.llm.batches import in_slices

GRAMS = 1 << 16


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct trigrams, hashed below ``GRAMS``, and how often each occurs."""
    signs = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype=np.uint32)
    signs = np.where((signs < 97) | ((signs > 122) & (signs < 128)), 32, signs).astype(np.uint32)
    mixed = (signs[:-2] * np.uint32(2654435761) + signs[1:-1] * np.uint32(40503)) ^ (signs[2:] * np.uint32(2246822519))
    return np.unique((mixed >> np.uint32(16)).astype(np.uint16), return_counts=True)


def learn_languages(labelled: DataFrame, sample_rows: int = 20_000, text: str = "text", lang: str = "lang"):
    """Names and log probabilities (trigram by language), from about ``sample_rows`` labelled texts at most."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    share = min(1.0, sample_rows / max(1, rows.count()))
    rows = rows.where(F.expr(f"pmod(xxhash64(text), 1000000) < {share * 1e6:.0f}"))

    def count(batches):
        sums: dict = defaultdict(lambda: np.zeros(GRAMS, dtype=np.int64))
        for batch in batches:
            for one, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams, times = gram_counts(one)
                sums[name][grams] += times
        for name, total in sums.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen)), pa.array(seen), pa.array(total[seen])], ["lang", "gram", "n"])

    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((GRAMS, len(names)), 0.5)
    table[counts["gram"].to_numpy(dtype=int), [names.index(x) for x in counts["lang"]]] += counts["n"].to_numpy(dtype=float)
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def mixture(likelihood: np.ndarray, times: np.ndarray, rounds: int = 15) -> tuple[np.ndarray, float]:
    """Proportions of the languages by expectation-maximisation, and the log likelihood they reach."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(rounds):
        share = share * (likelihood.T @ (times / (likelihood @ share))) / times.sum()
    return share, float(times @ np.log(likelihood @ share))


def language_set(logs: np.ndarray, times: np.ndarray, penalty: float) -> list[tuple[int, float]]:
    """The chosen languages with their proportions, largest first."""
    likelihood = np.exp(logs - logs.max(axis=1, keepdims=True)).astype(np.float64) + 1e-12
    share, _ = mixture(likelihood, times)
    order = np.argsort(-share, kind="stable")
    best, reached = [(int(order[0]), 1.0)], float(times @ np.log(likelihood[:, order[0]]))
    for size in range(2, len(order) + 1):
        some, value = mixture(likelihood[:, order[:size]], times)
        if value - reached <= penalty * np.log(times.sum() + 1):
            break
        best, reached = sorted(zip(order[:size].tolist(), some.tolist()), key=lambda x: -x[1]), value
    return best


def predict_languages(docs: DataFrame, model, penalty: float = 3.0, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its proportion ``score``, and all ``languages`` chosen.

    ``und`` with score 0 stands for a text that is null or has no letter, and for a model without languages.
    Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score", "languages")
    at = docs.columns.index(text)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, table = shared.value
        found = []
        for one in batch.column(at).to_pylist():
            if not names or one is None or not any(map(str.isalpha, one)):
                found.append([("und", 0.0)])
                continue
            grams, times = gram_counts(one)
            found.append([(names[i], min(1.0, max(0.0, s))) for i, s in language_set(table[grams], times, penalty)])
        columns = [pa.array([f[0][0] for f in found]), pa.array([f[0][1] for f in found]), pa.array([[n for n, _ in f] for f in found], pa.list_(pa.string()))]
        return pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score", "languages"])

    kept = docs.selectExpr("*", "'' as lang_pred", "0D as score", "cast(null as array<string>) as languages")
    return docs.mapInArrow(in_slices(work), kept.schema)
