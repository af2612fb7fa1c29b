"""Approximate nearest neighbours by largest inner product.

Vectors are dealt into shards. Each shard holds a hierarchical navigable small-world
graph as flat neighbour arrays; every query descends each shard's graph, and the shards'
answers are merged. Equal vectors enter the graph once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from parity.llm.shards import search_shards

LINKS = 24
SHRINK = 16
QUERY_ROWS = 256


def _search(queries, vectors, links, entries, width: int):
    """The ``width`` nearest nodes found for each query (squared distances, nodes), nearest first."""
    rows = np.arange(len(queries))
    norms = (vectors * vectors).sum(axis=1)

    def distance(nodes):
        return norms[nodes] - 2 * np.einsum("qd,qnd->qn", queries, vectors[nodes])

    seen = np.zeros((len(queries), len(vectors)), dtype=bool)
    nodes = np.full((len(queries), width), -1)
    far = np.full((len(queries), width), np.inf, dtype=np.float32)
    done = np.ones((len(queries), width), dtype=bool)
    nodes[:, 0], far[:, 0], done[:, 0] = entries, distance(entries[:, None])[:, 0], False
    seen[rows, entries] = True
    while not done.all():
        pick = np.argmin(np.where(done, np.inf, far), axis=1)
        active = ~done[rows, pick]
        done[rows, pick] = True
        near = links[nodes[rows, pick]]
        new = (near >= 0) & active[:, None] & ~seen[rows[:, None], near]
        at, which = np.nonzero(new)
        seen[at, near[at, which]] = True
        reached = np.where(new, distance(near), np.inf)
        far, nodes = np.hstack([far, reached]), np.hstack([nodes, near])
        done = np.hstack([done, ~new])
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        far, nodes, done = (np.take_along_axis(x, order, axis=1) for x in (far, nodes, done))
        done |= np.isinf(far)
    return far, nodes


def _spread(base, vectors, nodes, far):
    """Up to ``LINKS`` neighbours for each row of ``base``: first those not closer to a chosen one, then the nearest."""
    near = vectors[nodes]
    between = (near * near).sum(2)[:, :, None] + (near * near).sum(2)[:, None, :] - 2 * near @ near.transpose(0, 2, 1)
    own = far + (base * base).sum(axis=1)[:, None]
    chosen = np.zeros(nodes.shape, dtype=bool)
    for k in range(nodes.shape[1]):
        hidden = (chosen & (between[:, k] < own[:, k : k + 1])).any(axis=1)
        chosen[:, k] = ~hidden & np.isfinite(far[:, k]) & (chosen.sum(axis=1) < LINKS // 2)
    order = np.argsort(np.where(chosen, -1, np.where(np.isfinite(far), 0, 1)), axis=1, kind="stable")[:, :LINKS]
    return np.where(np.isfinite(np.take_along_axis(far, order, 1)), np.take_along_axis(nodes, order, 1), -1)


def build_graph(vectors: np.ndarray, width: int = 64, batch: int = 256) -> list[np.ndarray]:
    """Neighbour arrays by layer, top first; a layer holds the first of ``len(vectors) / SHRINK**k`` nodes."""
    sizes = [len(vectors)]
    while sizes[-1] > SHRINK * 4:
        sizes.append(sizes[-1] // SHRINK)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, 2 * LINKS), -1)
        for start in range(0, size, batch):
            new = np.arange(start, min(size, start + batch))
            # Nodes of one batch meet by comparison with each other, earlier ones through the graph.
            mates = np.broadcast_to(new, (len(new), len(new)))
            far = (vectors[new] ** 2).sum(1)[None, :] - 2 * vectors[new] @ vectors[new].T
            far = np.where(np.eye(len(new), dtype=bool), np.inf, far)
            if start:
                old_far, old = _search(vectors[new], vectors[:start], links[:start], _descend(vectors[new], vectors[:start], layers), width)
                far, mates = np.hstack([old_far, far]), np.hstack([old, mates])
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            nodes = _spread(vectors[new], vectors, np.take_along_axis(mates, order, 1), np.take_along_axis(far, order, 1))
            links[new, : nodes.shape[1]] = nodes
            for node, row in zip(new, nodes):
                for other in row[row >= 0]:
                    _link_back(links, vectors, int(other), int(node))
        layers.append(links)
    return layers


def _link_back(links, vectors, node: int, other: int) -> None:
    row = links[node]
    if other in row:
        return
    free = np.flatnonzero(row < 0)
    if len(free):
        row[free[0]] = other
    else:  # the farthest neighbour gives way
        far = ((vectors[row] - vectors[node]) ** 2).sum(axis=1)
        worst = int(far.argmax())
        if ((vectors[other] - vectors[node]) ** 2).sum() < far[worst]:
            row[worst] = other


def _descend(queries, vectors, layers) -> np.ndarray:
    entries = np.zeros(len(queries), dtype=int)
    for links in layers:
        size = min(len(links), len(vectors))
        entries = _search(queries, vectors[:size], np.where(links[:size] < size, links[:size], -1), entries, 4)[1][:, 0]
    return entries


def _even(vectors: np.ndarray) -> np.ndarray:
    """One more component gives all vectors one length, so that nearest means largest inner product."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 16_384, width: int = 96,
            vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found of all other vectors, ties to the smaller id.

    Vectors that are null, zero or hold null or non-finite components take no part. Of
    rows that share an id the smallest vector counts. Only vectors of equal length meet.
    A task holds the graph of one shard and sends each query through it once.
    """
    def usable(df):
        good = f"size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)"
        return (df.selectExpr(f"cast(`{vec_id}` as long) as id", f"cast(`{embedding}` as array<double>) as v").where(good).where("id is not null")
                .groupBy("id").agg(F.min("v").alias("v")))

    # k + 1 ids of each distinct vector are enough: no answer holds more, besides the query's own.
    ranked = usable(vectors).withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(f"n <= {k + 1}")
    same = ranked.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    shards = max(1, -(-same.count() // shard_rows))
    kinds = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])

    def load(table: pa.Table):
        graphs = {}
        sizes = table["v"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False) if len(table) else np.empty(0, int)
        for size in np.unique(sizes):
            some = table.filter(pa.array(sizes == size))
            original = some["v"].combine_chunks().flatten().to_numpy().reshape(len(some), size)
            vectors = _even(original)
            graphs[size] = some["id"].to_numpy(), original, vectors, build_graph(vectors)

        def search(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            sizes = batch["q"].value_lengths().to_numpy(zero_copy_only=False)
            for size in np.intersect1d(sizes, list(graphs)):
                ids, original, vectors, layers = graphs[size]
                some = batch.filter(pa.array(sizes == size))
                for start in range(0, len(some), QUERY_ROWS):
                    part = some.slice(start, QUERY_ROWS)
                    wanted = part["q"].flatten().to_numpy().reshape(len(part), size)
                    asked = np.column_stack([wanted, np.zeros(len(wanted))]).astype(np.float32)
                    far, nodes = _search(asked, vectors, layers[-1], _descend(asked, vectors, layers[:-1]), min(width, len(ids)))
                    at, which = np.nonzero(np.isfinite(far))
                    found = nodes[at, which]
                    scores = (wanted[at] * original[found]).sum(axis=1)
                    best = np.lexsort((ids[found], -scores, at))
                    place = np.arange(len(at)) - np.searchsorted(at[best], at[best])
                    best = best[place <= k]
                    out.append((part["query_id"].to_numpy()[at[best]], ids[found[best]], scores[best]))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), kind) for x, kind in zip(zip(*out), kinds.types)], schema=kinds)

        return search

    dealt = same.selectExpr("ids[0] as id", "v", f"cast(pmod(xxhash64(ids[0]), {shards}) as int) as shard")
    found = search_shards(dealt, usable(queries).toDF("query_id", "q"), shards, load, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    few = found.withColumn("n", F.row_number().over(order)).where(f"n <= {k + 1}")
    copies = same.selectExpr("ids[0] as id", "ids")
    full = few.join(copies, "id").select("query_id", F.explode("ids").alias("id"), "score").where("id <> query_id")
    return full.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}").selectExpr("query_id", "rank", "id as vec_id", "score")
