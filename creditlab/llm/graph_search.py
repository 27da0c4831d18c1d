"""Approximate nearest neighbours by inner product, through navigable small-world graphs.

Vectors are dealt to shards of bounded size. Each shard gets a hierarchy of graphs: all its
vectors on the lowest level, ever fewer above, each linked to close vectors in different
directions. Neighbours are stored as flat arrays. A query walks down from the top of every
shard's hierarchy, and the shards' finds are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlab.plans.workspace import written

SHARD_ROWS = 8_192
QUERY_ROWS = 2_048
LINKS = 16
CANDIDATES = 64
BEAM = 96
FOUND = "query_id long, vec_id long, score double"
GRAPH = "shard int, ids binary, vectors binary, levels binary, links binary"


def spread(near: np.ndarray, sims: np.ndarray, points: np.ndarray, links: int) -> np.ndarray:
    """From each row of candidates (nearest first; -1 for none), up to `links` that are nearer to
    the row's point than to any candidate chosen before; free places go to the nearest others."""
    chosen = np.full((len(near), links), -1, "i4")
    gram = np.einsum("ncd,nkd->nck", points[near], points[near])
    square = np.einsum("ncc->nc", gram)
    between = square[:, :, None] + square[:, None, :] - 2 * gram
    taken = np.zeros(near.shape, bool)
    for c in range(near.shape[1]):
        closer = (between[:, c] < sims[:, c, None]) & taken
        taken[:, c] = (near[:, c] >= 0) & ~closer.any(axis=1) & (taken.sum(axis=1) < links)
    order = np.argsort(~taken, axis=1, kind="stable")[:, :links]
    chosen[:, :order.shape[1]] = np.take_along_axis(near, order, axis=1)
    return chosen


def build(vectors: np.ndarray, ids: np.ndarray, links: int = LINKS, candidates: int = CANDIDATES) -> tuple[np.ndarray, np.ndarray]:
    """Levels (of each vector, falling) and links (level, vector, neighbour; -1 for none), for
    vectors sorted by level. Distances are Euclidean."""
    n, block = len(vectors), 256
    mixed = ids.astype("u8") * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    chance = ((mixed >> np.uint64(11)).astype("f8") + 1) / 2.0 ** 53
    levels = np.minimum(np.floor(-np.log(chance) / np.log(links)), 6).astype("i4")
    levels[np.argmax(levels)] = levels.max(initial=0)
    order = np.argsort(-levels, kind="stable")
    vectors, levels = vectors[order], levels[order]
    square = (vectors ** 2).sum(axis=1)
    graph = np.full((int(levels[0]) + 1, n, 2 * links), -1, "i4")
    for level in range(len(graph)):
        size = int((levels >= level).sum())
        width, room = min(candidates, size - 1), 2 * links if level == 0 else links
        if width < 1:
            continue
        forward = np.empty((size, links), "i4")
        for a in range(0, size, block):
            rows = np.arange(a, min(size, a + block))
            far = square[rows, None] + square[None, :size] - 2 * vectors[rows] @ vectors[:size].T
            far[np.arange(len(rows)), rows] = np.inf
            near = np.argpartition(far, width - 1, axis=1)[:, :width]
            sims = np.take_along_axis(far, near, axis=1)
            by = np.argsort(sims, axis=1)
            forward[rows] = spread(np.take_along_axis(near, by, axis=1), np.take_along_axis(sims, by, axis=1), vectors, links)
        # Links hold both ways; where too many point at a vector, its nearest stay.
        a, b = np.repeat(np.arange(size), links), forward.ravel()
        a, b = a[b >= 0], b[b >= 0]
        pairs = np.unique(np.r_[a * n + b, b.astype("i8") * n + a])
        a, b = pairs // n, pairs % n
        by = np.lexsort((square[b] - 2 * np.einsum("ij,ij->i", vectors[a], vectors[b]), a))
        a, b = a[by], b[by]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        graph[level, a[place < room], place[place < room]] = b[place < room]
    return order, graph


def search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """For each query the numbers of up to `beam` near vectors (-1 for none), walking all queries
    at once: each step follows the links of every query's nearest unvisited finds."""
    n, q = len(vectors), len(queries)
    rows = np.arange(q)
    at = np.zeros(q, "i8")
    best = queries @ vectors[0]
    for level in range(len(graph) - 1, 0, -1):
        moved = np.ones(q, bool)
        while moved.any():
            near = graph[level, at]
            sims = np.where(near >= 0, np.einsum("qd,qkd->qk", queries, vectors[near]), -np.inf)
            step = sims.argmax(axis=1)
            moved = sims[rows, step] > best
            at, best = np.where(moved, near[rows, step], at), np.where(moved, sims[rows, step], best)
    found, sims = np.full((q, beam), -1, "i8"), np.full((q, beam), -np.inf, "f4")
    found[:, 0], sims[:, 0] = at, best
    seen = np.zeros((q, n + 1), bool)
    seen[rows, at], seen[:, n] = True, True
    done = np.zeros((q, beam), bool)
    ahead = min(4, beam)
    while True:
        open_sims = np.where(done | (found < 0), -np.inf, sims)
        step = np.argpartition(-open_sims, ahead - 1, axis=1)[:, :ahead]
        going = np.take_along_axis(open_sims, step, axis=1) > -np.inf
        live = np.flatnonzero(going.any(axis=1))
        if not len(live):
            return found
        step, going = step[live], going[live]
        done[live[:, None], step] = True
        near = np.where(going[:, :, None], graph[0, found[live[:, None], step]], -1).reshape(len(live), -1)
        near = np.where(near < 0, n, near)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = n
        new = ~seen[live[:, None], near]
        seen[live[:, None], near] = True
        fresh = np.where(new, np.einsum("qd,qkd->qk", queries[live], vectors[np.minimum(near, n - 1)]), -np.inf)
        every = np.concatenate([sims[live], fresh], axis=1)
        top = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
        sims[live] = np.take_along_axis(every, top, axis=1)
        found[live] = np.where(sims[live] > -np.inf, np.take_along_axis(np.concatenate([found[live], near], axis=1), top, axis=1), -1)
        done[live] = np.take_along_axis(np.concatenate([done[live], np.zeros(near.shape, bool)], axis=1), top, axis=1)


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard: its ids, vectors (doubles), levels and links as flat arrays. `vectors`
    has distinct rows (id, vector). For graph distances each vector gets one more component that
    makes all equally long, so that the nearest are those with the largest inner product."""
    shards = max(1, -(-vectors.count() // shard_rows))

    def graph(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        exact, ids = np.stack(rows["vector"]).astype("f8"), rows["id"].to_numpy()
        square = (exact ** 2).sum(axis=1)
        level = np.c_[exact, np.sqrt(np.maximum(0, square.max() - square))].astype("f4")
        order, links = build(level, ids)
        return pd.DataFrame([(rows["shard"].iloc[0], ids[order].tobytes(), exact[order].tobytes(), np.int32(len(links)).tobytes(), links.tobytes())],
                            columns=["shard", "ids", "vectors", "levels", "links"])

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    return written(dealt.groupBy("shard").applyInPandas(graph, GRAPH), "vector-graphs")


def search_index(index: DataFrame, queries: DataFrame, k: int, beam: int = BEAM) -> DataFrame:
    """(query_id, vec_id, score): the `k` best finds of every shard for each query (id, vector).
    Queries go to every shard in blocks of about QUERY_ROWS."""
    shards = index.count()
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(shards - 1, 0))))))
    ready = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def walk(shard: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(rows):
            one = shard.iloc[0]
            ids = np.frombuffer(one["ids"], "i8")
            exact = np.frombuffer(one["vectors"], "f8").reshape(len(ids), -1)
            links = np.frombuffer(one["links"], "i4").reshape(int(np.frombuffer(one["levels"], "i4")[0]), len(ids), -1)
            level = exact.astype("f4")
            for a in range(0, len(rows), 256):
                part = rows.iloc[a:a + 256]
                wanted = np.stack(part["vector"]).astype("f8")
                found = search(level, links, wanted.astype("f4"), max(beam, k))
                scores = np.where(found >= 0, np.einsum("qd,qkd->qk", wanted, exact[found]), -np.inf)
                top = np.lexsort((ids[found], -scores), axis=1)[:, :k]
                keep = np.take_along_axis(found, top, axis=1)
                out.append(pd.DataFrame({"query_id": np.repeat(part["id"].to_numpy(), keep.shape[1]), "vec_id": ids[keep.ravel()],
                                         "score": np.take_along_axis(scores, top, axis=1).ravel()})[keep.ravel() >= 0])
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return asked.groupBy("shard", "block").cogroup(ready.groupBy("shard", "block")).applyInPandas(lambda q, s: walk(s, q), FOUND)


def usable(vector: str) -> F.Column:
    """Whether a vector can be compared: not null or zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, every: int, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            shard_rows: int = SHARD_ROWS, beam: int = BEAM) -> DataFrame:
    """The `k` rows with the largest inner product, for each row whose id `every` divides:
    query_id, rank (from 1), vec_id, score. Ties go to the smaller id; a row never finds itself.

    Vectors that are null, zero, or hold null or non-finite components take no part, nor do rows
    with a null id; repeated ids count once. All vectors must have as many components. Equal
    vectors are one point of a graph, and its k + 1 smallest ids are all that any query can need.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & usable("vector")).dropDuplicates(["id"]))
    same = Window.partitionBy("vector").orderBy("id")
    members = written(rows.withColumn("turn", F.row_number().over(same)).where(F.col("turn") <= k + 1)
                      .withColumn("point", F.min("id").over(Window.partitionBy("vector"))), "vector-points")
    index = build_index(members.where("turn = 1").select("id", "vector"), shard_rows)
    queries = written(rows.where(F.col("id") % every == 0), "vector-queries")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    points = search_index(index, queries, k + 1, beam).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
    return (points.select("query_id", F.col("vec_id").alias("point"), "score").join(members.select("point", F.col("id").alias("vec_id")), "point")
            .where("vec_id <> query_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
