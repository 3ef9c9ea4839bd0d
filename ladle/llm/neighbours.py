"""Approximate nearest neighbours by inner product, over a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed in one of its leaves. A query visits leaves best
first: a priority queue holds the tree's open nodes by their distance, and the nearest is opened next. How
many leaves are visited is found by widening the search of some queries with known answers until they reach the
recall asked for.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladle.llm.batches import quoted
from ladle.llm.samples import hashed_sample
from ladle.llm.storage import stored

CELL = 4000  # vectors of a leaf, and queries to it, that one task compares


def _matrix(column) -> np.ndarray:
    """A list column as rows of doubles."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    centers = points[rng.choice(len(points), k, replace=False)]
    for _ in range(steps):
        near = ((centers ** 2).sum(axis=1) - 2 * points @ centers.T).argmin(axis=1)
        used = np.unique(near)
        centers = np.stack([points[near == c].mean(axis=0) for c in used])
    return centers, ((centers ** 2).sum(axis=1) - 2 * points @ centers.T).argmin(axis=1)


@dataclass
class MeansTree:
    """Inner nodes hold the centers and numbers of their children; negative numbers are leaves, from -1 down."""

    nodes: list[tuple[np.ndarray, list[int]]]
    leaves: int
    reach: float  # the largest length of a vector

    @classmethod
    def fit(cls, points: np.ndarray, reach: float, branches: int = 8, leaf: int = 60) -> MeansTree:
        tree, rng = cls([], 0, reach), np.random.default_rng(7)

        def grow(part: np.ndarray) -> int:
            if len(part) > leaf and len(np.unique(part, axis=0)) > branches:
                centers, near = _k_means(part, branches, rng)
                if len(centers) > 1:
                    tree.nodes.append((centers, []))
                    at = len(tree.nodes) - 1
                    tree.nodes[at][1].extend([grow(part[near == c]) for c in range(len(centers))])
                    return at
            tree.leaves += 1
            return -tree.leaves

        if grow(tree.lifted(points)) < 0:
            tree.nodes.append((np.zeros((1, points.shape[1] + 1)), [-1]))
        return tree

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """One more component makes all vectors equally long, so the nearest has the largest inner product."""
        rest = np.maximum(self.reach ** 2 - (vectors ** 2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, from 0."""
        points, at = self.lifted(vectors), np.zeros(len(vectors), np.int64)
        while (at >= 0).any():
            for node in np.unique(at[at >= 0]):
                here = np.flatnonzero(at == node)
                centers, children = self.nodes[node]
                near = ((centers ** 2).sum(axis=1) - 2 * points[here] @ centers.T).argmin(axis=1)
                at[here] = np.array(children)[near]
        return -at - 1

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first leaves that a best-first search opens."""
        length = np.sqrt((query ** 2).sum())
        point = np.append(query * (self.reach / length), 0.0)
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-node - 1)
                continue
            centers, children = self.nodes[node]
            for d, child in zip(((centers - point) ** 2).sum(axis=1).tolist(), children):
                heapq.heappush(queue, (d, child))
        return found


def _nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """For each query its ``k`` nearest vectors: query, position and inner product."""
    found = []
    for begin in range(0, len(queries), 500):
        part = queries[begin:begin + 500]
        rough = part @ vectors.T
        if rough.shape[1] > k:
            limit = np.partition(rough, rough.shape[1] - k, axis=1)[:, -k]
            q, v = np.nonzero(rough >= (limit - 1e-9 * (1 + np.abs(limit)))[:, None])
        else:
            q, v = (x.ravel() for x in np.indices(rough.shape))
        exact = np.zeros(len(q))  # summed in the order of the components, so equal vectors tie exactly
        for c in range(vectors.shape[1]):
            exact += part[q, c] * vectors[v, c]
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        first = np.searchsorted(q, np.arange(len(part)))
        keep = np.arange(len(q)) - first[q] < k
        found.append((q[keep] + begin, v[keep], exact[keep]))
    return [np.concatenate(x) for x in zip(*found)]


def usable_vectors(vectors: DataFrame, is_query, id_column: str, vector: str) -> DataFrame:
    """``id``, ``query`` and ``v`` of the vectors that can be compared: of the usual length, finite and not zero."""
    rows = vectors.select(quoted(id_column).alias("id"), F.coalesce(is_query, F.lit(False)).alias("query"),
                          quoted(vector).cast("array<double>").alias("v")).where(
        ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("v", lambda x: x != 0))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual.n if usual else 0))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, id_column: str = "vec_id", vector: str = "embedding",
                       recall: float = 0.97, sample: int = 20_000, trials: int = 200) -> DataFrame:
    """The ``k`` nearest other vectors of each row for which the condition ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the inner product in doubles; ties go to the
    smaller id. Null and zero vectors, those with null, infinite or NaN components and those of unusual length take
    no part. Of equal vectors only the ``k + 1`` smallest ids can ever be returned, so only these are searched, and equal
    queries are searched once; a vector that very many rows share is no burden.

    ``sample`` bounds the vectors that the tree learns from, ``trials`` the queries whose exact answers set the number of leaves.
    """
    rows = stored(usable_vectors(vectors.where(quoted(id_column).isNotNull()), is_query, id_column, vector), "vectors")
    same = Window.partitionBy("v").orderBy("id")
    kept = stored(rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).select("id", "v"), "vectors")
    asked = stored(rows.where("query").groupBy("v").agg(F.min("id").alias("q")), "queries")
    id_type = rows.schema["id"].dataType.simpleString()
    kind = f"q {id_type}, id {id_type}, score double"

    picked = hashed_sample(kept, sample, ["id", "v"]).toArrow()
    if not picked.num_rows:
        return rows.sparkSession.createDataFrame([], f"query_id {id_type}, rank int, `{id_column}` {id_type}, score double")
    reach = kept.agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))).first()[0]
    tree = MeansTree.fit(_matrix(picked["v"]), reach)
    leaf_of = F.pandas_udf(lambda v: _as_series(tree.file(np.stack(v.to_numpy()).astype(np.float64))), "int")
    filed = stored(kept.withColumn("leaf", leaf_of("v")), "filed-vectors")

    # Exact answers of some queries, from all vectors: each task finds its own nearest, Spark merges them.
    trial = hashed_sample(asked, trials, ["q", "v"]).toArrow()
    points, names = _matrix(trial["v"]), trial["q"]

    def scan(batches):
        for batch in batches:
            ids = batch.column(0)
            q, v, score = _nearest(points, _matrix(batch.column(1)), ids.to_numpy(), k + 1)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(q)).combine_chunks(), batch.column(2).take(pa.array(v)),
                                              ids.take(pa.array(v)), pa.array(score)], ["q", "leaf", "id", "score"])

    best = Window.partitionBy("q").orderBy(F.desc("score"), "id")
    true = filed.select("id", "v", "leaf").mapInArrow(scan, f"q {id_type}, leaf int, id {id_type}, score double").withColumn(
        "n", F.row_number().over(best)).where(F.col("n") <= k + 1).select("q", "leaf").toPandas() if len(points) else None
    visits = 1
    if true is not None and len(true):
        order = {q: {leaf: n for n, leaf in enumerate(tree.visits(p, tree.leaves))} for q, p in zip(names.to_pylist(), points)}
        depth = np.sort([order[q][leaf] for q, leaf in zip(true["q"], true["leaf"])])
        visits = int(depth[min(int(np.ceil(recall * len(depth))), len(depth) - 1)]) + 1

    sizes = {r.leaf: -(-r["count"] // CELL) for r in filed.groupBy("leaf").count().collect()}  # one row for each leaf
    query_parts = -(-asked.count() * visits // (tree.leaves * CELL)) or 1
    parts = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("leaf"))
    leaves_of = F.pandas_udf(lambda v: _as_series([tree.visits(np.asarray(x, np.float64), visits) for x in v]), "array<int>")
    going = asked.withColumn("leaf", F.explode(leaves_of("v"))).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.coalesce(parts, F.lit(1)) - 1))).withColumn(
        "query part", F.pmod(F.xxhash64("q"), F.lit(query_parts)).cast("int"))
    waiting = filed.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn(
        "query part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"q": left["q"][:0], "id": left["q"][:0], "score": pa.array([], pa.float64())})
        q, v, score = _nearest(_matrix(left["v"]), _matrix(right["v"]), right["id"].to_numpy(), k + 1)
        return pa.table({"q": left["q"].take(pa.array(q)), "id": right["id"].take(pa.array(v)), "score": score})

    cell = ["leaf", "part", "query part"]
    found = going.groupBy(*cell).cogroup(waiting.groupBy(*cell)).applyInArrow(compare, kind).withColumn(
        "n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    each = rows.where("query").select(F.col("id").alias("query_id"), "v").join(asked, "v").select("query_id", "q")
    ranked = each.join(found, "q").where("query_id <> id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")


def _as_series(values):
    import pandas as pd

    return pd.Series(list(values))
