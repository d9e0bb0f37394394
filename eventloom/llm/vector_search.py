"""Exact search for the largest inner products, with an index of distances to pivots.

One more component makes all vectors equally long, and then the largest inner product belongs to the
smallest distance. Every vector is filed under its nearest pivot, by its distance from it. A query
at distance ``d`` from a pivot can't be closer than ``|d - r|`` to a vector at distance ``r``, which
bounds the inner product of whole rings around the pivot. A query visits rings in order, starting
with its own distance, and leaves out all whose bound is below its k-th best score so far.

A task compares a bounded number of vectors with a bounded number of queries; crowded rings, such as
those of a vector stored a million times, are dealt over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.session import materialize

PIVOTS, SAMPLE = 32, 2048  # pivots are chosen among, and first thresholds taken from, so many vectors
ROWS = 20_000  # vectors in one task's share of a ring, and queries that meet them there
BLOCK, SLICE = 256, 2048  # queries and vectors multiplied at once


@dataclass(frozen=True)
class Pivots:
    points: np.ndarray
    own: np.ndarray  # the component added to each pivot
    longest: float  # the squared length that all vectors are brought to

    def distances(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """From each vector to each pivot. Queries get 0 as their added component."""
        lengths = (vectors**2).sum(1)
        added = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, self.longest - lengths))
        squares = (lengths + added**2)[:, None] + self.longest - 2 * (vectors @ self.points.T + added[:, None] * self.own)
        return np.sqrt(np.maximum(0, squares))


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: float) -> DataFrame:
    """``id`` and ``v``: each component as the floor of ``scale`` times it. Vectors that are null or hold
    null or non-finite components are left out, and so are rows without an id."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & F.forall(vector, finite)).select(F.col(key).alias("id"), v.alias("v"))


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _choose_pivots(points: np.ndarray, longest: float) -> Pivots:
    """Vectors of the sample, each as far as possible from those chosen before."""
    full = np.column_stack((points, np.sqrt(np.maximum(0, longest - (points**2).sum(1)))))
    chosen, far = [0], np.full(len(full), np.inf)
    while len(chosen) < min(PIVOTS, len(full)):
        far = np.minimum(far, ((full - full[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(far.argmax()))
    return Pivots(full[chosen, :-1], full[chosen, -1], longest)


def _best(queries: pd.DataFrame, vectors: pd.DataFrame, size: int, k: int, longest: float) -> pd.DataFrame:
    """The k best vectors of one share of a ring for each query, if they can be among its k best at all."""
    vectors = vectors.sort_values(["r", "id"], ignore_index=True)
    data, r, ids = _matrix(vectors.v, size), vectors.r.to_numpy(), vectors.id.to_numpy()
    n = len(ids)
    # Score and id in one number: a larger one is a higher score, or an equal score and a smaller id.
    place = np.argsort(ids, kind="stable")
    low = np.empty(n, np.int64)
    low[place] = n - 1 - np.arange(n)
    queries = queries.sort_values("d", ignore_index=True)
    out = []
    for q in (queries[i : i + BLOCK] for i in range(0, len(queries), BLOCK)):
        points, d, own = _matrix(q.v, size), q.d.to_numpy(), q.id.to_numpy()
        reach = (points**2).sum(1) + longest
        best = np.full((len(q), k), np.iinfo(np.int64).min)
        least = q.least.to_numpy().astype(np.float64)
        starts = np.arange(0, n, SLICE)
        ends = np.minimum(starts + SLICE, n)
        for i in np.argsort(np.maximum(0, np.maximum(r[starts] - np.median(d), np.median(d) - r[ends - 1])), kind="stable"):
            a, b = starts[i], ends[i]
            gap = np.maximum(0, np.maximum(r[a] - d, d - r[b - 1]) - 1e-6 * (1 + d))
            near = np.flatnonzero((reach - gap**2) / 2 + 1e-6 * reach >= least)
            if len(near):
                keys = (points[near] @ data[a:b].T).astype(np.int64) * n + low[a:b]
                keys[own[near][:, None] == ids[a:b]] = np.iinfo(np.int64).min
                best[near] = np.partition(np.hstack((best[near], keys)), -k)[:, -k:]
                full = best[near].min(1)
                least[near] = np.where(full > np.iinfo(np.int64).min, np.maximum(least[near], full // n), least[near])
        row, column = np.nonzero(best > np.iinfo(np.int64).min)
        found = best[row, column]
        out.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[place[n - 1 - found % n]], "score": found // n}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def top_inner_products(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20, scale: float = 64.0) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's ``k`` highest inner products.

    Components count as the floor of ``scale`` times them, so scores are whole numbers. ``is_query`` is a
    condition on ``id``. All vectors but the query's own are candidates, all of them if there are fewer than
    ``k``; ties go to the smaller id. Shorter vectors count as if zeros followed. A query id that occurs
    twice is asked once; a repeated candidate is found as often as it occurs. Scores must stay below 2**40.
    """
    kind = dict(vectors.dtypes)[key]
    rows = materialize(whole_vectors(vectors, key, vector, scale))
    lengths = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    size, longest, count = rows.agg(F.max(F.size("v")), F.max(lengths), F.count("*")).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score long")
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / count) * (1 << 30))
    sample = rows.where(share | F.lit(count <= SAMPLE)).toPandas().sort_values("id", ignore_index=True)
    if sample.empty:
        sample = rows.limit(1).toPandas()
    known, known_ids = _matrix(sample.v, size), sample.id.to_numpy()
    pivots = _choose_pivots(known, longest)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            distances = pivots.distances(_matrix(batch.v, size), query=False)
            nearest = distances.argmin(1)
            yield batch.assign(pivot=nearest, r=distances[np.arange(len(batch)), nearest])

    width = 2 * longest**0.5 / 64 or 1.0
    filed = materialize(rows.mapInPandas(file, f"id {kind}, v array<double>, pivot int, r double").withColumn("ring", F.floor(F.col("r") / width).cast("int")))
    # At most 64 rings around each of 32 pivots. Neighbouring rings with few vectors are searched as one.
    rings = filed.groupBy("pivot", "ring").agg(F.count("*").alias("n"), F.min("r").alias("low"), F.max("r").alias("high")).toPandas()
    shelf, shelves = {}, []
    for ring in rings.sort_values(["pivot", "ring"]).itertuples():
        last = shelves[-1] if shelves else None
        if not last or last["pivot"] != ring.pivot or last["n"] + ring.n > ROWS:
            last = {"shelf": len(shelves), "pivot": int(ring.pivot), "n": 0, "low": ring.low}
            shelves.append(last)
        last["n"] += int(ring.n)
        last["high"] = ring.high
        shelf[int(ring.pivot), int(ring.ring)] = last
    parts = [-(-s["n"] // ROWS) for s in shelves]
    queries = rows.where(is_query).dropDuplicates(["id"])
    query_parts = max(1, -(-queries.count() // ROWS))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query with every shelf that may hold one of its k best."""
        for whole in batches:
            for batch in (whole[i : i + 1000].reset_index(drop=True) for i in range(0, len(whole), 1000)):
                points, ids = _matrix(batch.v, size), batch.id.to_numpy()
                scores = np.where(ids[:, None] == known_ids, -np.inf, points @ known.T)
                least = np.partition(scores, -k)[:, -k] if len(known) >= k else np.full(len(ids), -np.inf)
                distances, reach = pivots.distances(points, query=True), (points**2).sum(1) + longest
                for s, n in zip(shelves, parts):
                    d = distances[:, s["pivot"]]
                    gap = np.maximum(0, np.maximum(s["low"] - d, d - s["high"]) - 1e-6 * (1 + d))
                    near = (reach - gap**2) / 2 + 1e-6 * reach >= least
                    for part in range(n):
                        yield batch[near].assign(d=d[near], least=least[near], shelf=s["shelf"], part=part)

    asked = queries.mapInPandas(visits, f"id {kind}, v array<double>, d double, least double, shelf int, part int")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(query_parts)).cast("int"))
    spark = vectors.sparkSession
    places = spark.createDataFrame([(p, r, s["shelf"], parts[s["shelf"]]) for (p, r), s in shelf.items()], "pivot int, ring int, shelf int, parts int")
    stored = filed.join(F.broadcast(places), ["pivot", "ring"]).withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "id"), F.col("parts")).cast("int"))
    stored = stored.select("id", "v", "r", "shelf", "part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("block"))
    task = ["shelf", "part", "block"]
    found = asked.groupBy(*task).cogroup(stored.groupBy(*task)).applyInPandas(
        lambda q, v: _best(q, v, size, k, longest) if len(q) and len(v) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}),
        f"query_id {kind}, vec_id {kind}, score long",
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
