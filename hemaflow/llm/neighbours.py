"""Approximate nearest neighbours by cosine, over balanced posting lists.

Centroids are fitted on a bounded sample and kept about equally popular. Every vector is then put on
the list of its nearest centroid, and a vector near a boundary on several lists. A search walks the
graph of neighbouring centroids in memory, and visits the lists whose centroid is at most a certain
ratio farther away than the nearest one. It starts at centroids that link to all others, so that no
cluster is out of reach. The ratio is the smallest tried with which searches find the sample's own
neighbours. Lists are read in chunks of bounded size, so a popular list is many tasks' work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemaflow.session import cut_lineage

#: Vectors that the centroids are fitted on at most, vectors on a list about, and centroids at most.
SAMPLE = 20_000
LIST = 400
CENTROIDS = 4_096
#: Lists that one vector is on at most, and how much farther than the nearest their centroids may be.
COPIES = 2
BOUNDARY = 1.02
#: Neighbours of a centroid in the graph, and the share of the sample's neighbours that a search must find.
LINKS = 16
FOUND = 0.94
#: Vectors of a list that are compared in one task.
CHUNK = 20_000
#: Vectors that are compared with all centroids at a time.
SLICE = 1_000


@dataclass(frozen=True)
class Centroids:
    points: np.ndarray
    links: np.ndarray
    starts: np.ndarray
    ratio: float

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * vectors @ self.points.T, 0))

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and list of every place of the vectors: the nearest centroid, and others about as near.

        A farther list is left out when its centroid is nearer to a chosen one than to the vector,
        as such lists are visited together anyway.
        """
        far = self.distances(vectors)
        order = np.argsort(far, axis=1, kind="stable")[:, : 4 * COPIES]
        rows = np.arange(len(vectors))
        near = far[rows[:, None], order]
        chosen = near <= BOUNDARY * near[:, :1]
        points = self.points[order]
        between = np.sqrt(np.maximum(2 - 2 * points @ points.transpose(0, 2, 1), 0))
        for k in range(1, order.shape[1]):
            for j in range(k):
                chosen[:, k] &= ~chosen[:, j] | (between[:, j, k] >= near[:, k])
        chosen &= np.cumsum(chosen, axis=1) <= COPIES
        at, k = np.nonzero(chosen)
        return at, order[at, k]

    def search(self, vector: np.ndarray, held: np.ndarray | None = None, least: int = 0) -> np.ndarray:
        """Lists to visit for a vector, found from centroid to neighbouring centroid.

        With ``held``, the number of vectors on each list, further lists follow, nearest first, until
        they hold ``least`` vectors.
        """
        far, front = np.full(len(self.points), np.inf), self.starts
        while len(front):
            far[front] = np.sqrt(np.maximum(2 - 2 * self.points[front] @ vector, 0))
            # Walk on from every centroid that is to be visited, and from the nearest ones so far.
            nearest = np.partition(far, LINKS)[LINKS] if len(far) > LINKS else np.inf
            front = np.unique(self.links[front[far[front] <= max(self._reach(far), nearest)]])
            front = front[np.isinf(far[front])]
        visited = np.isfinite(far) & (far <= self._reach(far))
        if held is not None and held[visited].sum() < least:
            order = np.argsort(self.distances(vector[None])[0], kind="stable")
            visited[order[: np.searchsorted(np.cumsum(held[order]), least) + 1]] = True
        return np.flatnonzero(visited)

    def _reach(self, far: np.ndarray) -> float:
        return self.ratio * max(far.min(), 1e-9)


def starting_points(links: np.ndarray) -> np.ndarray:
    """Centroids from which every other one is a single link away."""
    reached, starts = np.zeros(len(links), bool), []
    for c, near in enumerate(links):
        if not reached[c]:
            starts.append(c)
            reached[c] = reached[near] = True
    return np.array(starts)


def _slices(vectors: np.ndarray) -> list[np.ndarray]:
    return [vectors[i : i + SLICE] for i in range(0, len(vectors), SLICE)]


def _nearest(vectors: np.ndarray, points: np.ndarray, count: int) -> np.ndarray:
    return np.argsort(-(vectors @ points.T), axis=1, kind="stable")[:, :count].copy()


def fit_centroids(sample: np.ndarray, total: int, found: float = FOUND) -> Centroids:
    """Centroids for ``total`` vectors, from a sample of unit vectors in a fixed order."""
    rnd = np.random.default_rng(0)
    k = int(np.clip(total // LIST, 1, min(CENTROIDS, len(sample))))
    points = sample[rnd.choice(len(sample), k, replace=False)]
    burden = np.zeros(k)
    for _ in range(12):
        near = np.concatenate([np.argmax(part @ points.T - burden, axis=1) for part in _slices(sample)])
        sizes = np.bincount(near, minlength=k)
        # A centroid with more than its share becomes less attractive.
        burden = np.clip(burden + 0.05 * (sizes * k / len(sample) - 1), 0, 0.3)
        sums = np.zeros_like(points)
        np.add.at(sums, near, sample)
        norms = np.linalg.norm(sums, axis=1)
        points = np.where(norms[:, None] > 1e-9, sums / np.maximum(norms, 1e-9)[:, None], points)
    links = np.concatenate([_nearest(part, points, LINKS + 1) for part in _slices(points)])
    draft = Centroids(points, links, starting_points(links), 1.0)

    # How far out the list of each true neighbour is, relative to the nearest list.
    asked = sample[: min(500, len(sample))]
    # Neighbours in a sample are farther away than those among all vectors, so fewer of them are asked for.
    asked_for = min(max(1, round(5 * len(sample) / max(total, 1))), len(sample) - 1)
    neighbours = []
    for first in range(0, len(asked), 100):
        alike = asked[first : first + 100] @ sample.T
        alike[np.arange(len(alike)), first + np.arange(len(alike))] = -2
        neighbours += list(np.argsort(-alike, axis=1, kind="stable")[:, :asked_for].copy())
    far = draft.distances(asked)
    far /= np.maximum(far.min(axis=1, keepdims=True), 1e-9)
    least = np.full((len(sample), COPIES), -1)
    for first, part in zip(range(0, len(sample), SLICE), _slices(sample), strict=True):
        at, lists = draft.lists_of(part)
        least[first + at, np.arange(len(at)) - np.searchsorted(at, at)] = lists
    needed = [
        min(far[row, c] for c in least[n] if c >= 0) for row, near in enumerate(neighbours) for n in near
    ]
    if not needed:
        return draft
    # A walk may miss lists within the ratio, so what counts is what searches find. Without a limit they find all.
    for ratio in [*np.quantile(needed, np.linspace(found, 1, 7)).tolist(), np.inf]:
        tried = replace(draft, ratio=ratio)
        hits = [np.isin(least[near], tried.search(v)).any(axis=1) for v, near in zip(asked, neighbours, strict=True)]
        if np.mean(hits) >= found:
            break
    return tried


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _placed(centroids: Centroids, held: np.ndarray | None = None, least: int = 0):
    """Vectors with the lists they are on or, given what the lists hold, with the lists to visit for them."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, SLICE) for i in range(0, batch.num_rows, SLICE)):
                vectors = _unit(_matrix(part.column("vector")))
                if held is not None:
                    found = [centroids.search(v, held, least) for v in vectors]
                    at = np.repeat(np.arange(len(found)), [len(f) for f in found])
                    lists = np.concatenate(found).astype(np.int64)
                else:
                    at, lists = centroids.lists_of(vectors)
                yield pa.record_batch(
                    [part.column(c).take(pa.array(at)) for c in ("ids", "vector")] + [pa.array(lists.astype(np.int32))],
                    ["ids", "vector", "list"],
                )

    return placed, "ids array<long>, vector array<double>, list int"


def _compared(count: int):
    """The ``count`` ids nearest to each query among a chunk of a list."""

    def compared(queries: pa.Table, others: pa.Table) -> pa.Table:
        keys, ids, scores = [], [], []
        if queries.num_rows and others.num_rows:
            vectors, names = _matrix(others.column("vector")), others.column("ids").to_pylist()
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            for key, query in zip(queries.column("ids").to_pylist(), _matrix(queries.column("vector")), strict=True):
                rough = (vectors @ query) / norms
                top = np.argpartition(-rough, min(2 * count, len(rough)) - 1)[: 2 * count]
                # Summed row by row, so that equal vectors score the same wherever they stand.
                exact = (vectors[top] * query).sum(axis=1) / (norms[top] * np.sqrt((query * query).sum()))
                found = sorted((-score, i) for score, t in zip(exact.tolist(), top, strict=True) for i in names[t])
                for score, i in found[:count]:
                    keys.append(key[0])
                    ids.append(i)
                    scores.append(-score)
        return pa.table({"key": pa.array(keys, pa.int64()), "vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64())})

    return compared, "key long, vec_id long, score double"


def nearest_neighbours(vectors: DataFrame, queries: str, count: int = 5) -> DataFrame:
    """The ``count`` nearest vectors of each query: (query_id, rank, vec_id, score), best first, ties to smaller ids.

    ``vectors`` has (vec_id, embedding); ``queries`` is a condition that picks the query rows, which
    are compared with all other rows. The score is the cosine in double precision. Vectors that are
    null, zero, or hold a null or non-finite number take no part, nor do rows with a null id or
    another number of dimensions than most. Of equal vectors only the smallest ids can be among
    the nearest, so the others are not compared. Other columns are ignored.
    """
    total = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        .where("vec_id is not null and size(vector) > 0")
        .where(finite)
        .where(total > 0)
    )
    sizes = valid.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("vector") == sizes["size"])

    equal = Window.partitionBy("vector").orderBy("vec_id")
    distinct = cut_lineage(
        valid.withColumn("copy", F.row_number().over(equal))
        .where(F.col("copy") <= count + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    sample = distinct.select("ids", "vector").orderBy(F.xxhash64("ids"), "ids").limit(SAMPLE).toArrow()
    centroids = fit_centroids(_unit(_matrix(sample.column("vector"))), distinct.count())

    asked = cut_lineage(valid.where(queries).withColumn("key", F.min("vec_id").over(Window.partitionBy("vector"))))
    searched = asked.where("vec_id = key").dropDuplicates(["key"]).select(F.array("key").alias("ids"), "vector")
    lists = cut_lineage(distinct.select("ids", "vector").mapInArrow(*_placed(centroids)))
    sizes = lists.groupBy("list").agg(F.count("*").alias("size")).toArrow()  # at most one row a centroid
    held = np.zeros(len(centroids.points), np.int64)
    held[sizes.column("list").to_numpy()] = sizes.column("size").to_numpy()
    chunks = lists.groupBy("list").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    stored = lists.join(chunks, "list").withColumn("chunk", F.pmod(F.xxhash64("ids"), F.col("chunks")).cast("int"))
    visits = cut_lineage(
        # A vector can be on several lists, and the query's own is among them.
        searched.mapInArrow(*_placed(centroids, held, COPIES * (count + 1)))
        .join(chunks, "list")
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("list", "chunk", "ids", "vector")
    )
    found = (
        visits.groupBy("list", "chunk")
        .cogroup(stored.groupBy("list", "chunk"))
        .applyInArrow(*_compared(count + 1))
        .dropDuplicates(["key", "vec_id"])
    )
    best = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    nearest = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.select(F.col("vec_id").alias("query_id"), "key")
        .join(nearest, "key")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
