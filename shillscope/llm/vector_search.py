"""Exact nearest vectors by inner product, with pivots that rule candidates out unseen.

Vectors are made integer first: floor(SCALE * x) for every component, so scores are exact.
The pivot table holds each vector's distance to PIVOTS fixed vectors. For a query q and a
candidate v, the largest ``|d(q, p) - d(v, p)|`` over all pivots p is a lower bound of
d(q, v), and ``(|q|^2 + |v|^2 - bound^2) / 2`` an upper bound of their score. Candidates are
scored in the order of that bound until it falls below the query's k-th best score.

The table is cut into lanes: the vectors closest to one pivot, split further by hash where
they are many, so that a lane has about LANE vectors whatever the data. Each query first
searches its own lane, and then takes the k-th best score found there through all others.
Queries travel to the lanes in one shuffle; a task holds one lane and one batch of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shillscope.sources.tables import new_workspace, stage_table

SCALE = 256
PIVOTS = 32
#: Vectors that pivots are chosen from. Pivots only decide how much is ruled out.
PIVOT_SAMPLE = 2048
#: Vectors in a lane, about.
LANE = 65536
#: Queries a task takes on at once.
QUERIES = 64
#: Relative room for rounding in bounds, which are worked out in doubles.
SLACK = 1e-9
EXACT = 2.0**53
FOUND = "query_id long, vec_id long, score long"


def integer_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id and ``v``, the vector in whole numbers, for vectors that have only finite components.

    Null vectors and those with a null or non-finite component are left out, as are those whose
    squared length doesn't fit in 64 bits, since no score with them would be sure to fit.
    Rows without a vec_id are left out too; of rows with the same one, the smallest vector counts.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    length = F.aggregate(vector, F.lit(0.0), lambda s, x: s + F.pow(F.floor(x.cast("double") * SCALE).cast("double"), F.lit(2.0)))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = table.filter(F.col("vec_id").isNotNull() & sound).filter(length < 2.0**62)
    return kept.select("vec_id", scaled.cast("array<long>").alias("v")).groupBy("vec_id").agg(F.min("v").alias("v"))


def choose_pivots(vectors: DataFrame, width: int) -> np.ndarray:
    """Up to PIVOTS vectors far from each other, from a sample of PIVOT_SAMPLE chosen by hash."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("v").collect()
    sample = padded([r["v"] for r in rows], width).astype(float)
    if not len(sample):
        return sample
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(PIVOTS, len(sample)):
        nearest = np.minimum(nearest, np.square(sample - sample[chosen[-1]]).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def padded(lists: list, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter ones are filled up with zeros."""
    out = np.zeros((len(lists), width), np.int64)
    for row, values in zip(out, lists):
        row[: len(values)] = values
    return out


def distances(v: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = np.square(v).sum(axis=1)[:, None] + np.square(pivots).sum(axis=1) - 2.0 * (v @ pivots.T)
    return np.sqrt(np.maximum(squares, 0.0))


def pivot_table(vectors: DataFrame, pivots: np.ndarray, width: int) -> DataFrame:
    """vec_id, ``v`` and ``d`` (the distances to all pivots) as bytes, and the closest pivot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = padded(batch.column("v").to_pylist(), width)
            d = distances(v.astype(float), pivots)
            columns = [batch.column("vec_id"), pa.array([x.tobytes() for x in v], pa.binary()), pa.array([x.tobytes() for x in d], pa.binary()), pa.array(d.argmin(axis=1), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "v", "d", "pivot"])

    return vectors.mapInArrow(run, "vec_id long, v binary, d binary, pivot int")


class Lane:
    """The vectors of one lane, searched for a batch of queries at a time."""

    def __init__(self, ids: np.ndarray, v: np.ndarray, d: np.ndarray, k: int):
        self.ids, self.v, self.d, self.k = ids, v, d, k
        self.squares = np.square(v.astype(float)).sum(axis=1)
        longest = self.squares.max(initial=0.0)
        self.low, self.high, self.longest = d.min(axis=0), d.max(axis=0), longest

    def search(self, ids: np.ndarray, q: np.ndarray, d: np.ndarray, floors: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Each query's best k here as (query, vector, score), leaving out scores below its floor."""
        squares = np.square(q.astype(float)).sum(axis=1)
        room = SLACK * (squares + self.longest) + 1.0
        gap = np.maximum(np.maximum(self.low - d, d - self.high), 0.0).max(axis=1)
        live = np.flatnonzero((squares + self.longest - gap * gap) / 2 + room >= floors)
        if not len(live):
            return
        bound = np.zeros((len(live), len(self.ids)))
        for p in range(d.shape[1]):
            np.maximum(bound, np.abs(d[live, p][:, None] - self.d[:, p]), out=bound)
        bound = (squares[live][:, None] + self.squares - bound * bound) / 2 + room[live][:, None]
        exact = float(squares.max()) * self.longest < EXACT**2
        table = self.v.astype(float) if exact else self.v
        for i, limits in zip(live, bound):
            yield from self.best(int(ids[i]), q[i].astype(table.dtype), table, limits, floors[i])

    def best(self, query: int, q: np.ndarray, table: np.ndarray, limits: np.ndarray, floor: float) -> Iterator[tuple[int, int, int]]:
        order = np.flatnonzero((limits >= floor) & (self.ids != query))
        order = order[np.argsort(-limits[order], kind="stable")]
        kept, scores, start, step = order[:0], np.zeros(0, np.int64), 0, 64
        while start < len(order) and limits[order[start]] >= floor:
            part = order[start : start + step]
            kept, scores = np.append(kept, part), np.append(scores, (table[part] @ q).astype(np.int64))
            top = np.lexsort((self.ids[kept], -scores))[: self.k]
            kept, scores = kept[top], scores[top]
            if len(kept) == self.k:
                floor = max(floor, float(scores[-1]))
            start, step = start + step, step * 4
        for place, score in zip(kept, scores):
            if score >= floor:
                yield query, int(self.ids[place]), int(score)


def search_lanes(table: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best k of every lane for the queries sent to it: query_id, vec_id and score.

    ``table`` has lane, vec_id, v and d; ``asked`` has the same of the queries, and ``floor``,
    a score that k vectors are known to reach. Vectors of a lane sort before its queries.
    """
    both = table.withColumn("floor", F.lit(None).cast("double")).unionByName(asked)
    dealt = both.repartition("lane").sortWithinPartitions("lane", F.col("floor").asc_nulls_first(), "vec_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts, lane = None, [], None
        for batch in batches:
            lanes, floors = batch.column("lane").to_numpy(), batch.column("floor")
            asking = floors.is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((lanes[1:] != lanes[:-1]) | (asking[1:] != asking[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(lanes)]):
                if a == b:
                    continue
                if lanes[a] != lane:
                    held, parts, lane = None, [], lanes[a]
                for start in range(a, b, QUERIES) if asking[a] else [a]:
                    part = batch.slice(start, min(QUERIES, b - start) if asking[a] else b - start)
                    rows = [part.column("vec_id").to_numpy(), *[np.frombuffer(b"".join(part.column(c).to_pylist()), t).reshape(part.num_rows, -1) for c, t in (("v", np.int64), ("d", float))]]
                    if not asking[a]:
                        parts.append(rows)
                        continue
                    if held is None and parts:
                        held, parts = Lane(*[np.concatenate(c) for c in zip(*parts)], k), []
                    if held is not None:
                        found = list(held.search(*rows, part.column("floor").to_numpy()))
                        if found:
                            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return dealt.select("lane", "vec_id", "v", "d", "floor").mapInArrow(run, FOUND)


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, queries: str, k: int) -> DataFrame:
    """The k vectors with the highest inner product with each query, ties to the smaller vec_id.

    ``vectors`` has vec_id and ``v``, an array of whole numbers; ``queries`` is the SQL condition
    that picks the queries among them. A vector isn't its own neighbour. Vectors of unequal
    length are compared as if filled up with zeros. Returns query_id, rank, vec_id and score.
    """
    folder = new_workspace(vectors.sparkSession, "nearest")
    vectors = stage_table(vectors, f"{folder}/vectors")
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 1
    pivots = choose_pivots(vectors, width)
    if not len(pivots):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    table = stage_table(pivot_table(vectors, pivots, width), f"{folder}/pivot_table")
    sizes = {r["pivot"]: r["count"] for r in table.groupBy("pivot").count().collect()}
    lanes = [(p, i) for p, n in sorted(sizes.items()) for i in range(-(-n // LANE))]
    first = {p: lanes.index((p, 0)) for p in sizes}
    spread = {p: -(-n // LANE) for p, n in sizes.items()}
    pick = lambda known: F.element_at(F.create_map(*[F.lit(x) for pair in known.items() for x in pair]), F.col("pivot"))
    table = table.withColumn("lane", pick(first) + F.pmod(F.xxhash64("vec_id"), pick(spread)).cast("int")).drop("pivot")
    asked = table.filter(queries)
    near = stage_table(search_lanes(table, asked.withColumn("floor", F.lit(float("-inf"))), k), f"{folder}/own_lane")
    reached = best_per_query(near, k).filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("floor"))
    others = F.filter(F.sequence(F.lit(0), F.lit(len(lanes) - 1)), lambda lane: lane != F.col("lane"))
    sent = asked.join(reached, "vec_id", "left").withColumn("lane", F.explode(others)).withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    far = search_lanes(table, sent.select(*table.columns, "floor"), k)
    return best_per_query(near.unionByName(far), k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(table: DataFrame, k: int = 5, share: int = 50) -> DataFrame:
    """The k highest-scoring other vectors of every vector whose id is divisible by ``share``."""
    return nearest_vectors(integer_vectors(table), f"vec_id % {share} = 0", k)
