"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector to a bucket by a few Gaussian projections, each cut into steps. A
neighbour of a query falls into the query's bucket or one nearby, with a chance that follows from
its distance and from where the query lies within its steps. A first look into the likeliest
buckets bounds how far away a query's neighbours can be. Buckets are then visited by descending
chance until a neighbour at that bound is found with the wanted probability, so queries in dense
and in sparse regions are served alike. What the tables find is merged and ranked by exact distance.

Queries meet vectors in a join on the bucket. Full buckets are cut into slices on both sides, and
each slice returns only the nearest vectors of its queries. Of equal vectors only the smallest ids
can be among the nearest, so no more of them are indexed, and equal queries are searched once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

TABLES = 2
#: Steps are this many typical neighbour distances wide.
WIDTH = 2.0
#: Chance of meeting a neighbour in each table; both together find 96% of those at the bound.
COVERED = 0.8
#: Vectors that a bucket should hold; the number of projections follows from it.
BUCKET, MOST_PROJECTIONS = 2000, 32
#: Buckets of the first look, and the most that a query visits in a table; beyond, it is compared with all vectors.
FIRST, MOST_BUCKETS = 4, 2048
SAMPLE_ROWS, SLICE, CHUNK = 2000, 4096, 256
FOUND = "query_id long, vec_id long, score double"
RESULT = "query_id long, rank int, vec_id long, score double"


def usable(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, vector)`` of rows whose vector is present, finite and not all zero."""
    v = F.transform(F.col(vector), lambda x: x.cast("double"))
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), v.alias("vector")).where("vec_id is not null and size(vector) > 0")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(finite & F.exists("vector", lambda x: x != 0))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype("float64")


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of two small blocks, up to rounding."""
    return np.sqrt(np.clip((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0, None))


class Hashes:
    """The tables' projections, with steps as wide as a sample of the vectors asks for."""

    def __init__(self, sample: np.ndarray, count: int, k: int):
        draw = np.random.default_rng(17)
        self.sample, self.k = sample, k
        near = self.bound(sample)
        near = near[np.isfinite(near) & (near > 0)]
        self.width = WIDTH * (float(np.median(near)) if len(near) else 1.0)
        self.axes = draw.normal(size=(sample.shape[1], TABLES, MOST_PROJECTIONS)) / self.width
        self.shift = draw.uniform(size=(TABLES, MOST_PROJECTIONS))
        self.mix = draw.integers(1 << 61, size=(TABLES, MOST_PROJECTIONS)) * 2 + 1
        # Chance that two vectors share a step, which each further projection multiplies.
        steps = np.floor(self.place(sample)).reshape(len(sample), -1).T
        shared = np.mean([((np.unique(s, return_counts=True)[1] / len(sample)) ** 2).sum() for s in steps])
        wanted = math.log(max(count / BUCKET, 1)) / -math.log(min(shared, 0.99))
        self.projections = min(max(math.ceil(wanted), 1), MOST_PROJECTIONS)

    def bound(self, vectors: np.ndarray) -> np.ndarray:
        """How far the ``k`` nearest vectors lie at most, as the sample alone shows."""
        if len(self.sample) < self.k:
            return np.full(len(vectors), np.inf)
        return np.concatenate([np.partition(distances(vectors[a : a + CHUNK], self.sample), self.k - 1, axis=1)[:, self.k - 1] for a in range(0, len(vectors), CHUNK)])

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Positions along all projections, in steps."""
        return np.tensordot(vectors, self.axes, 1) + self.shift

    def buckets(self, place: np.ndarray) -> np.ndarray:
        """Each vector's bucket in each table."""
        steps = np.floor(place[..., : self.projections]).astype("int64")
        return (steps * self.mix[:, : self.projections]).sum(-1) + np.arange(1, TABLES + 1)

    def visited(self, place: np.ndarray, distance: float, first: bool) -> list[int]:
        """Buckets to visit around one query, in each table by descending chance of success.

        None where more than ``MOST_BUCKETS`` would be needed to find a neighbour at ``distance``.
        """
        spread = max(distance / self.width, 1e-9)
        if spread > MOST_PROJECTIONS:
            return []
        steps = np.arange(-math.ceil(4 * spread) - 1, math.ceil(4 * spread) + 2)
        normal = np.vectorize(lambda x: 0.5 * (1 + math.erf(x / math.sqrt(2))))
        out = []
        for own, bucket, mix in zip(place[:, : self.projections], self.buckets(place[None])[0], self.mix):
            edges = np.append(steps, steps[-1] + 1) - (own - np.floor(own))[:, None]
            joint, keys = np.ones(1), np.array([bucket])
            for chance, factor in zip(np.diff(normal(edges / spread), axis=1), mix):
                # The best buckets start with the best steps, so the others can go at once.
                joint, keys = np.multiply.outer(joint, chance).ravel(), np.add.outer(keys, steps * factor).ravel()
                best = np.argsort(-joint, kind="stable")[:MOST_BUCKETS]
                joint, keys = joint[best], keys[best]
            needed = int(np.searchsorted(np.cumsum(joint), COVERED)) + 1
            if needed > len(joint) and not first:
                return []
            out += keys[: FIRST if first else needed].tolist()
        return out


def compare(k: int):
    """The ``k`` nearest vectors of each query in one slice of a bucket, by exact distance and then id."""

    def rows(table: pa.Table, key: str) -> tuple[np.ndarray, np.ndarray]:
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table[key].to_numpy(), vectors.reshape(table.num_rows, -1)

    def look(asking: pa.Table, there: pa.Table) -> pa.Table:
        found: list[tuple] = [(np.array([], "int64"), np.array([], "int64"), np.array([], "float64"))]
        if asking.num_rows and there.num_rows:
            (query_ids, queries), (ids, vectors) = rows(asking, "query_id"), rows(there, "vec_id")
            last = min(k, len(ids)) - 1
            for a in range(0, len(queries), CHUNK):
                some = queries[a : a + CHUNK]
                rough = distances(some, vectors) ** 2
                slack = 1e-9 * (1 + (some**2).sum(1) + (vectors**2).sum(1).max())  # rounding of the rough distances
                limit = np.partition(rough, last, axis=1)[:, last] + slack
                for i, query in enumerate(some):
                    at = np.nonzero(rough[i] <= limit[i])[0]
                    exact = np.sqrt(((vectors[at] - query) ** 2).sum(1))
                    best = np.lexsort((ids[at], exact))[:k]
                    found.append((np.full(len(best), query_ids[a + i]), ids[at][best], exact[best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    return look


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each query, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(index: DataFrame, probes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors of each query among ``index(bucket, vec_id, vector)``.

    ``probes(bucket, query_id)`` says which buckets each of ``queries(query_id, vector)`` visits.
    """
    parts = lambda rows, name: rows.groupBy("bucket").agg(F.ceil(F.count("*") / SLICE).alias(name))
    sizes = stored(parts(index, "slices").join(parts(probes, "blocks"), "bucket"), "buckets")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda key, n: F.pmod(F.xxhash64(key), F.col(n))
    there = index.join(sizes, "bucket").select("bucket", own("vec_id", "slices").alias("slice"), each("blocks").alias("block"), "vec_id", "vector")
    asking = probes.join(sizes, "bucket").select("bucket", each("slices").alias("slice"), own("query_id", "blocks").alias("block"), "query_id")
    piece = ["bucket", "slice", "block"]
    found = asking.join(queries, "query_id").groupBy(*piece).cogroup(there.groupBy(*piece)).applyInArrow(compare(k), FOUND)
    return stored(ranked(found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")), k), "neighbours")


def nearest_neighbours(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of every row whose vec_id is divisible by ``every``.

    Distances are Euclidean and exact; ties go to the smaller vec_id; a row never finds its own
    vec_id, and repeated rows count once. A query that would have to visit too many buckets, or
    for which the tables give fewer than ``k`` others, is compared with all vectors, slice by
    slice. Null, zero and non-finite vectors take no part, nor do vectors of another length than
    most of the sample. An empty table gives an empty result.
    """
    rows = usable(vectors)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], RESULT)
    width = int(sample["vector"].map(len).mode()[0])
    rows = rows.where(F.size("vector") == width)
    wanted = k + 1  # a query also finds itself
    hashes = Hashes(matrix(sample["vector"][sample["vector"].map(len) == width]), rows.count(), wanted)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(buckets=list(hashes.buckets(hashes.place(matrix(batch["vector"])))))

    def visits(first: bool):
        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    those = matrix(batch["vector"])
                    distance = np.fmin(hashes.bound(those), batch["bound"].to_numpy("float64"))
                    chosen = [hashes.visited(p, d, first) for p, d in zip(hashes.place(those), distance)]
                    yield pd.DataFrame({"query_id": batch["query_id"], "buckets": chosen})

        return choose

    def probes(bounded: DataFrame, first: bool) -> DataFrame:
        chosen = bounded.mapInPandas(visits(first), "query_id long, buckets array<long>")
        return stored(chosen.select("query_id", F.explode(F.array_distinct("buckets")).alias("bucket")), "probes")

    copies = Window.partitionBy("vector").orderBy("vec_id")
    few = rows.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= wanted).select("vec_id", "vector").distinct()
    index = stored(few.mapInPandas(place, "vec_id long, vector array<double>, buckets array<long>"), "vectors")
    hashed = index.select(F.explode("buckets").alias("bucket"), "vec_id", "vector")
    asked = rows.where(F.col("vec_id") % every == 0).select("vec_id", "vector", F.xxhash64("vector").alias("query_id"))
    queries = stored(asked.groupBy("query_id").agg(F.any_value("vector").alias("vector")), "queries")

    near = search(hashed, probes(queries.withColumn("bound", F.lit(float("inf"))), True), queries, wanted)
    bounds = near.where(F.col("rank") == wanted).select("query_id", F.col("score").alias("bound"))
    bounded = queries.join(bounds, "query_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
    found = search(hashed, probes(bounded, False), queries, wanted)
    full = found.where(F.col("rank") == wanted).select("query_id")
    rest = stored(queries.join(full, "query_id", "left_anti"), "queries")
    if not rest.isEmpty():
        one = F.lit(0).cast("long").alias("bucket")
        everywhere = search(index.select(one, "vec_id", "vector"), rest.select(one, "query_id"), rest, wanted)
        found = found.join(full, "query_id", "left_semi").unionByName(everywhere)
    own = asked.select(F.col("vec_id").alias("own"), "query_id").distinct().join(found, "query_id").where("own <> vec_id")
    return ranked(own.groupBy(F.col("own").alias("query_id"), "vec_id").agg(F.min("score").alias("score")), k).select("query_id", "rank", "vec_id", "score")
