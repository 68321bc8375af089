"""Nearest neighbours by inner product over learned partitions.

On a bounded sample, a graph of nearest neighbours is cut into parts of equal size with few edges
between them, and a small classifier learns which parts hold the neighbours of a vector. Every vector of
the table is then filed under its likeliest part; a query is sent to as many of its likeliest parts as
held-out vectors of the sample needed to find their neighbours, and ranked there against all vectors
by the exact measure.

Queries are first ranked against small random shares of the table. The last of a query's best among a share is at most as
near as its last neighbour among all, so later steps only return vectors that are as near as that. The rows that they return
follow the number of queries, not that of parts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofdesk.session import stored

# Bound of the sample that partitions are learned from; one vector in TESTED of it is held out.
SAMPLE = 4096
TESTED = 5
GRAPH_NEIGHBOURS = 10
PART_ROWS, MOST_PARTS = 2048, 256
RECALL = 0.97
# Vectors and queries that meet in one task at a time.
BLOCK, GROUP = 8192, 65_536
# Each share of the table that queries are ranked against has this many times the rows of the one before.
GROWTH = 4
# Sums of products taken in another order differ by less than this part of the vectors' lengths.
SLACK = 1e-12


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and all its components are finite."""
    value = lambda x: x.cast("double")
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(value(x)) & (F.abs(value(x)) < float("inf")))
                      & F.exists(vector, lambda x: value(x) != 0), F.lit(False))


@dataclass
class Router:
    """A classifier of one hidden layer; probes: how many parts a query is sent to."""
    hidden: np.ndarray
    out: np.ndarray
    probes: int = 1

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        scores = self._inner(vectors) @ self.out
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def _inner(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.hstack([unit, np.tanh(unit @ self.hidden), np.ones((len(unit), 1))])

    def learn(self, vectors: np.ndarray, wanted: np.ndarray, steps: int = 150) -> None:
        inner, speed = self._inner(vectors), np.zeros_like(self.out)
        for _ in range(steps):
            speed = 0.9 * speed + inner.T @ (wanted - self.chances(vectors)) / len(vectors)
            self.out = self.out + 4.0 * speed


def balanced_parts(near: np.ndarray, parts: int) -> np.ndarray:
    """A part for each row of a neighbour graph (rows: the neighbours of a vector), by halving: sort by the
    slowest vibration of the graph and cut so that both sides get their share."""
    count = len(near)
    edges = np.zeros((count, count), dtype=np.float32)
    edges[np.repeat(np.arange(count), near.shape[1]), near.ravel()] = 1
    edges = np.maximum(edges, edges.T)
    found, draw = np.zeros(count, dtype=int), np.random.default_rng(0)

    def halve(members: np.ndarray, first: int, number: int) -> None:
        found[members] = first
        if number == 1 or len(members) < 2:
            return
        inside = edges[np.ix_(members, members)]
        root = np.sqrt(inside.sum(axis=1) + 1e-3)
        wave = draw.standard_normal(len(members)).astype(np.float32)
        for _ in range(60):
            wave -= root * (wave @ root) / (root @ root)
            wave = wave + (inside @ (wave / root)) / root
            wave /= np.linalg.norm(wave) + 1e-12
        order = np.argsort(wave / root, kind="stable")
        left = number // 2
        cut = len(members) * left // number
        halve(members[order[:cut]], first, left)
        halve(members[order[cut:]], first + left, number - left)

    halve(np.arange(count), 0, parts)
    return found


def learn_router(sample: np.ndarray, parts: int, wanted: int) -> Router:
    """A router into ``parts`` parts from a sample of vectors, for queries that ask for ``wanted`` neighbours."""
    draw = np.random.default_rng(0)
    router = Router(draw.standard_normal((sample.shape[1], 64)) * 2, np.zeros((sample.shape[1] + 65, parts)))
    if parts == 1:
        return router
    tested = np.arange(len(sample)) % TESTED == 0
    known, asked = sample[~tested], sample[tested]
    scores = known @ known.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argpartition(-scores, GRAPH_NEIGHBOURS, axis=1)[:, :GRAPH_NEIGHBOURS]
    part = balanced_parts(near, parts)
    # Half the aim is a vector's own part, half the parts of its neighbours.
    aim = np.eye(parts)[part] / 2 + np.eye(parts)[part[near]].mean(axis=1) / 2
    router.learn(known, aim)
    filed = router.chances(known).argmax(axis=1)
    best = np.argpartition(-(asked @ known.T), wanted, axis=1)[:, :wanted]
    order = np.argsort(-router.chances(asked), axis=1).argsort(axis=1)
    reached = np.sort(np.take_along_axis(order, filed[best], axis=1).ravel())
    router.probes = int(reached[min(len(reached) - 1, int(RECALL * len(reached)))]) + 1
    return router


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1 if len(vectors) else 1)


def _best(query: np.ndarray, own: int, least: float, scores: np.ndarray, ids: np.ndarray, vectors: np.ndarray, slack: float,
          wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of the ``wanted`` nearest vectors with a score of ``least`` or more, ties by id.

    ``scores`` comes from a matrix product, whose sums depend on the matrix; those near the limit are summed again one way.
    """
    scores[ids == own] = -np.inf
    if len(scores) > wanted:
        least = max(least, np.partition(scores, len(scores) - wanted)[len(scores) - wanted] - slack)
    at = np.flatnonzero((scores >= least - slack) & (scores > -np.inf))
    exact = (vectors[at] * query).sum(axis=1)
    order = np.lexsort((ids[at], -exact))[:wanted]
    order = order[exact[order] >= least - slack]
    return at[order], exact[order]


def _rank(found: pd.DataFrame, asked: pd.DataFrame, wanted: int) -> pd.DataFrame:
    """The nearest of ``found`` (vec_id, vector) for each of ``asked`` (asked_vec_id, asked_vector, asked_least)."""
    results = [pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})]
    if not len(found) or not len(asked):
        return results[0]
    ids, vectors = found["vec_id"].to_numpy(), np.stack(found["vector"]).astype(np.float64)
    longest = np.linalg.norm(vectors, axis=1).max()
    for start in range(0, len(asked), 256):
        some = asked.iloc[start:start + 256]
        queries = np.stack(some["asked_vector"]).astype(np.float64)
        for query, own, least, scores in zip(queries, some["asked_vec_id"], some["asked_least"], queries @ vectors.T):
            at, exact = _best(query, own, least, scores, ids, vectors, SLACK * longest * np.linalg.norm(query), wanted)
            results.append(pd.DataFrame({"query_id": own, "vec_id": ids[at], "score": exact}))
    return pd.concat(results[1:])


def _searched(filed: DataFrame, sizes: dict[int, int], asking: int, share: float, wanted: int) -> DataFrame:
    """(query_id, vec_id, score): the nearest vectors of each part that a query is sent to, among a share of the rows."""
    # Large parts are dealt to blocks and queries to groups; each block meets each group in one task.
    blocks = F.create_map(*[F.lit(x) for p, n in sizes.items() for x in (p, max(1, -(-int(n * share) // BLOCK)))])
    groups = max(1, -(-asking // GROUP))
    dealt = F.abs(F.xxhash64("vec_id") % 1_000_003)
    left = (filed.where(F.pmod(F.xxhash64("vec_id", F.lit("share")), F.lit(1 << 20)) < int(share * (1 << 20)))
                 .withColumn("part", F.col("parts")[0]).withColumn("block", dealt % blocks[F.col("part")])
                 .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
                 .select("part", "block", "group", "vec_id", "vector"))
    right = (filed.where("asks").withColumn("group", (dealt % groups).cast("int")).withColumn("part", F.explode("parts"))
                  .where(blocks[F.col("part")] > 0)
                  .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks[F.col("part")].cast("long") - 1)))
                  .select(*[F.col(c).alias(f"asked_{c}") for c in ("part", "block", "group", "vec_id", "vector", "least")]))
    return left.groupBy("part", "block", "group").cogroup(
        right.groupBy("asked_part", "asked_block", "asked_group")).applyInPandas(
        lambda found, asked: _rank(found, asked, wanted), "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, is_query: Column, wanted: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` (vec_id, embedding) where ``is_query`` holds, the
    ``wanted`` nearest other rows found, by inner product, ties to the smaller id.

    Vectors that are null, zero or hold null or non-finite components take no part, nor do rows with a null
    id or another length than most. If the routed parts hold too few vectors, queries go to all parts.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    lengths = rows.groupBy(F.size("vector").alias("n")).agg(
        F.count("*").alias("rows"), F.sum(F.col("asks").cast("long")).alias("asks")).orderBy(F.desc("rows"), "n").first()
    length, total, asking = lengths or (0, 0, 0)
    rows = rows.where(F.size("vector") == length)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector").toPandas()
    known = np.stack(sample["vector"]).astype(np.float64) if total else np.zeros((0, 1))
    parts = max(1, min(MOST_PARTS, total // PART_ROWS, len(sample) // 64))
    router = learn_router(known, parts, wanted) if total else None

    @F.arrow_udf("array<int>")
    def likeliest(batch: pa.Array) -> pa.Array:
        order = np.argsort(-router.chances(_matrix(batch)), axis=1, kind="stable")[:, :router.probes]
        return pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))

    shares = [1.0]
    while total * shares[0] / GROWTH > SAMPLE:
        shares.insert(0, shares[0] / GROWTH)
    first = sample.head(int(total * shares[0] / GROWTH))

    @F.arrow_udf("double")
    def least_of_first(ids: pa.Array, queries: pa.Array) -> pa.Array:
        """The score of a query's last best among the first share, or minus infinity if they are too few; null for null."""
        asked = pd.DataFrame({"asked_vec_id": ids.filter(queries.is_valid()).to_numpy(), "asked_vector": list(_matrix(queries.drop_null())),
                              "asked_least": -np.inf})
        best = _rank(first, asked, wanted).groupby("query_id")["score"].agg(["min", "size"])
        least = best["min"].where(best["size"] == wanted).reindex(asked["asked_vec_id"]).fillna(-np.inf).to_numpy()
        found = np.full(len(ids), np.nan)
        found[queries.is_valid().to_numpy(zero_copy_only=False)] = least
        return pa.array(found, from_pandas=True)

    filed = stored(rows.withColumn("parts", likeliest("vector")).withColumn(
        "least", least_of_first("vec_id", F.when(F.col("asks"), F.col("vector")))), "filed-vectors")
    sizes = {r["part"]: r["count"] for r in filed.groupBy(F.col("parts")[0].alias("part")).count().collect()}
    if not sizes:
        sizes = {0: 0}
    if router and sum(sorted([sizes.get(p, 0) for p in range(parts)])[:router.probes]) <= wanted:
        filed = filed.withColumn("parts", F.concat(F.slice("parts", 1, 1), F.array_except(
            F.lit(list(range(parts))), F.slice("parts", 1, 1))))
    for share in shares[:-1]:
        best = _top(_searched(filed, sizes, asking, share, wanted), wanted).groupBy("query_id").agg(
            F.min("score").alias("found"), F.count("*").alias("number"))
        closer = F.when(F.col("number") == wanted, F.greatest("least", "found")).otherwise(F.col("least"))
        filed = stored(filed.join(best, F.col("vec_id") == F.col("query_id"), "left").withColumn("least", closer)
                            .drop("query_id", "found", "number"), "filed-vectors")
    return _top(_searched(filed, sizes, asking, 1.0, wanted), wanted).select("query_id", "rank", "vec_id", "score")


def _top(ranked: DataFrame, wanted: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
