"""Approximate nearest neighbours by inner product.

Method: a forest of random-projection trees. Each tree halves the vectors
again and again by hyperplanes between two random ones; vectors near each
other mostly end in the same leaf of some tree. A query searches all trees
through one priority queue, which always opens the branch whose hyperplanes it
is least beyond in sum, until it has opened a set number of leaves. The vectors
in those leaves are ranked by their exact inner products.

How many leaves it takes depends on the vectors: few where they form clusters,
most of a tree where they lie in all directions alike. So the number is
measured. For a sample of the queries the exact neighbours are found among all
vectors, and as many leaves are opened as it takes to reach the wanted share of
them.

For vectors of unequal length one more coordinate is added that makes all
lengths equal; the largest inner product then has the smallest angle.

The trees are grown on a bounded sample and every vector is put in a leaf of
each tree. Their depth follows the number of vectors, so leaves stay small
enough for a task.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import cut_at_keys, cut_lineage, runs, shuffle_width

TREES = 4

# Trees have LEAST_DEPTH levels, or more if leaves would hold over LEAF vectors on average, or
# fewer if they would hold under LEAST_LEAF.
LEAST_DEPTH = 6
LEAF = 4096
LEAST_LEAF = 64

# Leaves that every query opens, so that small tables are searched whole.
LEAST_OPENED = 16

# Share of the true neighbours to find, and how many queries it is measured on, about.
RECALL = 0.95
PROBES = 200

# Vectors that the trees are grown on, at most about.
SAMPLE = 50_000

# Vectors of one leaf that a task ranks at once; leaves of many equal vectors are cut.
BLOCK = 20_000


def usable(vector: Column) -> Column:
    """Whether a vector takes part: no null or non-finite component, and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def grow(sample: np.ndarray, depth: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Hyperplanes of one tree, node i above nodes 2i+1 and 2i+2: normals and offsets. Each halves its sample at the median."""
    chance = np.random.default_rng(seed)
    normals, offsets = np.zeros((2**depth - 1, sample.shape[1]), np.float32), np.zeros(2**depth - 1, np.float32)
    members = {0: np.arange(len(sample))}
    for node in range(2**depth - 1):
        own = members.pop(node)
        ends = sample[chance.choice(own, 2)] if len(own) > 1 else np.zeros((2, sample.shape[1]), np.float32)
        normal = ends[0] - ends[1]
        if not np.linalg.norm(normal) > 1e-6:
            normal = chance.normal(size=sample.shape[1]).astype(np.float32)
        normals[node] = normal / np.linalg.norm(normal)
        reach = sample[own] @ normals[node]
        offsets[node] = np.median(reach) if len(own) else 0
        beyond = reach > offsets[node]
        members[2 * node + 1], members[2 * node + 2] = own[~beyond], own[beyond]
    return normals, offsets


def leaves_of(vectors: np.ndarray, tree: tuple[np.ndarray, np.ndarray], depth: int) -> np.ndarray:
    """The leaf of each vector."""
    node = np.zeros(len(vectors), np.int64)
    for _ in range(depth):
        beyond = np.einsum("ij,ij->i", vectors, tree[0][node]) > tree[1][node]
        node = 2 * node + 1 + beyond
    return node - (2**depth - 1)


def open_leaves(query: np.ndarray, forest: list, depth: int) -> Iterator[tuple[int, int]]:
    """The (tree, leaf) pairs over all trees, in the order in which a query opens them."""
    inner = 2**depth - 1
    margins = [(normals @ query - offsets).tolist() for normals, offsets in forest]
    queue = [(0.0, tree, 0) for tree in range(len(forest))]
    while queue:
        beyond, tree, node = heapq.heappop(queue)
        while node < inner:
            margin = margins[tree][node]
            near, far = (2 * node + 2, 2 * node + 1) if margin > 0 else (2 * node + 1, 2 * node + 2)
            heapq.heappush(queue, (beyond + abs(margin), tree, far))
            node = near
        yield tree, node - inner


def leaves_until(query: np.ndarray, forest: list, depth: int, wanted: np.ndarray) -> list[int]:
    """For each wanted vector, given by its leaf in every tree, how many leaves a query opens until it meets it."""
    left, met = [set(enumerate(places)) for places in wanted.tolist()], []
    for opened, place in enumerate(open_leaves(query, forest, depth), 1):
        still = [places for places in left if place not in places]
        met += [opened] * (len(left) - len(still))
        left = still
        if not left:
            break
    return met


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    chunk = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return chunk.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def as_queries(found: np.ndarray) -> np.ndarray:
    """Query vectors with zero for the coordinate that makes all lengths equal."""
    return np.column_stack([found, np.zeros(len(found), np.float32)])


def first_of_each(order: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` places of an order whose ids differ; of each id the first."""
    seen = k
    while True:
        _, first = np.unique(ids[order[:seen]], return_index=True)
        if len(first) >= k or seen >= len(order):
            return order[np.sort(first)[:k]]
        seen *= 8


def leaves_to_open(rows: DataFrame, probes: pa.Table, k: int, recall: float, forest: Broadcast, depth: int, level: Callable[[np.ndarray], np.ndarray]) -> int:
    """How many leaves a query must open to find the wanted share of its neighbours, measured on sampled queries.

    Each task compares the sampled queries with its own vectors and keeps the
    nearest, with their leaves; the nearest of all tasks are the true neighbours.
    Rows that repeat an id are one neighbour, in the leaves of the nearest.
    """
    if not len(probes):
        return len(forest.value) << depth
    queries, query_ids = as_matrix(probes.column("embedding")), probes.column("vec_id").to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0), np.zeros(0, np.int64), np.zeros((0, len(forest.value)), np.int64))] * len(queries)
        for batch in batches:
            found, ids = as_matrix(batch.column("embedding")), batch.column("vec_id").to_numpy()
            own = np.where(query_ids[:, None] == ids, -np.inf, queries.astype(np.float64) @ found.T.astype(np.float64))
            leaves = np.stack([leaves_of(level(found), tree, depth) for tree in forest.value], 1)
            for probe, (order, kept) in enumerate(zip(np.argsort(-own, 1, kind="stable"), best)):
                new = first_of_each(order, ids, k)
                scores, members, places = map(np.concatenate, zip(kept, (own[probe, new], ids[new], leaves[new])))
                top = first_of_each(np.argsort(-scores, kind="stable"), members, k)
                best[probe] = scores[top], members[top], places[top]
        probe = np.repeat(np.arange(len(queries)), [len(scores) for scores, _, _ in best])
        scores, members, places = map(np.concatenate, zip(*best))
        others = scores > -np.inf
        yield pa.RecordBatch.from_arrays([pa.array(probe[others]), pa.array(members[others]), pa.array(scores[others]), pa.array(list(places[others]), pa.list_(pa.int64()))], names=["probe", "vec_id", "score", "places"])

    near = rows.select("vec_id", "embedding").mapInArrow(compare, "probe long, vec_id long, score double, places array<long>")
    near = near.groupBy("probe", "vec_id").agg(F.max("score").alias("score"), F.max_by("places", "score").alias("places"))
    order = Window.partitionBy("probe").orderBy(F.desc("score"))
    true = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).orderBy("probe").select("probe", "places").toArrow()
    met = [count for table in runs(true.to_batches(), "probe") for count in leaves_until(as_queries(queries)[table["probe"][0].as_py()], forest.value, depth, as_matrix(table["places"]))]
    return int(np.quantile(met, recall, method="higher")) if met else 1


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = TREES, recall: float = RECALL, leaf: int = LEAF, block: int = BLOCK) -> DataFrame:
    """The ``k`` vectors found with the largest inner products for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the
    queries among them, and every other row is a candidate. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, in double
    precision on the original vectors; equal scores are ranked by ``vec_id``.
    About the share ``recall`` of the true neighbours is found.

    Rows without an id and vectors that are null, zero or hold a null or
    non-finite component take no part. All vectors must have one length. Of
    rows that repeat an id, one is returned, with its best score. An empty
    table gives no rows. Other columns are not used.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", is_query.alias("is_query")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = cut_lineage(rows.distinct())  # a row in very many copies is combined before it is shuffled
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    n, asking, longest = rows.agg(F.count("*"), F.count_if("is_query"), F.max(length)).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not asking:
        return spark.createDataFrame([], schema)
    # Rows are drawn one by one, so that an id or a vector in very many rows can't swell a sample.
    picked = rows.where(F.rand(1) < SAMPLE / n).select("embedding").toArrow()
    probes = rows.where("is_query").where(F.rand(2) < PROBES / asking).select("vec_id", "embedding").toArrow()

    def level(found: np.ndarray) -> np.ndarray:
        """Vectors with the coordinate that makes all lengths equal."""
        short = np.sqrt(np.maximum(longest - (found.astype(np.float64) ** 2).sum(1), 0))
        return np.column_stack([found, short]).astype(np.float32)

    sample = level(as_matrix(picked.column("embedding"))) if len(picked) else np.zeros((0, 1), np.float32)
    levels = lambda vectors, each: int(math.log2(max(vectors / each, 1)))
    depth = min(max(LEAST_DEPTH, levels(n, leaf)), levels(n, LEAST_LEAF), levels(len(sample), 4))
    forest = spark.sparkContext.broadcast([grow(sample, depth, seed) for seed in range(trees)])
    opened = max(LEAST_OPENED, leaves_to_open(rows, probes, k, recall, forest, depth, level))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = level(as_matrix(batch.column("embedding")))
            for tree, planes in enumerate(forest.value):
                places = pa.array((tree << 32) + leaves_of(found, planes, depth))
                yield pa.RecordBatch.from_arrays([places, *batch.select(["vec_id", "embedding"]).columns], names=["place", "vec_id", "embedding"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = as_matrix(batch.column("embedding"))
            places = [list(islice(open_leaves(query, forest.value, depth), opened)) for query in as_queries(found)]
            row = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in places]))
            place = pa.array([(tree << 32) + leaf for own in places for tree, leaf in own], pa.int64())
            yield pa.RecordBatch.from_arrays([place, *(batch.column(c).take(row) for c in ("vec_id", "embedding"))], names=["place", "vec_id", "embedding"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A key's members come before its queries, which can be many and are ranked as they come.
        for _, pieces in groupby(cut_at_keys(batches, "key"), lambda piece: piece[0]):
            members, ids = [], None
            for _, piece in pieces:
                asks = piece.column("asks")
                if not asks[0].as_py():
                    members.append(piece.filter(pc.invert(asks)))
                piece = piece.filter(asks)
                if not len(piece) or not members:
                    continue
                if ids is None:
                    table = pa.Table.from_batches(members)
                    ids, found = table.column("vec_id").to_numpy(), as_matrix(table.column("embedding")).astype(np.float64)
                    order = np.argsort(ids, kind="stable")
                    ids, found = ids[order], found[order]
                    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
                query_ids, queries = piece.column("vec_id").to_numpy(), as_matrix(piece.column("embedding")).astype(np.float64)
                for start in range(0, len(queries), 256):
                    scores = queries[start : start + 256] @ found.T
                    yield best_of(scores, query_ids[start:], queries[start:], ids, starts, found)

    def best_of(scores: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, starts: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        """The best ``k`` ids of each query; members are in order of their ids, which begin at ``starts``."""
        parts = []
        for query_id, query, score in zip(query_ids, queries, scores):
            score[ids == query_id] = -np.inf
            own = np.maximum.reduceat(score, starts) if len(starts) < len(score) else score
            least = np.partition(own, -k)[-k] if len(own) > k else -np.inf
            best = np.flatnonzero((score >= least - 1e-9 * longest) & (score > -np.inf))
            exact = (found[best] * query).sum(1)  # the same for equal vectors, wherever they stand
            order = first_of_each(np.lexsort((ids[best], -exact)), ids[best], k)
            parts.append((np.full(len(order), query_id), ids[best][order], exact[order]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names=["query_id", "vec_id", "score"])

    shape = f"place long, vec_id long, embedding {rows.schema['embedding'].dataType.simpleString()}"
    members = rows.select("vec_id", "embedding").mapInArrow(index, shape)
    asked = rows.where("is_query").select("vec_id", "embedding").mapInArrow(ask, shape)
    # A leaf of many vectors is cut into blocks, and its queries go to each block.
    crowds = F.broadcast(members.groupBy("place").count().where(F.col("count") > block).select("place", F.ceil(F.col("count") / block).alias("blocks")))
    own_block = F.pmod(F.xxhash64("vec_id", "embedding"), F.coalesce("blocks", F.lit(1)))
    every_block = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    both = (
        members.join(crowds, "place", "left").select("vec_id", "embedding", F.lit(False).alias("asks"), "place", own_block.alias("block"))
        .union(asked.join(crowds, "place", "left").select("vec_id", "embedding", F.lit(True).alias("asks"), "place", every_block.alias("block")))
        .select("vec_id", "embedding", "asks", F.xxhash64("place", "block").alias("key"))
    )
    ranked = both.repartition(shuffle_width(spark), "key").sortWithinPartitions("key", "asks").mapInArrow(rank, "query_id long, vec_id long, score double")
    best = ranked.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
