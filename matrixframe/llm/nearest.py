"""Nearest vectors by inner product, through a tree of k-means clusters.

The tree is fitted on a bounded sample and sorts every vector into a leaf. A query goes down the tree best
bin first: a priority queue holds the branches not taken yet, and the one whose centre has the largest inner product with
the query is opened next. How many leaves it must visit is measured: for some queries the true neighbours are sought among all
vectors, and visits are widened until the leaves visited hold the wanted share of them.

Equal vectors are folded into one first, so neither a vector that very many rows hold nor queries for it cost more than one.
Spark deals branches of the tree to tasks, as large as a task can hold; a larger leaf goes to several. The queries for a branch, each with
the leaves that it visits there, stream past and leave with their nearest rows among all of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matrixframe.llm.samples import about
from matrixframe.session import stage_table
from matrixframe.sources.tables import read_table

#: The tree is fitted on vectors with about so many numbers in total, and so many vectors for each leaf at least.
SAMPLE_NUMBERS, SAMPLE_PER_LEAF = 2_000_000, 32
#: Rows that a leaf should have, and branches of a node.
LEAF_ROWS, BRANCHES = 1000, 8
#: Visits are widened until this share of the true neighbours of so many queries is found.
RECALL, CALIBRATION_QUERIES = 0.95, 300
#: Numbers that a task holds at once.
BLOCK_NUMBERS = 2_000_000
#: Queries compared at once with what a task holds.
QUERIES_AT_ONCE = 64


@dataclass
class Tree:
    """Nodes as centres and what lies behind each: another node, or leaf k as ``-1 - k``."""

    centres: list[np.ndarray] = field(default_factory=list)
    behind: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest centre at every node."""
        at = np.full(len(vectors), 0 if self.centres else -1)
        for node, (centres, behind) in enumerate(zip(self.centres, self.behind)):  # a node comes before those behind it
            here = np.flatnonzero(at == node)
            at[here] = np.array(behind)[_nearest(vectors[here], centres)]
        return -1 - at

    def visits(self, vectors: np.ndarray, leaves: int, rows: np.ndarray, least_rows: int) -> list[list[int]]:
        """For each query, the leaves in the order visited: so many, and more until they have ``least_rows`` rows."""
        if not self.centres:
            return [[0]] * len(vectors)
        nearness = [(vectors @ c.T).tolist() for c in self.centres]
        found = []
        for q in range(len(vectors)):
            queue, order, seen = [(0.0, 0)], [], 0
            while queue and (len(order) < leaves or seen < least_rows):
                _, node = heappop(queue)
                if node < 0:
                    order.append(-1 - node)
                    seen += rows[-1 - node]
                else:
                    for near, behind in zip(nearness[node][q], self.behind[node]):
                        heappush(queue, (-near, behind))
            found.append(order)
        return found


    def branches(self, rows: np.ndarray, most: int) -> np.ndarray:
        """For each leaf, the number of its branch: the largest part of the tree with no more than ``most`` rows, or the leaf alone."""
        def leaves(node: int) -> list[int]:
            return [-1 - node] if node < 0 else [leaf for b in self.behind[node] for leaf in leaves(b)]

        branch, number, open_ = np.zeros(max(self.leaves, 1), np.int64), 0, [0 if self.centres else -1]
        while open_:
            node = open_.pop()
            own = leaves(node)
            if len(own) == 1 or rows[own].sum() <= most:
                branch[own] = number
                number += 1
            else:
                open_ += self.behind[node]
        return branch


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres**2).sum(1) / 2).argmax(1)


def fit_tree(sample: np.ndarray, leaves: int) -> Tree:
    """A tree with about so many leaves, each for about as many vectors of the sample."""
    tree, random = Tree(), np.random.default_rng(0)

    def grow(vectors: np.ndarray, leaves: int) -> int:
        k = min(BRANCHES, leaves)
        if k > 1:
            centres = vectors[random.choice(len(vectors), k, replace=False)]
            for _ in range(10):
                own = _nearest(vectors, centres)
                centres = np.stack([vectors[own == c].mean(0) if (own == c).any() else centres[c] for c in range(k)])
            own = _nearest(vectors, centres)
            sizes = np.bincount(own, minlength=k)
            if sizes.max() < len(vectors):
                node = len(tree.centres)
                tree.centres.append(centres)
                tree.behind.append([])
                tree.behind[node] += [grow(vectors[own == c], round(leaves * sizes[c] / len(vectors))) for c in range(k)]
                return node
        tree.leaves += 1
        return -tree.leaves

    grow(sample, min(leaves, len(sample) // SAMPLE_PER_LEAF))
    return tree


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Where the k largest scores stand, largest first, equal ones by smaller id."""
    chosen = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))][:k]


def _points(vectors: DataFrame, k: int) -> DataFrame:
    """Distinct vectors ``(point, vector, ids)``, each with the k smallest ids that have it."""
    by_id = Window.partitionBy("point").orderBy("id")
    return (
        vectors.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k)
        .groupBy("point").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids"))
    )


def _true_leaves(points: DataFrame, queries: np.ndarray, k: int) -> list[list[int]]:
    """The leaves of the k nearest points of each query, from comparing it with all points."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, leaves = queries @ _matrix(batch.column("vector")).T, batch.column("leaf").to_numpy()
            best = [_best(s, leaves, k) for s in scores]
            query = np.repeat(np.arange(len(best)), [len(b) for b in best])
            at = np.concatenate(best) if best else np.zeros(0, np.int64)
            yield pa.record_batch([pa.array(query, pa.int32()), pa.array(scores[query, at]), pa.array(leaves[at], pa.int32())], ["query", "score", "leaf"])

    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "leaf")
    found = (
        points.select("vector", "leaf").mapInArrow(rows, "query int, score double, leaf int")
        .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k).groupBy("query").agg(F.collect_list("leaf").alias("leaves"))
    )
    return [row.leaves for row in found.orderBy("query").collect()]


def _visits_needed(tree: Tree, queries: np.ndarray, truth: list[list[int]], rows: np.ndarray) -> int:
    """The fewest leaves to visit for ``RECALL`` of the true neighbours."""
    order = tree.visits(queries, tree.leaves, rows, 0)
    needed = sorted(place.index(leaf) + 1 for place, leaves in zip(order, truth) for leaf in leaves)
    return needed[min(len(needed) - 1, int(np.ceil(RECALL * len(needed))))] if needed else 1


def _searched(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(point, score, id)``: the k rows nearest to each query in the leaves that it visits, by block of a branch."""

    def answers(queries: pa.RecordBatch, leaf: np.ndarray, vectors: np.ndarray, ids: list[list[int]]) -> pa.RecordBatch:
        asked, visits = _matrix(queries.column("vector")), queries.column("visits").to_pylist()
        cuts = [0, *(np.flatnonzero(np.diff(leaf)) + 1).tolist(), len(leaf)]
        first, found = np.array([i[0] for i in ids]), []
        scores = np.full((len(asked), len(vectors)), -np.inf)
        for a, b in zip(cuts[:-1], cuts[1:]):
            here = [q for q, order in enumerate(visits) if leaf[a] in order]
            scores[here, a:b] = asked[here] @ vectors[a:b].T
        for q, s in enumerate(scores):
            near = sorted((-s[p], i) for p in _best(s, first, k) if s[p] > -np.inf for i in ids[p])
            found += [(q, -less, i) for less, i in near[:k]]
        return pa.record_batch(
            [queries.column("point").take(pa.array([f[0] for f in found], pa.int32())), pa.array([f[1] for f in found], pa.float64()),
             pa.array([f[2] for f in found], pa.int64())], ["point", "score", "id"],
        )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("branch", "block", "asks")], 1)
            cuts = (np.flatnonzero((np.diff(keys, axis=0) != 0).any(1)) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(keys)] if len(keys) else []):
                piece, (*own, asks) = batch.slice(a, b - a), keys[a].tolist()
                if own != block:
                    block, held = own, []
                if not asks:
                    held.append((piece.column("leaf").to_numpy(), _matrix(piece.column("vector")), piece.column("ids").to_pylist()))
                elif held:
                    leaf, vectors, ids = zip(*held)
                    held = [(np.concatenate(leaf), np.concatenate(vectors), [i for part in ids for i in part])]
                    for at in range(0, len(piece), QUERIES_AT_ONCE):
                        yield answers(piece.slice(at, QUERIES_AT_ONCE), *held[0])

    none = lambda kind: F.lit(None).cast(kind)
    both = points.select("branch", "block", F.lit(False).alias("asks"), "leaf", "point", "vector", "ids", none("array<int>").alias("visits")).unionByName(
        queries.select("branch", "block", F.lit(True).alias("asks"), none("int").alias("leaf"), "point", "vector", none("array<long>").alias("ids"), "visits")
    )
    dealt = both.repartition("branch", "block").sortWithinPartitions("branch", "block", "asks", "leaf")
    return dealt.mapInArrow(rows, "point binary, score double, id long")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: the k rows nearest to each row for which ``is_query`` holds.

    Nearness is the inner product in double precision, largest first; equal ones go by smaller id. Rows with the query's
    own id are left out. Fewer than k rows are found only if there are no more. Rows without an id and vectors that are null,
    empty, zero or not finite throughout take no part; shorter vectors count as filled up with zeros. On average ``RECALL`` of the
    true neighbours are found.
    """
    vector = F.col(vector_col)
    kind = vectors.select(vector).schema[0].dataType.elementType.simpleString()
    kind = kind if kind in ("float", "double") else "double"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.cast(f"array<{kind}>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = rows.where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast(kind), F.lit(size) - F.size("vector")))
    # -0 becomes 0, so that equal vectors have equal bytes.
    filled = F.transform(filled, lambda x: x + F.lit(0).cast(kind))
    key = F.unhex(F.md5(F.concat_ws(",", F.transform("vector", lambda x: x.cast("string")))))
    rows = stage_table(rows.withColumn("vector", filled).withColumn("point", key), "vectors")

    points = stage_table(_points(rows.drop("asks"), k + 1), "distinct-vectors")
    count = points.count()
    sample = _matrix(about(points, F.col("point"), SAMPLE_NUMBERS // size, count).orderBy("point").select("vector").toArrow().column("vector").combine_chunks())
    tree = fit_tree(sample, count // LEAF_ROWS)

    def with_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaf_of(_matrix(batch.column("vector"))), pa.int32()))

    points = stage_table(points.mapInArrow(with_leaf, f"point binary, vector array<{kind}>, ids array<long>, leaf int"), "tree-leaves")
    counts = np.zeros(max(tree.leaves, 1), np.int64)
    for row in points.groupBy("leaf").count().collect():
        counts[row.leaf] = row["count"]
    branch = tree.branches(counts, BLOCK_NUMBERS // size)
    blocks = np.maximum(1, -(-np.bincount(branch, counts).astype(np.int64) * size // BLOCK_NUMBERS))

    asked = rows.where("asks").select("point", F.col("id").alias("query_id"))
    queries = stage_table(points.select("point", "vector").join(asked.select("point").distinct(), "point"), "queries")
    some = about(queries, F.col("point"), CALIBRATION_QUERIES, queries.count()).orderBy("point").select("vector").toArrow().column("vector")
    some = _matrix(some.combine_chunks())
    leaves = _visits_needed(tree, some, _true_leaves(points, some, k), counts) if len(some) and tree.leaves > 1 else 1

    def with_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for q, order in enumerate(tree.visits(_matrix(batch.column("vector")), leaves, counts, k + 1)):
                by_branch: dict[int, list[int]] = {}
                for leaf in order:
                    by_branch.setdefault(int(branch[leaf]), []).append(leaf)
                found += [(q, b, block, visits) for b, visits in by_branch.items() for block in range(blocks[b])]
            own, to, block = (pa.array([f[c] for f in found], pa.int32()) for c in range(3))
            yield pa.record_batch(
                [batch.column("point").take(own), batch.column("vector").take(own), to, block, pa.array([f[3] for f in found], pa.list_(pa.int32()))],
                ["point", "vector", "branch", "block", "visits"],
            )

    at_leaf = lambda values, leaf: F.element_at(F.lit(values.tolist()).cast("array<int>"), leaf + 1)
    dealt = points.withColumn("branch", at_leaf(branch, F.col("leaf"))).withColumn(
        "block", F.pmod(F.xxhash64("point"), at_leaf(blocks, F.col("branch"))).cast("int")
    )
    asking = queries.mapInArrow(with_visits, f"point binary, vector array<{kind}>, branch int, block int, visits array<int>")
    found = _searched(dealt, asking, k + 1)
    nearest = Window.partitionBy("point").orderBy(F.desc("score"), "id")
    answers = (
        found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
        .groupBy("point").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("less"), "id"))).alias("found"))
    )
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, k)
    return asked.join(answers, "point").select("query_id", F.posexplode(others).alias("place", "f")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("f.id").alias(id_col), (-F.col("f.less")).alias("score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings nearest to each one whose number is divisible by 20."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
