"""Nearest vectors by cosine through a hierarchical k-means tree, searched best bin first.

The tree is fitted on a bounded sample of directions; every vector is then filed
under the leaf that it reaches. A query keeps the tree's branches in a priority
queue and opens the nearest one next, so leaves come up in order of promise. How
many are visited is calibrated: for some of the queries the true neighbours are
found by brute force, and visits are widened until the leaves hold the wanted
share of them. Vectors in visited leaves are compared exactly.

Equal vectors are filed once with their smallest ids, which are all that a
result can name, so a vector that fills a third of the table costs one entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from adcast.llm.common import read_table
from adcast.session import materialize

#: Vectors, about, that the tree is fitted on; a node splits into BRANCHES while it has more than LEAF_SAMPLE of them.
FIT_ROWS, BRANCHES, LEAF_SAMPLE, ROUNDS = 20_000, 16, 256, 12
#: Queries, about, whose true neighbours are found by brute force, and the share of those that visited leaves must hold.
CALIBRATION_QUERIES, RECALL = 200, 0.97
#: Vectors and queries of one leaf that are compared in one go.
BLOCK_ROWS, BLOCK_QUERIES = 2048, 512


class Tree(NamedTuple):
    """Nodes by number, the root first."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: list[int]  # number of the leaf, -1 for inner nodes


def _directions(vectors) -> np.ndarray:
    rows = np.stack(list(vectors)).astype(np.float64)
    return rows / np.linalg.norm(rows / np.abs(rows).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(rows).max(1, keepdims=True)


def _clusters(points: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(ROUNDS):
        own = (points @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
        centres = np.stack([points[own == c].mean(0) for c in np.unique(own)])
    return centres, (points @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)


def fit_tree(points: np.ndarray, seed: int = 0) -> Tree:
    """A tree over unit vectors."""
    rng, centres, children, leaf = np.random.default_rng(seed), [points.mean(0)], [[]], [-1]
    waiting, leaves = [(0, points)], 0
    while waiting:
        node, own = waiting.pop()
        middles, part = _clusters(own, BRANCHES, rng) if len(own) > max(LEAF_SAMPLE, BRANCHES) else (own[:1], None)
        if len(middles) < 2:
            leaf[node], leaves = leaves, leaves + 1
            continue
        for c, middle in enumerate(middles):
            children[node].append(len(centres))
            waiting.append((len(centres), own[part == c]))
            centres.append(middle)
            children.append([])
            leaf.append(-1)
            if not (part == c).any():
                waiting.pop()
                leaf[-1], leaves = leaves, leaves + 1
    return Tree(np.stack(centres), children, leaf)


def leaves_of(points: np.ndarray, tree: Tree) -> np.ndarray:
    """The leaf that each unit vector reaches by the nearest child at every node."""
    at, half = np.zeros(len(points), int), (tree.centres ** 2).sum(1) / 2
    inner = np.array([bool(c) for c in tree.children])
    while inner[at].any():
        for node in np.unique(at[inner[at]]):
            own, below = np.flatnonzero(at == node), np.array(tree.children[node])
            at[own] = below[(points[own] @ tree.centres[below].T - half[below]).argmax(1)]
    return np.array(tree.leaf)[at]


def best_leaves(point: np.ndarray, tree: Tree) -> Iterator[int]:
    """All leaves, those of the most promising branches first."""
    far = ((tree.centres - point) ** 2).sum(1).tolist()
    queue = [(0.0, 0)]
    while queue:
        _, node = heappop(queue)
        if tree.leaf[node] >= 0:
            yield tree.leaf[node]
        for child in tree.children[node]:
            heappush(queue, (far[child], child))


def _nearest(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` ids for each query among ``vectors`` (vector, ids), exactly."""
    q, v = _directions(queries["vector"]), _directions(vectors["vector"])
    rough, rows = q @ v.T, []
    some = min(k + 1, len(v))
    for i, own in enumerate(queries["id"]):
        least = np.partition(rough[i], -some)[-some] - 1e-12
        near = np.flatnonzero(rough[i] >= least)
        exact = (v[near] * q[i]).sum(1)  # the same sum for the same vector, wherever it stands in a block
        found = sorted((-s, int(x), j) for s, j in zip(exact.tolist(), near.tolist()) for x in vectors["ids"].iat[j] if x != own)
        rows += [(own, x, max(-1.0, min(1.0, -s)), j) for s, x, j in found[:k]]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score", "row"])


def _best(found: DataFrame, k: int) -> DataFrame:
    ranked = found.withColumn("rank", F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"))
    return ranked.where(F.col("rank") <= k)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector): one row for each id that has a vector with a direction."""
    return (rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where("id is not null and vector is not null")
            .where("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x != 0)")
            .groupBy("id").agg(F.min("vector").alias("vector")))


def distinct_vectors(rows: DataFrame, id_col: str, vector_col: str, k: int) -> DataFrame:
    """(vector, ids): each different vector with its ``k`` + 1 smallest ids."""
    one = usable_vectors(rows, id_col, vector_col)
    ranked = one.withColumn("n", F.expr("row_number() OVER (PARTITION BY vector ORDER BY id)")).where(F.col("n") <= k + 1)
    return ranked.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))


def nearest(rows: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each of ``queries``, rows of the same form as ``rows``.

    ``score`` is the cosine in double precision; ties go to the smaller id. A
    query's own id is no candidate. Rows without an id, and vectors that are
    null, zero or hold null or non-finite numbers, take no part; of several rows
    with one id, that with the smallest vector counts. All vectors must have the
    same length. Other columns are ignored.
    """
    spark = rows.sparkSession
    vectors = materialize(distinct_vectors(rows, id_col, vector_col, k), spark, "distinct-vectors")
    asked = materialize(usable_vectors(queries, id_col, vector_col), spark, "queries")
    n, n_asked = vectors.count(), asked.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not n or not n_asked:
        return spark.createDataFrame([], schema)

    def sample(df: DataFrame, by: str, size: int, total: int) -> pd.DataFrame:
        chance = F.pmod(F.xxhash64(by, F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
        some = df.where(chance < size / total).toPandas()
        return some if len(some) else df.limit(1).toPandas()

    tree = fit_tree(_directions(sample(vectors.select("vector"), "vector", FIT_ROWS, n)["vector"]))
    shared = spark.sparkContext.broadcast(tree)

    @F.pandas_udf(IntegerType())
    def leaf_of(vector: pd.Series) -> pd.Series:
        return pd.Series(leaves_of(_directions(vector), shared.value))

    index = materialize(vectors.withColumn("leaf", leaf_of("vector")), spark, "vector-index")
    sizes = {r.leaf: (r.rows, r.ids) for r in index.groupBy("leaf").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.size("ids")).alias("ids")).collect()}
    visits = _calibrated_visits(index, sample(asked, "id", CALIBRATION_QUERIES, n_asked), tree, k, recall)

    @F.pandas_udf(ArrayType(IntegerType()))
    def visited(vector: pd.Series) -> pd.Series:
        def some(point: np.ndarray) -> list[int]:
            leaves, ids = [], 0
            for leaf in best_leaves(point, shared.value):
                if len(leaves) >= visits and ids > k:
                    break
                if leaf in sizes:
                    leaves.append(leaf)
                    ids += sizes[leaf][1]
            return leaves
        return pd.Series([some(p) for p in _directions(vector)])

    def blocks(df: DataFrame, counts: dict[int, int], size: int, *columns: str) -> DataFrame:
        """Lists of at most about ``size`` rows of one leaf."""
        number = F.create_map(*[F.lit(x) for leaf, c in counts.items() for x in (leaf, -(-c // size))])[F.col("leaf")]
        return (df.groupBy("leaf", F.pmod(F.xxhash64("vector", columns[0]), number).alias("block"))
                .agg(F.collect_list(F.struct("vector", *columns)).alias("rows")).drop("block"))

    wanted = materialize(asked.withColumn("leaf", F.explode(visited("vector"))), spark, "leaf-visits")
    by_leaf = {r.leaf: r["count"] for r in wanted.groupBy("leaf").count().collect()}
    pairs = (blocks(index, {leaf: c for leaf, (c, _) in sizes.items()}, BLOCK_ROWS, "ids").withColumnRenamed("rows", "vectors")
             .join(blocks(wanted, by_leaf, BLOCK_QUERIES, "id").withColumnRenamed("rows", "queries"), "leaf"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for v, q in zip(batch["vectors"], batch["queries"]):
                yield _nearest(pd.DataFrame(list(q)), pd.DataFrame(list(v)), k).drop(columns="row")

    found = pairs.select("vectors", "queries").mapInPandas(compare, "query_id long, vec_id long, score double")
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def _calibrated_visits(index: DataFrame, queries: pd.DataFrame, tree: Tree, k: int, recall: float) -> int:
    """How many leaves must be visited so that they hold ``recall`` of the queries' true neighbours."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _nearest(queries, batch, k)
            yield found.assign(leaf=batch["leaf"].to_numpy()[found["row"].to_numpy(int)]).drop(columns="row")

    true = _best(index.mapInPandas(scan, "query_id long, vec_id long, score double, leaf int"), k).select("query_id", "leaf").toPandas()
    points, needed = dict(zip(queries["id"], _directions(queries["vector"]))), []
    for query, leaves in true.groupby("query_id")["leaf"]:
        place = {leaf: i for i, leaf in enumerate(best_leaves(points[query], tree), 1)}
        needed += [place[leaf] for leaf in leaves]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of every ``every``-th one, a standing sample to watch how the space is filled."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest(rows, rows.where(F.col("vec_id") % every == 0))
