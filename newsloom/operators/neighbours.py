"""Nearest other articles for every article: a join of vector blocks, pruned by cosine bounds.

Vectors are grouped around centroids and cut into blocks of bounded size. Inside its
own block each vector finds ``k`` neighbours, the worst of which is a floor for its
final ones. The angle between two centroids, less the radii of their groups, bounds
the cosine between any two of their members, so only blocks whose bound reaches a
floor meet. A block is one row, and blocks meet where they are read from storage, so
no vector is shuffled for it, however many blocks meet. A task keeps only the best
neighbours over all of its blocks. Nothing but centroids and their radii passes
through the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.vectors import DIM, cosine_block, local_top_k, matrix, unit_rows
from newsloom.operators.ivf import ANGLE_MARGIN, MAX_SAMPLE, ZERO_CLUSTER, fit_centroids
from newsloom.operators.similarity import _best_hits, rank_hits
from newsloom.sources.tables import output_dir, write_table

#: Vectors of one block; two blocks at a time meet in a task.
BLOCK = 2048
#: Centroids are fitted on at most ``MAX_SAMPLE`` vectors; larger groups are cut into more blocks.
MAX_CENTROIDS = 1024

#: A cosine computed in blocks of another shape may differ by this much.
_ROUNDING = 1e-11
_BLOCK = "cluster int, part int, floor double, ids array<bigint>, floors array<double>, vectors array<float>"


def _members(candidates: DataFrame, centroids: np.ndarray, dim: int) -> DataFrame:
    """``cluster, article_id, embedding, angle`` of every candidate: its nearest centroid and the angle to it."""
    shared = candidates.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                unit = unit_rows(matrix(batch, "embedding", dim))
                cosines = unit @ shared.value.T
                nearest = cosines.argmax(axis=1)
                angle = np.arccos(np.clip(cosines[np.arange(len(nearest)), nearest], -1, 1))
                nearest = np.where(unit.any(axis=1), nearest, ZERO_CLUSTER).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(nearest), *batch.columns, pa.array(angle)],
                                                 names=["cluster", "article_id", "embedding", "angle"])

    return candidates.select("article_id", "embedding").mapInArrow(
        assign, "cluster int, article_id bigint, embedding array<float>, angle double")


def _one_batch(rows: pa.Table) -> pa.RecordBatch:
    return rows.combine_chunks().to_batches()[0]


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _packed(members: DataFrame, k: int, dim: int) -> DataFrame:
    """One row for each block, with its ids, its vectors end to end and their ``floors``.

    A vector's floor is its ``k``-th best cosine inside the block (-2 with fewer others); ``floor`` is the least.
    """
    def pack(rows: pa.Table) -> pa.Table:
        batch = _one_batch(rows)
        vectors = matrix(batch, "embedding", dim)
        scores = cosine_block(vectors, vectors)
        np.fill_diagonal(scores, -2)
        floors = np.partition(scores, -k, axis=1)[:, -k] if len(scores) > k else np.full(len(scores), -2.0)
        return pa.table([batch.column("cluster")[:1], batch.column("part")[:1], pa.array([floors.min()]),
                         _one_list(batch.column("article_id")), _one_list(pa.array(floors)),
                         _one_list(batch.column("embedding").flatten())],
                        names=["cluster", "part", "floor", "ids", "floors", "vectors"])

    return members.groupBy("cluster", "part").applyInArrow(pack, _BLOCK)


def block_pairs(blocks: DataFrame, centroids: np.ndarray, groups: dict[int, tuple[float, int]]) -> DataFrame:
    """``a, b`` (each ``cluster, part``) for all blocks that may hold neighbours of each other, themselves included.

    ``groups`` gives the radius and number of blocks of each cluster.
    """
    ids = np.array(sorted(groups))
    radius, parts = np.array([groups[c] for c in ids]).reshape(-1, 2).T
    parts = parts.astype(int)
    apart = np.arccos(np.clip(centroids @ centroids.T, -1, 1))
    shared = blocks.sparkSession.sparkContext.broadcast((ids, radius, parts, apart))

    def partners(batches):
        ids, radius, parts, apart = shared.value
        at = {c: i for i, c in enumerate(ids)}
        for batch in batches:
            for cluster, part, floor in zip(*(c.to_pylist() for c in batch.columns)):
                if cluster == ZERO_CLUSTER:
                    bound = np.zeros(len(ids))
                else:
                    gap = apart[cluster, ids] - radius[at[cluster]] - radius - 2 * ANGLE_MARGIN
                    # All-zero vectors score 0 with everything.
                    bound = np.where(ids == ZERO_CLUSTER, 0.0, np.cos(np.maximum(gap, 0)))
                near = np.flatnonzero((bound >= floor - 1e-9) | (ids == cluster))
                own = cluster, part
                others = [(int(ids[i]), p) for i in near for p in range(parts[i])]
                rows = [sorted((own, other)) for other in others]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([dict(zip(("cluster", "part"), r[i])) for r in rows], pa.struct([("cluster", pa.int32()), ("part", pa.int32())]))
                     for i in (0, 1)], names=["a", "b"])

    kind = "struct<cluster: int, part: int>"
    return (blocks.groupBy("cluster", "part").agg(F.min("floor").alias("floor"))
            .mapInArrow(partners, f"a {kind}, b {kind}").distinct())


def nearest_others(candidates: DataFrame, k: int = 5, dim: int = DIM, block: int = BLOCK) -> DataFrame:
    """The ``k`` most similar other candidates of each: ``article_id, rank, neighbour_id, score``.

    ``candidates`` holds each ``article_id`` once. Scores are cosines, 0 for an
    all-zero vector; ties go to the smaller ``neighbour_id``. The result is exact
    whatever the centroids; they only decide how many blocks must meet.
    """
    spark = candidates.sparkSession
    candidates = write_table(candidates.select("article_id", "embedding"), output_dir(spark, "neighbour_candidates"))
    total = candidates.count()
    sample = candidates.sample(min(1.0, 2 * MAX_SAMPLE / max(total, 1)), seed=0).limit(MAX_SAMPLE).toArrow()
    vectors = matrix(_one_batch(sample), "embedding", dim) if len(sample) else np.zeros((0, dim))
    if not vectors.any():
        vectors = np.ones((1, dim))
    centroids = fit_centroids(vectors, min(MAX_CENTROIDS, -(-total // block)))

    members = write_table(_members(candidates, centroids, dim), output_dir(spark, "neighbour_clusters"))
    groups = {r.cluster: (r.radius, -(-r.n // block))
              for r in members.groupBy("cluster").agg(F.max("angle").alias("radius"), F.count("*").alias("n")).collect()}
    parts = spark.createDataFrame([(c, n) for c, (_, n) in groups.items()], "cluster int, parts int")
    blocks = members.join(F.broadcast(parts), "cluster").select(
        "cluster", F.pmod(F.xxhash64("article_id"), "parts").cast("int").alias("part"), "article_id", "embedding")
    blocks = write_table(_packed(blocks, k, dim), output_dir(spark, "neighbour_blocks"))

    pairs = block_pairs(blocks, centroids, groups)
    partners = pairs.groupBy("a").agg(F.collect_list("b").alias("partners"))
    left = blocks.join(partners, F.struct("cluster", "part") == F.col("a")).select(
        "a", "partners", *[F.col(c).alias(f"own_{c}") for c in ("ids", "floors", "vectors")])
    right = blocks.select(F.struct("cluster", "part").alias("b"), "ids", "floors", "vectors")

    def meet(batches):
        best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for batch in batches:
            same, *columns = batch.columns
            for row in range(batch.num_rows):
                ids, floor, vectors, other_ids, other_floor, others = (c[row].values.to_numpy(zero_copy_only=False) for c in columns)
                scores = cosine_block(*(v.astype(np.float64).reshape(-1, dim) for v in (vectors, others)))
                if same[row].as_py():
                    np.fill_diagonal(scores, -2)
                found = [best]
                for own, least, other, table in ((ids, floor, other_ids, scores.T), (other_ids, other_floor, ids, scores))[:1 if same[row].as_py() else 2]:
                    for j, at in local_top_k(table, other, k):
                        at = at[(table[at, j] >= least[j] - _ROUNDING) & (table[at, j] > -2)]
                        found.append((np.full(len(at), own[j]), other[at], table[at, j]))
                best = _best_hits(*(np.concatenate(c) for c in zip(*found)), k)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], names=["article_id", "neighbour_id", "score"])

    hits = (left.join(right, F.array_contains("partners", F.col("b")))
            .select((F.col("a") == F.col("b")).alias("same"), "own_ids", "own_floors", "own_vectors", "ids", "floors", "vectors")
            .mapInArrow(meet, "article_id bigint, neighbour_id bigint, score double"))
    return rank_hits(hits, k, "article_id", "neighbour_id")
