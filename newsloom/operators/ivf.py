"""Clustered vector index with exact pruning for nearest-article search.

Building the index: spherical k-means centroids are fitted on a bounded sample
of the vectors, every vector is assigned to its nearest centroid, and the index
is written partitioned by cluster together with each vector's angle to its
centroid. A cluster's radius is the largest such angle.

Searching: for a request at angle ``t`` from a centroid whose cluster has
radius ``r``, no member can have a cosine above ``cos(max(0, t - r))``. The
search first scans the few clusters with the highest bounds, which gives each
request a provisional k-th best score, then scans only the clusters whose bound
still reaches that score. Clusters are read through partition pruning, and each
cluster is multiplied only against the requests that need it. Results are exact;
the saving depends on how clustered the vectors are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.functions.vectors import DIM, MAX_BROADCAST_ROWS, cosine_block, local_top_k, matrix, slice_batches
from newsloom.operators.similarity import PAIR_SCHEMA, rank_hits, request_batches
from newsloom.sources.tables import output_dir

ZERO_CLUSTER = -1          # all-zero vectors: their cosine with anything is 0
MAX_SAMPLE = 20_000
# Angle added to every radius: arccos loses precision near 0, so bounds stay safe.
ANGLE_MARGIN = 1e-6


def _unit(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = np.linalg.norm(x, axis=1)
    out = np.zeros_like(x)
    np.divide(x, n[:, None], out=out, where=n[:, None] > 0)
    return out, n


def fit_centroids(sample: np.ndarray, k: int, iters: int = 10, seed: int = 0) -> np.ndarray:
    """Spherical k-means on unit vectors: ``k`` unit centroids."""
    u, n = _unit(sample)
    u = u[n > 0]
    k = max(1, min(k, len(u)))
    rng = np.random.default_rng(seed)
    cent = u[rng.choice(len(u), k, replace=False)]
    for _ in range(iters):
        assign = np.argmax(u @ cent.T, axis=1)
        for c in range(k):
            members = u[assign == c]
            if len(members):
                m = members.sum(axis=0)
                norm = np.linalg.norm(m)
                if norm > 0:
                    cent[c] = m / norm
    return cent


def build_index(candidates: DataFrame, n_clusters: int | None = None, sample_rows: int = MAX_SAMPLE,
                seed: int = 0, dim: int = DIM) -> tuple[DataFrame, np.ndarray, dict[int, float]]:
    """Writes the clustered index; returns it with the centroids and cluster radii."""
    spark = candidates.sparkSession
    n = candidates.count()
    k = n_clusters or max(1, min(1024, int(math.sqrt(max(n, 1)))))
    fraction = min(1.0, 2.0 * sample_rows / max(n, 1))
    sample = candidates.sample(fraction=fraction, seed=seed).limit(sample_rows).toArrow()
    if sample.num_rows == 0:
        sample = candidates.limit(sample_rows).toArrow()
    batch = sample.combine_chunks().to_batches()[0]
    cent = fit_centroids(matrix(batch, "embedding", dim), k, seed=seed)
    bc = spark.sparkContext.broadcast(cent)
    schema = T.StructType([T.StructField("cluster", T.IntegerType()), T.StructField("article_id", T.LongType()),
                           T.StructField("embedding", T.ArrayType(T.FloatType())),
                           T.StructField("angle", T.DoubleType())])

    def assign(batches):
        c = bc.value
        for b in batches:
            if not b.num_rows:
                continue
            u, norm = _unit(matrix(b, "embedding", dim))
            sims = u @ c.T
            best = np.argmax(sims, axis=1)
            angle = np.arccos(np.clip(sims[np.arange(len(best)), best], -1.0, 1.0))
            cluster = np.where(norm > 0, best, ZERO_CLUSTER).astype(np.int32)
            angle = np.where(norm > 0, angle, 0.0)
            yield pa.RecordBatch.from_arrays([pa.array(cluster, pa.int32()), b.column(0), b.column(1),
                                              pa.array(angle, pa.float64())],
                                             names=["cluster", "article_id", "embedding", "angle"])

    path = output_dir(spark, "vector-index")
    (candidates.select("article_id", "embedding").mapInArrow(assign, schema)
     .repartition("cluster").write.partitionBy("cluster").parquet(path))
    index = spark.read.parquet(path)
    radii = {r.cluster: r.radius for r in index.groupBy("cluster").agg(F.max("angle").alias("radius")).collect()}
    return index, cent, radii


def _bounds(q: np.ndarray, cent: np.ndarray, clusters: list[int], radii: dict[int, float]) -> np.ndarray:
    """Upper bound of the cosine between each request and any member of each cluster."""
    qu, qn = _unit(q)
    out = np.zeros((len(q), len(clusters)))
    for j, c in enumerate(clusters):
        if c == ZERO_CLUSTER:
            continue                                  # members score exactly 0
        t = np.arccos(np.clip(qu @ cent[c], -1.0, 1.0))
        out[:, j] = np.cos(np.maximum(0.0, t - radii[c] - ANGLE_MARGIN))
    out[qn == 0, :] = 0.0                             # a zero request scores 0 with everything
    return out


def _scan(index: DataFrame, qids: np.ndarray, q: np.ndarray, need: np.ndarray, clusters: list[int],
          k: int, dim: int) -> DataFrame:
    """Exact local top-k over the clusters each request needs (``need``: requests x clusters)."""
    wanted = [c for j, c in enumerate(clusters) if need[:, j].any()]
    sc = index.sparkSession.sparkContext
    bc = sc.broadcast((qids, q, need, {c: j for j, c in enumerate(clusters)}))

    def run(batches):
        ids, qm, nd, col = bc.value
        for b in slice_batches(batches, len(ids)):
            if not b.num_rows:
                continue
            cl = b.column(0).to_numpy()
            aids_all = b.column(1).to_numpy()
            a_all = matrix(b, "embedding", dim)
            for c in np.unique(cl):
                rows = np.nonzero(cl == c)[0]
                reqs = np.nonzero(nd[:, col[int(c)]])[0]
                if not len(reqs):
                    continue
                aids, a = aids_all[rows], a_all[rows]
                uniq, first = np.unique(aids, return_index=True)
                aids, a = aids[first], a[first]
                s = cosine_block(a, qm[reqs])
                picks = local_top_k(s, aids, k)
                rid = np.concatenate([np.full(len(idx), ids[reqs[j]], np.int64) for j, idx in picks])
                aid = np.concatenate([aids[idx] for _, idx in picks])
                val = np.concatenate([s[idx, j] for j, idx in picks])
                yield pa.RecordBatch.from_arrays([pa.array(rid, pa.int64()), pa.array(aid, pa.int64()),
                                                  pa.array(val, pa.float64())],
                                                 names=["request_id", "article_id", "score"])

    scanned = index.where(F.col("cluster").isin(wanted)).select("cluster", "article_id", "embedding")
    return scanned.mapInArrow(run, PAIR_SCHEMA)


def search(requests: DataFrame, index: DataFrame, cent: np.ndarray, radii: dict[int, float], k: int = 5,
           probes: int = 8, dim: int = DIM, max_rows: int = MAX_BROADCAST_ROWS,
           stats: dict | None = None) -> DataFrame:
    """Exact top ``k`` per usable request, scanning only clusters that can still matter.

    ``stats``, when given, receives the number of (request, cluster) pairs
    scanned and the total, to show how much the bounds pruned.
    """
    spark = index.sparkSession
    clusters = sorted(radii)
    frames = []
    scanned_pairs = total_pairs = 0
    for qids, q in request_batches(requests, dim=dim, max_rows=max_rows):
        bound = _bounds(q, cent, clusters, radii)
        order = np.argsort(-bound, axis=1)
        first = np.zeros_like(bound, dtype=bool)
        np.put_along_axis(first, order[:, :min(probes, len(clusters))], True, axis=1)
        local1 = _scan(index, qids, q, first, clusters, k, dim)
        top1 = rank_hits(local1, k).collect()
        kth = {}
        for r in top1:
            kth.setdefault(r.request_id, []).append(r.score)
        tau = np.array([sorted(kth.get(int(g), []), reverse=True)[k - 1] if len(kth.get(int(g), [])) >= k
                        else -np.inf for g in qids])
        # A cluster is still needed when its bound reaches the provisional k-th score
        # (ties included, since a tie with a smaller id would win).
        second = (bound >= tau[:, None] - 1e-12) & ~first
        scanned_pairs += int(first.sum() + second.sum())
        total_pairs += bound.size
        frames.append(local1)
        if second.any():
            frames.append(_scan(index, qids, q, second, clusters, k, dim))
    if stats is not None:
        stats.update(scanned=scanned_pairs, total=total_pairs)
    if not frames:
        return spark.createDataFrame([], "request_id bigint, rank int, article_id bigint, score double")
    local = frames[0]
    for f in frames[1:]:
        local = local.unionByName(f)
    return rank_hits(local, k)
