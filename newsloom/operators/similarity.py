"""Exact vector search: cosine scoring, threshold joins, top-k and recommendations.

Plan shape. Requests are few and article vectors many, so requests go to the
executors in bounded, size-checked batches (a broadcast of at most
``MAX_BROADCAST_ROWS`` vectors each) and the article vectors stay partitioned.
Each task multiplies its Arrow batches of article vectors against the request
batch with BLAS and emits only what the operator needs: all scores, the pairs
above a threshold, per-request counts, or a local top-k. A local top-k never
loses a global winner (anything that beats it globally beats it locally), so
the final ``row_number`` only ranks ``k`` survivors per batch instead of every
pair, and Spark runs it as a window group limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.functions.vectors import (DIM, MAX_BROADCAST_ROWS, cosine_block, local_top_k, matrix, merge_partials,
                                        slice_batches, unit_rows, usable)
from newsloom.operators.versions import PAYLOAD, current_rows
from newsloom.sources.tables import output_dir, write_table

PAIR_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("article_id", T.LongType()),
                            T.StructField("score", T.DoubleType())])
COUNT_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("matches", T.LongType())])

# Upper bound on rows in one emitted Arrow batch.
_MAX_OUT_ROWS = 1 << 17


def candidate_vectors(vectors: DataFrame, articles: DataFrame | None = None, dim: int = DIM,
                      dedup: bool = True) -> DataFrame:
    """Usable vectors ``(article_id, embedding)``, optionally only of archived ids.

    Repeated rows of an id are copies, so one is kept. Deduplication and the
    archive check are both keyed by article_id, so Spark shuffles the vectors
    once and the semi join reuses that partitioning. Top-k searches pass
    ``dedup=False``: they drop copies among each task's best hits instead.
    """
    v = vectors.where(usable("embedding", dim)).select("article_id", "embedding")
    if dedup:
        v = v.dropDuplicates(["article_id"])
    if articles is not None:
        v = v.join(articles.select("article_id"), "article_id", "left_semi")
    return v


def request_batches(requests: DataFrame, id_col: str = "request_id", vec_col: str = "embedding",
                    dim: int = DIM, max_rows: int = MAX_BROADCAST_ROWS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Usable request vectors in batches of at most ``max_rows`` rows.

    Partitions reach the driver one after another, so it never holds more than a
    batch and the partitions being read, however many requests there are.
    """
    rows = (requests.where(usable(vec_col, dim)).select(id_col, vec_col)
            .toLocalIterator(prefetchPartitions=True))
    while batch := list(islice(rows, max_rows)):
        yield np.array([r[0] for r in batch]), np.array([r[1] for r in batch], dtype=np.float64)


def _union_all(frames: list[DataFrame], schema: T.StructType, spark) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), frames)


def _over_request_batches(candidates: DataFrame, requests: DataFrame, kernel: Callable, schema: T.StructType,
                          dim: int = DIM, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Runs ``kernel(batches, request_ids, request_matrix)`` over the candidates per request batch."""
    sc = candidates.sparkSession.sparkContext
    frames = []
    for ids, mat in request_batches(requests, dim=dim, max_rows=max_rows):
        bc = sc.broadcast((ids, mat))

        def run(batches, bc=bc):
            qids, q = bc.value
            yield from kernel(slice_batches(batches, len(qids)), qids, q)

        frames.append(candidates.mapInArrow(run, schema))
    return _union_all(frames, schema, candidates.sparkSession)


def _pairs(qids: np.ndarray, aids: np.ndarray, scores: np.ndarray, mask: np.ndarray | None = None):
    """Arrow batches of (request_id, article_id, score) for an ``n x r`` score block."""
    n, r = scores.shape
    step = max(1, _MAX_OUT_ROWS // max(n, 1))
    for j0 in range(0, r, step):
        s = scores[:, j0:j0 + step].T.ravel()
        rid = np.repeat(qids[j0:j0 + step], n)
        aid = np.tile(aids, min(step, r - j0))
        if mask is not None:
            keep = mask[:, j0:j0 + step].T.ravel()
            s, rid, aid = s[keep], rid[keep], aid[keep]
        yield pa.RecordBatch.from_arrays([pa.array(rid, pa.int64()), pa.array(aid, pa.int64()),
                                          pa.array(s, pa.float64())], schema=pa.schema([
            ("request_id", pa.int64()), ("article_id", pa.int64()), ("score", pa.float64())]))


def score_pairs(requests: DataFrame, candidates: DataFrame, dim: int = DIM,
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Cosine of every usable request against every candidate vector."""
    def kernel(batches, qids, q):
        for b in batches:
            if b.num_rows:
                yield from _pairs(qids, b.column(0).to_numpy(), cosine_block(matrix(b, "embedding", dim), q))
    return _over_request_batches(candidates.select("article_id", "embedding"), requests, kernel, PAIR_SCHEMA, dim,
                                 max_rows)


def similarity_join(requests: DataFrame, candidates: DataFrame, threshold: float = 0.001, dim: int = DIM) -> DataFrame:
    """Request-article pairs whose cosine is strictly above ``threshold``."""
    def kernel(batches, qids, q):
        for b in batches:
            if b.num_rows:
                s = cosine_block(matrix(b, "embedding", dim), q)
                yield from _pairs(qids, b.column(0).to_numpy(), s, s > threshold)
    return _over_request_batches(candidates.select("article_id", "embedding"), requests, kernel, PAIR_SCHEMA, dim)


def match_counts(requests: DataFrame, candidates: DataFrame, threshold: float = 0.001, dim: int = DIM) -> DataFrame:
    """Per usable request, how many candidates score strictly above ``threshold`` (0 when none)."""
    def kernel(batches, qids, q):
        matches = np.zeros(len(qids), np.int64)
        for b in batches:
            if b.num_rows:
                matches += (cosine_block(matrix(b, "embedding", dim), q) > threshold).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(qids, pa.int64()), pa.array(matches)],
                                         names=["request_id", "matches"])
    partial = _over_request_batches(candidates.select("article_id", "embedding"), requests, kernel, COUNT_SCHEMA, dim)
    zeros = requests.where(usable("embedding", dim)).select("request_id", F.lit(0).cast("bigint").alias("matches"))
    return partial.unionByName(zeros).groupBy("request_id").agg(F.sum("matches").cast("bigint").alias("matches"))


def _top_k_kernel(k: int, dim: int, screen_float32: bool = False):
    """Keeps the ``k`` best of each request over all batches of a task and emits them once, at the end."""
    def kernel(batches, qids, q):
        unit_q = unit_rows(q).astype(np.float32) if screen_float32 else None
        # Request position, article id and score of the best hits so far.
        best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for b in batches:
            if not b.num_rows:
                continue
            aids = b.column(0).to_numpy()
            a = matrix(b, "embedding", dim)
            # Copies of an id within the batch score alike: keep one of each.
            uniq, first = np.unique(aids, return_index=True)
            if len(uniq) < len(aids):
                aids, a = aids[first], a[first]
            if screen_float32:
                # Screen in single precision, then rescore the short list exactly.
                picks = local_top_k(unit_rows(a).astype(np.float32) @ unit_q.T, aids, 4 * k)
                hits = [(j, idx, cosine_block(a[idx], q[j:j + 1])[:, 0]) for j, idx in picks]
            else:
                s = cosine_block(a, q)
                hits = [(j, idx, s[idx, j]) for j, idx in local_top_k(s, aids, k)]
            found = (np.concatenate([np.full(len(idx), j) for j, idx, _ in hits]),
                     np.concatenate([aids[idx] for _, idx, _ in hits]), np.concatenate([sv for _, _, sv in hits]))
            best = _best_hits(*(np.concatenate(pair) for pair in zip(best, found)), k)
        at, aid, score = best
        yield pa.RecordBatch.from_arrays([pa.array(qids[at], pa.int64()), pa.array(aid, pa.int64()),
                                          pa.array(score, pa.float64())], names=["request_id", "article_id", "score"])
    return kernel


def _best_hits(at: np.ndarray, aid: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best hits (score desc, id asc) of each request; copies count once."""
    order = np.lexsort((aid, -score, at))
    at, aid, score = at[order], aid[order], score[order]
    keep = np.ones(len(at), bool)
    keep[1:] &= (at[1:] != at[:-1]) | (aid[1:] != aid[:-1])
    at, aid, score = at[keep], aid[keep], score[keep]
    top = np.arange(len(at)) - np.searchsorted(at, at) < k
    return at[top], aid[top], score[top]


def rank_hits(local: DataFrame, k: int, key: str = "request_id", other: str = "article_id") -> DataFrame:
    """The ``k`` best hits of each ``key``: ``key, rank, other, score``; copies count once, ties go to the smaller ``other``."""
    w = Window.partitionBy(key).orderBy(F.desc("score"), F.asc(other))
    return (local.dropDuplicates([key, other])
            .select(key, F.row_number().over(w).cast("int").alias("rank"), other, "score")
            .where(F.col("rank") <= k))


def top_similar(requests: DataFrame, candidates: DataFrame, k: int = 5, dim: int = DIM,
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Exact ``k`` best candidates per request: ``request_id, rank, article_id, score``.

    ``candidates`` may hold copies of an id (see ``candidate_vectors``); they
    are dropped within each batch and among the survivors before ranking.
    """
    local = _over_request_batches(candidates.select("article_id", "embedding"), requests,
                                  _top_k_kernel(k, dim), PAIR_SCHEMA, dim, max_rows)
    return rank_hits(local, k)


def approx_top_similar(requests: DataFrame, candidates: DataFrame, k: int = 5, dim: int = DIM) -> DataFrame:
    """Top ``k`` per request screened in single precision, scores exact in double.

    Each batch keeps its ``4k`` best by a float32 product (half the memory
    traffic of the exact search) and rescores only those in double.
    """
    local = _over_request_batches(candidates.select("article_id", "embedding"), requests,
                                  _top_k_kernel(k, dim, screen_float32=True), PAIR_SCHEMA, dim)
    return rank_hits(local, k)


def attach_articles(hits: DataFrame, articles: DataFrame) -> DataFrame:
    """Adds title and content of each hit's current article row, keeping its rank.

    The hits are written first. Spark then knows how few they are and brings them
    to the archive's partitions, so only the texts of hits move. Their archive
    rows are reduced to the current version with the rule of ``latest_versions``.
    Hits without an archive row give none.
    """
    hits = write_table(hits, output_dir(hits.sparkSession, "hits"))
    best = F.max(F.struct("ingested_at", *PAYLOAD)).alias("best")
    rows = articles.select("article_id", "ingested_at", *PAYLOAD)
    return (rows.join(hits, "article_id")
            .groupBy("request_id", "rank", "article_id", "score").agg(best)
            .select("request_id", "rank", "article_id", "score",
                    F.col("best.title").alias("title"), F.col("best.content").alias("content")))


def recommend(requests: DataFrame, vectors: DataFrame, articles: DataFrame, k: int = 5, dim: int = DIM) -> DataFrame:
    """The ``k`` archived articles most similar to each request, with title and content."""
    hits = top_similar(requests, candidate_vectors(vectors, articles, dim, dedup=False), k, dim)
    return attach_articles(hits, articles)


def hit_rate(hits: DataFrame, origins: DataFrame, k: int = 5) -> DataFrame:
    """How often the article a request came from is among its first 1 to ``k`` hits: ``k, n_requests, hits, hit_rate``.

    Origins without an article don't count; requests without hits are misses.
    """
    found = (origins.where(F.col("article_id").isNotNull()).select("request_id", "article_id")
             .join(hits.select("request_id", "article_id", "rank"), ["request_id", "article_id"], "left"))
    counts = found.agg(F.count(F.lit(1)).alias("n_requests"),
                       F.array(*[F.count_if(F.col("rank") <= i + 1) for i in range(k)]).alias("_hits"))
    return (counts.select("n_requests", F.posexplode("_hits").alias("i", "hits"))
            .select((F.col("i") + 1).alias("k"), "n_requests", "hits",
                    F.when(F.col("n_requests") > 0, F.col("hits") / F.col("n_requests")).alias("hit_rate")))


def skip_best(recs: DataFrame, n: int = 1) -> DataFrame:
    """Recommendations with rank above ``n``, original ranks kept."""
    return recs.where(F.col("rank") > n)


def recommendations_json(recs: DataFrame) -> DataFrame:
    """Per request, a JSON array of ``{title, content}`` in rank order."""
    items = F.sort_array(F.collect_list(F.struct("rank", "title", "content")))
    objs = F.transform("_items", lambda x: F.struct(x["title"].alias("title"), x["content"].alias("content")))
    return (recs.groupBy("request_id").agg(items.alias("_items"))
            .select("request_id", F.size("_items").cast("int").alias("n_hits"),
                    F.to_json(objs, {"ignoreNullFields": "false"}).alias("recommendations")))


def recommend_digest(recs: DataFrame, skip: int = 1) -> DataFrame:
    """One readable text per request listing its hits after the first ``skip``."""
    title = F.when(F.col("title").isNotNull() & (F.col("title") != ""),
                   F.concat(F.lit("预测标题: "), F.col("title"), F.lit("\n"))).otherwise(F.lit(""))
    body = F.concat(F.lit("预测内容: "), F.coalesce(F.col("content"), F.lit("")), F.lit("\n\n"))
    entry = F.when(F.col("rank") > skip, F.struct("rank", F.concat(title, body).alias("text")))
    per = recs.groupBy("request_id").agg(F.sort_array(F.collect_list(entry)).alias("_e"))
    return per.select("request_id", F.size("_e").cast("int").alias("n_hits"),
                      F.array_join(F.transform("_e", lambda e: e["text"]), "").alias("digest"))


def validate_vectors(vectors: DataFrame, articles: DataFrame, dim: int = DIM) -> DataFrame:
    """Per distinct article_id: copies, dim and the first failing check (or 'ok').

    Checks are computed per row first, so only narrow columns are shuffled.
    """
    e = F.col("embedding")
    per_row = vectors.select("article_id", e.isNull().alias("missing"), F.size(e).alias("dim"),
                             F.forall(e, lambda x: x == 0).alias("zero"))
    per_id = per_row.groupBy("article_id").agg(F.count(F.lit(1)).alias("copies"), F.first("missing").alias("missing"),
                                               F.first("dim").alias("dim"), F.first("zero").alias("zero"))
    known = articles.select("article_id").distinct().withColumn("archived", F.lit(True))
    j = per_id.join(known, "article_id", "left")
    status = (F.when(F.col("missing"), F.lit("missing"))
               .when(F.col("dim") != dim, F.lit("wrong_dim"))
               .when(F.col("zero"), F.lit("zero"))
               .when(F.col("archived").isNull(), F.lit("orphan"))
               .otherwise(F.lit("ok")))
    return j.select("article_id", F.col("copies").cast("bigint"),
                    F.when(~F.col("missing"), F.col("dim")).cast("int").alias("dim"), status.alias("status"))


def _partial_sums_kernel(key: str, vec: str, dim: int):
    def kernel(batches):
        for b in batches:
            if not b.num_rows:
                continue
            keys = b.column(b.schema.get_field_index(key)).to_pandas()
            codes, uniq = keys.factorize(use_na_sentinel=False)
            uniq = [None if pd.isna(u) else u for u in uniq]
            m = matrix(b, vec, dim)
            sums = np.zeros((len(uniq), dim))
            np.add.at(sums, codes, m)
            counts = np.bincount(codes, minlength=len(uniq))
            offsets = np.arange(0, len(uniq) * dim + 1, dim, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(uniq, type=b.schema.field(key).type),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(sums.ravel(), pa.float64())),
                 pa.array(counts, pa.int64())], names=[key, "total", "n"])
    return kernel


def vector_mean_by(df: DataFrame, key: str, vec: str = "embedding", dim: int = DIM) -> DataFrame:
    """Element-wise mean of ``vec`` per ``key``: ``key, n_vectors, centroid``.

    Each Arrow batch is reduced to one partial sum per key with numpy, and the
    partials are merged with an ordinary partial aggregate, so a key holding a
    third of all rows is summed in parallel across tasks.
    """
    key_type = df.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type), T.StructField("total", T.ArrayType(T.DoubleType())),
                           T.StructField("n", T.LongType())])
    partial = df.select(key, vec).mapInArrow(_partial_sums_kernel(key, vec, dim), schema)
    merged = merge_partials(partial, [key], "total", "n")
    return merged.select(key, F.col("n").cast("bigint").alias("n_vectors"),
                         F.transform("total", lambda x: x / F.col("n")).alias("centroid"))


def source_centroids(vectors: DataFrame, articles: DataFrame, dim: int = DIM) -> DataFrame:
    """Mean vector of each publishing site over its archived articles' vectors."""
    cand = candidate_vectors(vectors, articles, dim)
    # Only articles with a vector need their current row: most have none, so the
    # archive is narrowed to those ids before the current-version aggregate.
    with_vectors = articles.join(cand.select("article_id"), "article_id", "left_semi")
    src = current_rows(with_vectors, ("source",))
    return vector_mean_by(cand.join(src, "article_id", "inner").select("source", "embedding"), "source", dim=dim)
