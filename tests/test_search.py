"""Vector search and graph layers against dense NumPy computations."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from newsloom.operators import similarity
from newsloom.plans import search

from .conftest import assert_same


def _tables(which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    req = pd.read_parquet(f"{root}/request_vectors.parquet")
    vec = pd.read_parquet(f"{root}/article_vectors.parquet")
    art = pd.read_parquet(f"{root}/articles.parquet")
    w = pd.read_parquet(f"{root}/layer_weights.parquet")
    ok = lambda e: e is not None and len(e) == 768
    req = req[req.embedding.map(ok)]
    vec = vec[vec.embedding.map(ok)].drop_duplicates("article_id")
    weights = {k: np.stack([np.asarray(x, float) for x in g.sort_values("row_idx").weights])
               for k, g in w.groupby("layer")}
    return root, req, vec, art, weights


def _cos(a, b):
    na, nb = np.linalg.norm(a), np.linalg.norm(b)
    return 0.0 if na == 0 or nb == 0 else float(np.dot(a, b) / (na * nb))


def _scores(req, vec):
    out = {}
    for rid, q in zip(req.request_id, req.embedding):
        for aid, a in zip(vec.article_id, vec.embedding):
            out[(rid, aid)] = _cos(np.asarray(q, float), np.asarray(a, float))
    return out


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_scores_joins_and_top_k(spark, which):
    root, req, vec, art, _ = _tables(which)
    want = _scores(req, vec)
    got = {(r.request_id, r.article_id): r.score for r in search.score_pairs(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    joined = {(r.request_id, r.article_id) for r in search.similarity_join(spark, root).collect()}
    assert joined == {k for k, s in want.items() if s > 0.001}
    counts = {r.request_id: r.matches for r in search.similarity_match_counts(spark, root).collect()}
    assert counts == {rid: sum(1 for (q, _), s in want.items() if q == rid and s > 0.001) for rid in req.request_id}
    top = sorted((r.request_id, r["rank"], r.article_id) for r in search.top_similar_ids(spark, root).collect())
    expect = []
    for rid in req.request_id:
        best = sorted(((-s, a) for (q, a), s in want.items() if q == rid))[:5]
        expect += [(rid, i + 1, a) for i, (_, a) in enumerate(best)]
    assert top == sorted(expect)


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_recommend_and_approx(spark, which):
    root, req, vec, art, _ = _tables(which)
    cand = vec[vec.article_id.isin(set(art.article_id))]
    want = _scores(req, cand)
    exact = {}
    for rid in req.request_id:
        exact[rid] = [a for _, a in sorted(((-s, a) for (q, a), s in want.items() if q == rid))[:5]]
    recs = search.recommend_articles(spark, root).collect()
    assert {r.request_id: [] for r in recs} == {rid: [] for rid in exact if exact[rid]}
    for rid, ids in exact.items():
        assert [r.article_id for r in sorted((r for r in recs if r.request_id == rid), key=lambda r: r["rank"])] == ids
    approx = search.approx_nearest_articles(spark, root).collect()
    hit = sum(1 for r in approx if r.article_id in exact[r.request_id])
    assert hit >= 0.9 * sum(len(v) for v in exact.values())
    assert all(abs(r.score - want[(r.request_id, r.article_id)]) < 1e-9 for r in approx)


def _embed(w, x):
    return x @ w["fc_embed.weight"].T + w["fc_embed.bias"][0]


@pytest.mark.parametrize("which", ["sf0.01"])
def test_layers_match_numpy(spark, which):
    root, req, vec, art, w = _tables(which)
    A = np.stack([np.asarray(e, float) for e in vec.embedding])
    aids = list(vec.article_id)
    dense = {r.article_id: np.asarray(r.vector) for r in search.dense_layer(spark, root).collect()}
    h = _embed(w, A)
    assert all(np.allclose(dense[a], h[i]) for i, a in enumerate(aids))
    sage = {(r.graph_id, r.node_id): np.asarray(r.vector) for r in search.sage_mean_layer(spark, root).collect()}
    att = {(r.graph_id, r.node_id): np.asarray(r.vector) for r in search.attention_layer(spark, root).collect()}
    for rid, q in zip(req.request_id, req.embedding):
        q = np.asarray(q, float)
        hq = _embed(w, q[None, :])[0]
        mask = np.array([_cos(q, a) > 0.001 for a in A])
        mean = h[mask].mean(axis=0) if mask.any() else np.zeros(128)
        want_r = w["conv1.fc_self.weight"] @ hq + w["conv1.fc_neigh.weight"] @ mean + w["conv1.bias"][0]
        assert np.allclose(sage[(rid, -1)], want_r)
        i = int(np.argmax(mask)) if mask.any() else 0
        want_a = w["conv1.fc_self.weight"] @ h[i] + (w["conv1.fc_neigh.weight"] @ hq if mask[i] else 0) + w["conv1.bias"][0]
        assert np.allclose(sage[(rid, aids[i])], want_a)
        # Attention at the request node, computed densely per head.
        z = h @ w["attn1.fc.weight"].T
        zq = w["attn1.fc.weight"] @ hq
        out = []
        for k in range(4):
            zk, zqk = z[:, 128 * k:128 * (k + 1)], zq[128 * k:128 * (k + 1)]
            b = w["attn1.bias"][0][128 * k:128 * (k + 1)]
            if not mask.any():
                out.append(b)
                continue
            e = zk[mask] @ w["attn1.attn_l"][k] + zqk @ w["attn1.attn_r"][k]
            e = np.where(e < 0, 0.2 * e, e)
            p = np.exp(e - e.max())
            out.append((p / p.sum()) @ zk[mask] + b)
        assert np.allclose(att[(rid, -1)], np.concatenate(out))
    assert len(sage) == len(att) == len(req) * (len(aids) + 1)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_validate_vectors(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(search.validate_article_vectors(spark, root), root, search.VALIDATE_ARTICLE_VECTORS_SQL)


def test_neighbours_and_centroids(spark, sf01):
    root, req, vec, art, _ = _tables("sf0.01")
    cand = vec[vec.article_id.isin(set(art.article_id))]
    nb = search.article_neighbours(spark, root).collect()
    ids = list(cand.article_id)
    M = np.stack([np.asarray(e, float) for e in cand.embedding])
    first = ids[0]
    s = sorted(((-_cos(M[0], M[j]), ids[j]) for j in range(1, len(ids))))[:5]
    got = sorted((r["rank"], r.neighbour_id) for r in nb if r.article_id == first)
    assert got == [(i + 1, a) for i, (_, a) in enumerate(s)]
    cents = {r.source: (r.n_vectors, np.asarray(r.centroid)) for r in search.source_centroids(spark, root).collect()}
    cur = art.sort_values(["ingested_at", "title", "content"], na_position="first").groupby("article_id").tail(1)
    src = dict(zip(cur.article_id, cur.source))
    groups = {}
    for a, e in zip(cand.article_id, cand.embedding):
        groups.setdefault(src[a], []).append(np.asarray(e, float))
    assert set(cents) == set(groups)
    for k, vs in groups.items():
        assert cents[k][0] == len(vs) and np.allclose(cents[k][1], np.mean(vs, axis=0))


def test_local_top_k_ties_by_brute_force():
    from newsloom.functions.vectors import local_top_k
    rng = np.random.default_rng(1)
    for _ in range(200):
        n, r, k = rng.integers(1, 40), rng.integers(1, 6), rng.integers(1, 8)
        s = rng.integers(0, 5, size=(n, r)).astype(float)  # few distinct values: many ties
        ids = rng.permutation(1000)[:n]
        for j, idx in local_top_k(s, ids, k):
            assert list(idx) == sorted(range(n), key=lambda i: (-s[i, j], ids[i]))[:k]


def test_small_request_batches_give_same_results(spark, sf01):
    from newsloom.sources.tables import read_table
    req = read_table(spark, sf01, "request_vectors")
    cand = similarity.candidate_vectors(read_table(spark, sf01, "article_vectors"))
    one = sorted(tuple(r) for r in similarity.top_similar(req, cand).collect())
    many = sorted(tuple(r) for r in similarity.top_similar(req, cand, max_rows=1).collect())
    assert one == many and len(one) > 0
    pairs = similarity.score_pairs(req, cand, max_rows=1).count()
    assert pairs == similarity.score_pairs(req, cand).count()


def test_slice_batches_bounds_blocks():
    import pyarrow as pa
    from newsloom.functions.vectors import slice_batches
    b = pa.RecordBatch.from_arrays([pa.array(range(10))], names=["x"])
    sizes = [s.num_rows for s in slice_batches([b, b.slice(0, 3)], 3, max_block=12)]
    assert sizes == [4, 4, 2, 3] and all(n * 3 <= 12 for n in sizes)
    assert [s.num_rows for s in slice_batches([b], 1, max_block=100)] == [10]


def test_any_number_of_requests_takes_batches_of_bounded_size(spark):
    rows = [(i % 50, [float(i), 1.0]) for i in range(60)]
    df = spark.createDataFrame(rows, "request_id long, embedding array<float>").repartition(3)
    sizes, seen = [], []
    for ids, vectors in similarity.request_batches(df, dim=2, max_rows=7):
        sizes.append(len(ids))
        seen += zip(ids.tolist(), vectors.tolist())
    assert sizes == [7] * 8 + [4] and sorted(seen) == sorted(rows)


@pytest.mark.parametrize("screen", [False, True])
def test_a_task_emits_its_best_hits_once(screen):
    import pyarrow as pa
    rng = np.random.default_rng(3)
    # Lengths far outside single precision when squared; some ids repeat in other batches.
    vectors = rng.normal(size=(90, 4)) * 10.0 ** rng.choice([-30, 0, 30], size=(90, 1))
    vectors[80:] = vectors[:10]
    ids = np.r_[np.arange(80), np.arange(10)]
    q, qids = rng.normal(size=(3, 4)), np.array([5, 6, 7])
    batch = pa.record_batch({"article_id": pa.array(ids), "embedding": pa.array(vectors.tolist())})
    out = list(similarity._top_k_kernel(5, 4, screen_float32=screen)([batch.slice(i, 10) for i in range(0, 90, 10)], qids, q))
    scores = similarity.cosine_block(vectors[:80], q)
    want = [(r, i) for j, r in enumerate(qids) for i in sorted(range(80), key=lambda i: (-scores[i, j], i))[:5]]
    assert len(out) == 1 and list(zip(*(out[0].column(c).to_pylist() for c in (0, 1)))) == want


def test_recommended_articles_are_looked_up_without_moving_the_archive(spark, sf01):
    archive = spark.read.parquet(f"{sf01}/articles.parquet")
    one = archive.where("content IS NOT NULL").first()
    hits = spark.createDataFrame([(1, 1, one.article_id, 0.5)], "request_id long, rank int, article_id long, score double")
    found = similarity.attach_articles(hits, archive)
    plan = found._jdf.queryExecution().executedPlan().toString()
    join = next(line for line in plan.splitlines() if "Join" in line)
    assert "BroadcastHashJoin" in join and "BuildRight" in join and found.count() == 1


def test_pasted_article_recommends_itself(spark, sf01, tmp_path):
    root = str(tmp_path)
    for name in ("articles", "article_vectors"):
        spark.read.parquet(f"{sf01}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    known = (spark.read.parquet(f"{root}/articles.parquet").where("length(content) > 50")
             .join(spark.read.parquet(f"{root}/article_vectors.parquet").where("size(embedding) = 768"), "article_id", "left_semi"))
    current = similarity.current_rows(known, ("content",)).dropDuplicates(["content"]).limit(20)
    current.selectExpr("article_id AS request_id", "content AS text").write.parquet(f"{root}/recommend_requests.parquet")
    asked = spark.read.parquet(f"{root}/recommend_requests.parquet")
    best = search.recommend_from_text(spark, root).where("rank = 1").join(asked, "request_id").collect()
    assert len(best) == 20 and all(r.content == r.text for r in best)


def test_score_blocks_stay_small_with_many_requests():
    import pyarrow as pa
    from newsloom.functions.vectors import slice_batches
    batch = pa.record_batch({"x": pa.array(range(10_000))})
    slices = [s.num_rows for s in slice_batches([batch], 10_000)]
    assert sum(slices) == 10_000 and 8 * 10_000 * max(slices) <= 8_000_000
