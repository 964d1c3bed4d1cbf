"""Approximate summaries, the full graph network and text encoding."""

from __future__ import annotations

import collections
import os

import numpy as np
import pandas as pd
import pytest

from newsloom.operators import embedding, sketches
from newsloom.plans import corpus, dashboard, search

from .test_search import _cos, _embed, _tables


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    vals = pd.read_parquet(f"{root}/articles.parquet")["num_words"].dropna().to_numpy()
    n = len(vals)
    rows = dashboard.approx_num_words_quantiles(spark, root).collect()
    assert [r.q for r in rows] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    for r in rows:
        lo, hi = (vals < r.value).sum(), (vals <= r.value).sum()
        assert r.value in vals and lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_vocabulary_and_heavy_hitters(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    toks = corpus.title_tokens(spark, root).toPandas()
    exact = {r.word: r["count"] for r in corpus.title_word_counts(spark, root).collect()}
    n = sum(exact.values())
    approx = corpus.approx_top_title_words(spark, root).collect()
    assert len(approx) <= 100 and len({r.word for r in approx}) == len(approx)
    for r in approx:
        assert abs(r["count"] - exact[r.word]) <= 0.001 * n
    c100 = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    must = {w for w, c in exact.items() if c > c100 + 0.002 * n}
    assert must <= {r.word for r in approx}
    vocab = {r.year: (r.distinct_words, r.n_tokens) for r in corpus.approx_vocabulary_size(spark, root).collect()}
    assert vocab[None][1] == len(toks)
    assert abs(vocab[None][0] - toks.word.nunique()) <= 0.05 * toks.word.nunique()


def test_misra_gries_bound(spark):
    words = ["a"] * 500 + ["b"] * 300 + [f"w{i}" for i in range(2000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    est = {r.word: r["count"] for r in sketches.misra_gries(df, k=50).collect()}
    n = len(words)
    assert est["a"] >= 500 - n / 51 and est["b"] >= 300 - n / 51
    assert all(v <= collections.Counter(words)[w] for w, v in est.items())


def test_network_matches_numpy(spark):
    root, req, vec, art, w = _tables("sf0.01")
    got = {r.request_id: np.asarray(r.scores) for r in search.graph_network_scores(spark, root).collect()}
    A = np.stack([np.asarray(e, float) for e in vec.embedding])
    relu = lambda x: np.maximum(x, 0)
    for rid, q in zip(req.request_id, req.embedding):
        q = np.asarray(q, float)
        m = np.array([_cos(q, a) > 0.001 for a in A])
        h0a, h0r = _embed(w, A[m]), _embed(w, q[None, :])[0]
        s1, n1, c1 = w["conv1.fc_self.weight"], w["conv1.fc_neigh.weight"], w["conv1.bias"][0]
        s2, n2, c2 = w["conv2.fc_self.weight"], w["conv2.fc_neigh.weight"], w["conv2.bias"][0]
        mean = lambda x: x.mean(axis=0) if len(x) else np.zeros(128)
        h1a = relu(h0a @ s1.T + n1 @ h0r + c1)
        h1r = relu(s1 @ h0r + n1 @ mean(h0a) + c1)
        h2a = relu(h1a @ s2.T + n2 @ h1r + c2)
        h2r = relu(s2 @ h1r + n2 @ mean(h1a) + c2)
        za, zr = h2a @ w["attn1.fc.weight"].T, w["attn1.fc.weight"] @ h2r
        heads = []
        for k in range(4):
            sl = slice(128 * k, 128 * (k + 1))
            b = w["attn1.bias"][0][sl]
            if not m.any():
                heads.append(b)
                continue
            e = za[:, sl] @ w["attn1.attn_l"][k] + zr[sl] @ w["attn1.attn_r"][k]
            e = np.where(e < 0, 0.2 * e, e)
            p = np.exp(e - e.max())
            heads.append((p / p.sum()) @ za[:, sl] + b)
        h3 = np.concatenate(heads)
        want = w["fc2.weight"] @ relu(w["fc1.weight"] @ h3 + w["fc1.bias"][0]) + w["fc2.bias"][0]
        assert np.allclose(got[rid], want)


def test_mean_pool_by_hand(spark):
    rows = [(1, 0, False, [2.0, 0.0]), (1, 1, False, [4.0, 2.0]), (1, 2, True, [0.0, 1.0])]
    tok = spark.createDataFrame(rows, "id bigint, position int, is_padding boolean, vector array<float>")
    full = embedding.mean_pool(tok, "id", dim=2).collect()[0]
    masked = embedding.mean_pool(tok, "id", masked=True, dim=2).collect()[0]
    assert list(full.vector) == [2.0, 1.0] and list(masked.vector) == [3.0, 1.0]


def test_embedding_paths_agree(spark, sf01):
    reqs = spark.read.parquet(f"{sf01}/recommend_requests.parquet")
    direct = {r.request_id: np.asarray(r.embedding) for r in
              embedding.embed_text(reqs, "request_id", "text", max_tokens=64).collect()}
    enc = embedding.HashingEncoder()
    for r in reqs.collect():
        states, mask = enc.token_vectors([r.text], 64)
        assert np.allclose(direct[r.request_id], embedding.pool(states, mask)[0], atol=1e-6)
    pooled = search.mean_pool_tokens(spark, sf01).where("NOT masked").collect()
    assert {r.request_id for r in pooled} == set(direct) and all(r.n_positions == 512 for r in pooled)
    recs = search.recommend_from_text(spark, sf01).collect()
    assert {r["rank"] for r in recs} <= {1, 2, 3, 4, 5}
    kinds = {r.kind for r in search.embed_articles(spark, sf01).collect()}
    assert kinds == {"article", "request"}


def test_pooled_fast_path_equals_states():
    enc = embedding.HashingEncoder(dim=16)
    texts = ["中国发展 AI 2024", None, "", "a " * 40]
    for masked in (False, True):
        states, mask = enc.token_vectors(texts, 32)
        assert np.allclose(enc.pooled(texts, 32, masked), embedding.pool(states, mask, masked))


def test_encoder_keeps_a_bounded_number_of_token_vectors():
    from newsloom.operators.embedding import HashingEncoder
    small, large = HashingEncoder(dim=8, cache_size=5), HashingEncoder(dim=8)
    texts = [" ".join(f"w{i}" for i in range(40))] * 2
    assert (small.pooled(texts) == large.pooled(texts)).all()
    assert small._vector.cache_info().currsize == 5 and large._vector.cache_info().maxsize * 768 * 8 < 128e6
