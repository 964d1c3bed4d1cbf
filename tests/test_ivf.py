"""Clustered index search: exact results, fewer clusters scanned on clustered data."""

from __future__ import annotations

import os

import numpy as np
import pytest

from newsloom.operators import ivf, similarity
from newsloom.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_index_search_is_exact(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    req = read_table(spark, root, "request_vectors")
    cand = similarity.candidate_vectors(read_table(spark, root, "article_vectors"), read_table(spark, root, "articles"))
    index, cent, radii = ivf.build_index(cand)
    got = sorted((r.request_id, r["rank"], r.article_id) for r in ivf.search(req, index, cent, radii).collect())
    want = sorted((r.request_id, r["rank"], r.article_id) for r in similarity.top_similar(req, cand).collect())
    assert got == want


def test_index_prunes_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 8))
    # Made-up vectors in 20 tight groups, plus a zero vector.
    vecs = [centres[i % 20] + 0.01 * rng.normal(size=8) for i in range(2000)] + [np.zeros(8)]
    cand = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vecs)],
                                 "article_id bigint, embedding array<float>")
    reqs = spark.createDataFrame([(100 + j, [float(x) for x in centres[j] + 0.01 * rng.normal(size=8)])
                                  for j in range(5)], "request_id bigint, embedding array<float>")
    index, cent, radii = ivf.build_index(cand, n_clusters=20, dim=8)
    stats = {}
    got = sorted(tuple(r) for r in ivf.search(reqs, index, cent, radii, probes=2, dim=8, stats=stats).collect())
    want = sorted(tuple(r) for r in similarity.top_similar(reqs, cand, dim=8).collect())
    assert [(a, b, c) for a, b, c, _ in got] == [(a, b, c) for a, b, c, _ in want]
    assert stats["scanned"] < stats["total"] / 2
