import numpy as np

from newsloom.functions.vectors import merge_partials, vector_sum_rows


def test_sums_by_key_match_numpy(spark):
    rng = np.random.default_rng(0)
    # One key holds a third of all rows and spans batches.
    keys = [(None if k == 3 else int(k), "ab"[k % 2]) for k in np.where(rng.random(3000) < 0.3, 0, rng.integers(0, 900, 3000))]
    vectors = rng.normal(size=(3000, 5))
    df = spark.createDataFrame([(*k, v.tolist()) for k, v in zip(keys, vectors)], "a int, b string, v array<double>").repartition(6)
    want = {}
    for k, v in zip(keys, vectors):
        want[k] = want.get(k, 0) + v
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    try:
        summed = vector_sum_rows(df, ["a", "b"], "v")
        got = {(r.a, r.b): r.total for r in summed.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert summed.count() == len(got) == len(want)
    assert all(np.allclose(got[k], want[k]) for k in want)
    # Vector elements never become rows.
    assert "Generate" not in summed._jdf.queryExecution().optimizedPlan().toString()
    assert vector_sum_rows(df.limit(0), ["a", "b"], "v").collect() == []


def test_weights_travel_with_the_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], 2), (1, [3.0, 4.0], 5), (2, [0.0, 1.0], 1)], "k int, v array<double>, n int")
    got = {r.k: (r.total, r.n) for r in merge_partials(df, ["k"], "v", "n").collect()}
    assert got == {1: ([4.0, 6.0], 7.0), 2: ([0.0, 1.0], 1.0)}
