import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import quality


def test_scores_separate_held_out_texts(spark):
    # Made-up texts: plain sentences against shouting and symbol noise.
    good = [f"The small boat number {i} came back to the harbour in the evening. It was late and calm." for i in range(60)]
    bad = [f"BUY NOW!! {i}$$$ *** DEAL### DEAL### DEAL###" for i in range(60)]
    rows = [(i, t, int(i < 60)) for i, t in enumerate(good + bad)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit(quality.add_statistics(df.where("doc_id % 3 != 0")))
    held = df.where("doc_id % 3 = 0").withColumnRenamed("label", "SCORE")
    got = {r.doc_id: r.score for r in quality.score(held, model).collect()}
    assert len(got) == 40 and all((s >= 0.5) == (i < 60) for i, s in got.items())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 3_000_000), (None, "ok")], "doc_id long, text string")
    scores = [r.score for r in quality.score(odd, model).collect()]
    assert len(scores) == 4 and scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)
    assert quality.score(odd.limit(0), model).collect() == []


def test_scores_are_density_differences():
    rng = np.random.default_rng(0)
    means, roots = rng.normal(size=(2, 3)), [np.tril(rng.normal(size=(3, 3))) + 3 * np.eye(3) for _ in range(2)]
    constants = tuple(float(np.log(0.5) - np.log(np.diag(r)).sum()) for r in roots)
    model = quality.QualityModel(constants, means, np.array([np.linalg.inv(r) for r in roots]))
    x = rng.normal(size=(20, 3))
    density = [np.exp(-0.5 * np.einsum("ni,ij,nj->n", x - m, np.linalg.inv(r @ r.T), x - m))
               / np.sqrt(np.linalg.det(r @ r.T)) for m, r in zip(means, roots)]
    assert np.allclose(model.score(x), density[1] / (density[0] + density[1]))


def test_features_do_not_depend_on_neighbours():
    texts = ["one one two", None, "", "ABC 12 é\nx", "end"]
    together = quality.features(pa.array(texts))
    alone = np.vstack([quality.features(pa.array([t], pa.string())) for t in texts])
    assert np.allclose(together, alone)


@pytest.mark.parametrize("labels,share", [([1, 1], 1.0), ([0], 0.0), ([], 0.5), ([None, 7], 0.5)])
def test_without_both_classes_all_score_the_known_share(spark, labels, share):
    df = quality.add_statistics(spark.createDataFrame([("a", k) for k in labels], "text string, label int"))
    texts = spark.createDataFrame([("some text",), (None,)], "text string")
    assert [r.score for r in quality.score(texts, quality.fit(df)).collect()] == pytest.approx([share] * 2)
