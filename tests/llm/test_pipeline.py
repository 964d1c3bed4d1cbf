import os

import pytest

import corpus_pipeline
from newsloom.llm import quality


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_keeps_its_contract(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns[:len(columns)] == columns
        counts.append(docs.count())
    assert docs.columns == [*columns, "copies"]
    assert before > counts[0] == counts[1] > counts[2] > counts[3] >= counts[4] > 0


@pytest.mark.parametrize("empty", ["documents", "labels", "benchmark"])
def test_an_empty_table_is_no_error(spark, tmp_path, empty):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet"))
        (table.limit(0) if name == empty else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert (mix.count() == 0) == (empty == "documents")
    assert quality.document_quality(spark, str(tmp_path)).count() == (0 if empty == "documents" else 200)


def test_each_stage_decides_on_texts(spark, tmp_path):
    good = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))
    benchmark = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "benchmark.parquet"))
    text = good.join(labels.where("quality = 1"), "doc_id").where("lang = 'en' and length(text) between 2000 and 4000").first().text
    item = benchmark.where("length(text) > 80").first().text
    # Made up for the test: a copy, a repeated line, a benchmark passage, and noise.
    added = [(-5, text), (-4, text), (-3, text + "\n" + item + "\n" + text[::-1]), (-2, "$$$ @@ ## " * 200)]
    rows = spark.createDataFrame([(i, t, "en", "own", len(t)) for i, t in added], good.schema)
    good.union(rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = good.union(rows), []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        kept.append({r.doc_id for r in docs.where("doc_id < 0").select("doc_id").collect()})
    assert -2 not in kept[0] and {-5, -4} <= kept[0]
    assert {-5, -4} <= kept[1]
    assert -3 not in kept[3]
