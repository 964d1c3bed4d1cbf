import datetime as dt
import json
import os

import pytest

from newsloom.plans import corpus, site
from newsloom.sources import sinks, snapshots

AT = dt.datetime(2030, 1, 1)


@pytest.fixture()
def tables(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("articles", "landing_lines", "seg_lexicon"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def state(spark, folder):
    """All that a reader of the site sees."""
    now = snapshots.current_snapshot(spark, folder)
    return now, {name: sorted(map(str, (spark.read.text if name in ("summary", "charts", "top_words") else spark.read.parquet)(
        path).collect())) for name, path in now.paths.items()}


def land(spark, tables, line):
    (spark.createDataFrame([("new.jsonl", 1, line, AT)], "file_name string, line_no long, line string, arrived_at timestamp")
     .write.mode("append").parquet(f"{tables}/landing_lines.parquet"))


def test_outputs_equal_those_of_the_single_jobs(spark, tables, tmp_path):
    land(spark, tables, '{"id": 5, "title": "cut off')
    rows = site.refresh_site_after_landing(spark, tables, str(tmp_path / "site"))
    assert rows.columns == ["output", "ord", "label", "count"]
    now, seen = state(spark, str(tmp_path / "site"))
    merged = tmp_path / "merged"
    spark.read.parquet(now.paths["articles"]).write.parquet(str(merged / "articles.parquet"))
    spark.read.parquet(f"{tables}/seg_lexicon.parquet").write.parquet(str(merged / "seg_lexicon.parquet"))
    charts = {tuple(r) for r in corpus.corpus_profile_charts(spark, str(merged)).collect()}
    words = {("top_words", *r) for r in corpus.title_keywords_top100(spark, str(merged)).collect()}
    assert {tuple(r) for r in rows.collect()} == charts | words
    assert len(seen["summary"]) == 5 and len(seen["charts"]) == len(seen["top_words"]) == 1 and seen["quarantine"]
    ids = [r.article_id for r in spark.read.parquet(now.paths["articles"]).select("article_id").collect()]
    assert len(ids) == len(set(ids))


def test_readers_see_the_old_state_until_the_new_one_is_complete(spark, tables, tmp_path, monkeypatch):
    folder = str(tmp_path / "site")
    assert snapshots.current_snapshot(spark, folder) is None
    site.refresh_site_after_landing(spark, tables, folder)
    old = state(spark, folder)
    site.refresh_site_after_landing(spark, tables, folder)
    assert state(spark, folder) == old

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    # A made-up landed article.
    land(spark, tables, json.dumps({"id": 987654321, "title": "harbour", "content": "text", "date": "2019-05-05", "num_words": 1}))
    monkeypatch.setattr(sinks, "write_top_words", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        site.refresh_site_after_landing(spark, tables, folder)
    assert state(spark, folder) == old
    monkeypatch.undo()
    site.refresh_site_after_landing(spark, tables, folder)
    now, seen = state(spark, folder)
    assert now.version == 2 and len(seen["articles"]) == len(old[1]["articles"]) + 1
