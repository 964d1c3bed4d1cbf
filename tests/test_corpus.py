"""Cleaning and keyword jobs: DuckDB comparisons, brute-force tokens, edge cases."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pandas as pd
import pytest
import regex

from newsloom.functions.segment import cut_chinese
from newsloom.operators import cleaning, keywords
from newsloom.plans import corpus
from newsloom.sources import sinks

from .conftest import assert_same

CASES = [
    ("strip_emoji", corpus.strip_emoji, corpus.STRIP_EMOJI_SQL),
    ("strip_symbols", corpus.strip_symbols, corpus.STRIP_SYMBOLS_SQL),
    ("script_filter", corpus.script_filter, corpus.SCRIPT_FILTER_SQL),
    ("dedup_paragraphs", corpus.dedup_paragraphs, corpus.DEDUP_PARAGRAPHS_SQL),
    ("date_parts", corpus.date_parts, corpus.DATE_PARTS_SQL),
    ("derive_article_metrics", corpus.derive_article_metrics, corpus.DERIVE_ARTICLE_METRICS_SQL),
    ("clean_corpus", corpus.clean_corpus, corpus.CLEAN_CORPUS_SQL),
    ("corpus_summary_report", corpus.corpus_summary_report, corpus.CORPUS_SUMMARY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb(spark, name, job, sql, which):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(job(spark, tables), tables, sql)


ART = ("article_id bigint, title string, content string, date string, num_words bigint, "
       "max_word_length bigint, frac_chars_non_alphanumeric double, source string, ingested_at timestamp")


def _articles(spark, contents, titles=None):
    titles = titles or [None] * len(contents)
    rows = [(i, t, c, "2020-01-01", 1, 1, 0.1, "s", dt.datetime(2024, 1, 1))
            for i, (t, c) in enumerate(zip(titles, contents))]
    return spark.createDataFrame(rows, ART)


def test_text_edge_cases(spark):
    # Made-up strings covering emoji, accents and separators.
    df = _articles(spark, ["中国AI😀!", "é_1, b-c", None])
    got = {r.article_id: r.content_no_symbols for r in cleaning.strip_symbols(df).collect()}
    assert got[1] == "é_1 bc" and got[2] is None
    no_emoji = {r.article_id: r.content_no_emoji for r in cleaning.strip_emoji(df).collect()}
    assert no_emoji[0] == "中国AI!"
    cleaned = {r.article_id: r.content_clean for r in cleaning.clean_corpus(df).collect()}
    assert cleaned == {0: "中国AI"}
    wide = {r.article_id: r.content_clean for r in cleaning.clean_corpus(df, wide=True).collect()}
    assert wide == {0: "AI"}


def test_script_filter_cases(spark):
    titles = ["中国AI", "", "a b", "abc1", "ab\n", "café", "かな", None]
    df = _articles(spark, [""] * len(titles), titles)
    kept = {r.title for r in cleaning.script_filter(df).collect()}
    assert kept == {"中国AI", "", "a b", "abc1", "ab\n"}
    strict = {r.title for r in cleaning.script_filter(df, strict=True).collect()}
    assert strict == {"中国AI", ""}


def test_dedup_and_idempotence(spark):
    df = _articles(spark, ["b\n\na\nb\n", None, "x"])
    got = {r.article_id: (r.content_unique, r.n_removed) for r in cleaning.dedup_paragraphs(df).collect()}
    assert got == {0: ("b\n\na", 2), 1: (None, None), 2: ("x", 0)}
    once = cleaning.clean_corpus(df)
    twice = cleaning.clean_corpus(once.withColumnRenamed("content_clean", "content").withColumn("date", once["year"].cast("string")))
    assert sorted(r.content_clean for r in once.collect()) == sorted(r.content_clean for r in twice.collect())


# Independent tokenizer for the checks below, written with the `regex` module.
_KEEP = regex.compile(r"^[一-龥A-Za-z]{2,}$")


def _py_tokens(title, lexicon, max_len):
    if title is None:
        return []
    words = []
    for m in regex.finditer(r"[一-龥]+|[\p{L}\p{N}--[一-龥]]+", title.lower(), flags=regex.V1):
        run = m.group(0)
        words.extend(cut_chinese(run, lexicon, max_len) if "一" <= run[0] <= "龥" else [run])
    return [w for w in words if _KEEP.match(w)]


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_word_counts_match_brute_force(spark, which):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    arts = pd.read_parquet(f"{tables}/articles.parquet")
    lex = pd.read_parquet(f"{tables}/seg_lexicon.parquet")
    words = {w.strip() for w in lex["word"] if len(w.strip()) >= 2}
    max_len = max(len(w) for w in words)
    want = collections.Counter()
    for t in arts["title"]:
        want.update(_py_tokens(t, frozenset(words), max_len))
    got = {r.word: r["count"] for r in corpus.title_word_counts(spark, tables).collect()}
    assert got == dict(want)
    top = corpus.title_keywords_top100(spark, tables).collect()
    expect = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert [(r["rank"], r.word, r["count"]) for r in top] == [(i + 1, w, c) for i, (w, c) in enumerate(expect)]


def test_lexicon_case(spark):
    lex = spark.createDataFrame([("中国",), (" 发展",)], "word string")
    df = _articles(spark, ["", ""], ["中国AI发展", "中国的5G"])
    got = {r.word: r["count"] for r in keywords.title_word_counts(df, lex).collect()}
    assert got == {"中国": 2, "ai": 1, "发展": 1}
    toks = sorted((r.article_id, r.pos, r.word) for r in keywords.title_tokens(df, lex).collect())
    assert toks == [(0, 1, "中国"), (0, 2, "ai"), (0, 3, "发展"), (1, 1, "中国")]


def test_keyword_weights_clamp(spark):
    top = spark.createDataFrame([(1, "a", 10), (2, "b", 250), (3, "c", 1000)], "rank int, word string, count bigint")
    got = [r.weight for r in keywords.keyword_weights(top, scale=10).orderBy("rank").collect()]
    assert got == [16.0, 25.0, 42.0]


def test_dashboard_outputs(spark, sf01):
    out = {r.name: r.entries for r in corpus.dashboard_refresh(spark, sf01).collect()}
    assert out["summary"] == 5 and out["top_words"] == 100 and out["charts"] > 10
    charts = corpus.corpus_profile_charts(spark, sf01)
    doc = json.loads(sinks.chart_document(charts).collect()[0].value)
    assert sorted(doc) == [f"chart{i}" for i in range(1, 7)]
    assert doc["chart4"]["labels"] == list(range(2015, 2025))
    assert sum(doc["chart3"]["data"]) == spark.read.parquet(f"{sf01}/articles.parquet").count()


def test_segmenter_in_sql(spark):
    from newsloom.functions.segment import register_segmenter
    lex = spark.createDataFrame([("中国",), ("发展",)], "word string")
    name = register_segmenter(spark, lex)
    got = spark.sql(f"SELECT {name}('中国AI发展') AS w").collect()[0].w
    assert list(got) == ["中国", "ai", "发展"]


def test_segment_variants(spark):
    df = _articles(spark, [""], ["中国发展AI"])
    bigrams = sorted((r.pos, r.word) for r in keywords.title_tokens(df, None).collect())
    assert bigrams == [(1, "中国"), (2, "国发"), (3, "发展"), (4, "ai")]
    # Made-up segmenter standing in for a caller's dictionary tool: keeps each run whole.
    custom = sorted((r.pos, r.word) for r in keywords.title_tokens(df, None, custom=lambda run: [run]).collect())
    assert custom == [(1, "中国发展"), (2, "ai")]


def test_readers_round_trip(spark, tmp_path):
    from newsloom.sources import tables
    # Made-up JSONL records; the .bak file must be skipped by the catalogue reader.
    (tmp_path / "a.jsonl").write_text('{"id": 1, "title": "中国", "content": "x", "num_words": 2}\n'
                                      '{"id": 2, "title": null, "content": "y"}\n', encoding="utf-8")
    (tmp_path / "b.json.bak").write_text('{"id": 3, "title": "old", "content": "z"}\n', encoding="utf-8")
    cat = sorted(tuple(r) for r in tables.read_catalog_folder(spark, str(tmp_path)).collect())
    assert cat == [(1, "中国", "x"), (2, None, "y")]
    arts = tables.read_articles(spark, str(tmp_path / "a.jsonl")).collect()
    assert [r.article_id for r in arts] == [1, 2] and arts[0].num_words == 2 and arts[1].date is None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_source_keywords_match_brute_force(spark, which):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    arts = pd.read_parquet(f"{tables}/articles.parquet")
    lex = pd.read_parquet(f"{tables}/seg_lexicon.parquet")
    words = frozenset(w.strip() for w in lex["word"] if len(w.strip()) >= 2)
    max_len = max(len(w) for w in words)
    per = collections.defaultdict(collections.Counter)
    for t, src in zip(arts["title"], arts["source"]):
        per[src].update(_py_tokens(t, words, max_len))
    want = [(src, i + 1, w, c) for src, cnt in per.items() if cnt
            for i, (w, c) in enumerate(sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:10])]
    got = [(r.source, r["rank"], r.word, r["count"]) for r in corpus.source_title_keywords(spark, tables).collect()]
    key = lambda x: (x[0] is None, x[0] or "", x[1])
    assert sorted(got, key=key) == sorted(want, key=key)


def test_written_outputs_round_trip(spark, tmp_path):
    summary = spark.createDataFrame([(3, 10, 6.5, 4, 2)], "total_articles bigint, max_num_words bigint, "
                                    "avg_num_words double, max_word_length bigint, year_span int")
    sinks.write_summary(summary, str(tmp_path / "summary"))
    assert sinks.read_text_output(spark, str(tmp_path / "summary")).split("\n") == [
        "Total number of JSON objects: 3", "Maximum number of words: 10", "Average number of words: 6.5",
        "Maximum word length: 4", "year: 2"]
    top = spark.createDataFrame([(2, "发展", 5), (1, "中国", 9)], "rank int, word string, count bigint")
    sinks.write_top_words(top, str(tmp_path / "words"), prefix="var jsonData = ")
    text = sinks.read_text_output(spark, str(tmp_path / "words"))
    assert text.startswith("var jsonData = ") and "中国" in text
    assert json.loads(text[len("var jsonData = "):]) == [{"word": "中国", "count": 9}, {"word": "发展", "count": 5}]
    rows = spark.createDataFrame([("chart5", None, None, 2), ("chart5", 3, "3", 1), ("chart3", 1, "Short", 4)],
                                 "chart string, ord int, label string, count bigint")
    sinks.write_charts(rows, str(tmp_path / "charts"))
    doc = json.loads(sinks.read_text_output(spark, str(tmp_path / "charts")))
    assert doc["chart5"] == {"labels": [None, 3], "data": [2, 1]}
    assert doc["chart3"] == {"labels": ["Short"], "data": [4]} and doc["chart1"] == {"labels": [], "data": []}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_profile_cleaned_corpus_uses_kept_rows(spark, which, tmp_path):
    import duckdb
    from newsloom.operators import profile
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW articles AS SELECT * FROM read_parquet('{tables}/articles.parquet')")
    kept_sql = (f"SELECT * EXCLUDE (content_clean) FROM ({corpus._CLEANED_SQL}) "
                f"WHERE NOT regexp_matches(content_clean, '{corpus._NON_SCRIPT_RE2}')")
    con.execute(f"COPY ({kept_sql}) TO '{tmp_path}/kept.parquet' (FORMAT parquet)")
    want = profile.profile_counts(spark.read.parquet(f"{tmp_path}/kept.parquet")).drop("width")
    got = corpus.profile_cleaned_corpus(spark, tables)
    key = lambda r: (r[0], r[1] is None, r[1] or 0)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)
