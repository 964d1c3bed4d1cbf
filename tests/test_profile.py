"""Profile jobs against DuckDB, plus hand-derived edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from newsloom.operators import profile
from newsloom.plans import dashboard

from .conftest import assert_same, spark_rows

CASES = [
    ("corpus_stats", dashboard.corpus_stats, dashboard.CORPUS_STATS_SQL),
    ("year_span", dashboard.year_span, dashboard.YEAR_SPAN_SQL),
    ("bin_widths", dashboard.bin_widths, dashboard.BIN_WIDTHS_SQL),
    ("word_count_histogram", dashboard.word_count_histogram, dashboard.WORD_COUNT_HISTOGRAM_SQL),
    ("word_length_histogram", dashboard.word_length_histogram, dashboard.WORD_LENGTH_HISTOGRAM_SQL),
    ("symbol_ratio_histogram", dashboard.symbol_ratio_histogram, dashboard.SYMBOL_RATIO_HISTOGRAM_SQL),
    ("length_category_counts", dashboard.length_category_counts, dashboard.LENGTH_CATEGORY_COUNTS_SQL),
    ("yearly_counts", dashboard.yearly_counts, dashboard.YEARLY_COUNTS_SQL),
    ("monthly_counts", dashboard.monthly_counts, dashboard.MONTHLY_COUNTS_SQL),
    ("source_profile", dashboard.source_profile, dashboard.SOURCE_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb(spark, name, job, sql, which):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(job(spark, tables), tables, sql)


ART = ("article_id bigint, title string, content string, date string, num_words bigint, "
       "max_word_length bigint, frac_chars_non_alphanumeric double, source string, ingested_at timestamp")


def _articles(spark, rows):
    full = [(i, None, None, r.get("date"), r.get("nw"), r.get("wl"), r.get("ratio"), None,
             dt.datetime(2024, 1, 1)) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, ART)


def test_word_count_bins_by_hand(spark):
    vals = [0, 1, 23, 62, 63, 124, 558, 559, 1000, 1001, 2000, 2001, None]
    df = _articles(spark, [{"nw": v} for v in vals])
    assert spark_rows(profile.bin_widths(df))[0][0] == 62
    got = {r["label"]: r["count"] for r in profile.word_count_histogram(df).collect()}
    assert got["0-62"] == 4 and got["63-124"] == 2 and got["497-558"] == 1 and got["559-620"] == 6
    cats = {r["category"]: r["count"] for r in profile.length_category_counts(df).collect()}
    assert cats == {"Short": 9, "Medium": 2, "Long": 2}


def test_word_length_bins_by_hand(spark):
    df = _articles(spark, [{"wl": v} for v in [1, 2, 4, 4, 9, 10, 12]])
    got = {r["label"]: r["count"] for r in profile.word_length_histogram(df).collect()}
    assert got == {"0-1": 1, "1-2": 1, "3-4": 2, "8-9": 1, "9-10": 2}


def test_ratio_bins_by_hand(spark):
    df = _articles(spark, [{"ratio": v} for v in [0.0, 0.024, 0.025, 0.09, 0.461]])
    got = {r["label"]: r["count"] for r in profile.symbol_ratio_histogram(df).collect()}
    assert got == {"0-0.024": 2, "0.025-0.048": 1, "0.073-0.096": 1, "0.097-0.120": 1}
    zero = _articles(spark, [{"ratio": 0.0}, {"ratio": 0.001}])
    bins = sorted((r["bin"], r["count"], r["width"]) for r in profile.symbol_ratio_histogram(zero).collect())
    assert bins == [(1, 1, 0.0), (5, 1, 0.0)]


def test_dates_years_and_months_by_hand(spark):
    dates = ["2014-12-31", "2015-01-01", "2023-07-04", "2023-07-05T10:00:00", "junk"]
    df = _articles(spark, [{"date": d} for d in dates])
    assert spark_rows(profile.year_span(df)) == [(2014, 2023, 9)]
    years = dict(spark_rows(profile.yearly_counts(df)))
    assert years[2015] == 1 and years[2023] == 2 and sum(years.values()) == 3 and len(years) == 10
    months = dict((r["month"], r["count"]) for r in profile.monthly_counts(df).collect())
    assert months == {None: 1, 1: 1, 7: 2, 12: 1}


def test_empty_input(spark):
    df = _articles(spark, [])
    stats = profile.corpus_stats(df).collect()[0]
    assert stats["n_rows"] == 0 and stats["avg_num_words"] is None
    assert profile.word_count_histogram(df).count() == 0
    assert sorted(r["count"] for r in profile.yearly_counts(df).collect()) == [0] * 10


def test_histograms_sum_to_row_count(spark, sf01):
    from newsloom.sources.tables import read_table
    arts = read_table(spark, sf01, "articles")
    n = arts.count()
    rows = profile.profile_counts(arts).collect()
    for chart in ("chart1", "chart2", "chart3", "chart5", "chart6"):
        assert sum(r["count"] for r in rows if r["chart"] == chart) == n


def test_profile_plan_has_no_python(spark, sf01):
    from newsloom.sources.tables import read_table
    plan = profile.profile_counts(read_table(spark, sf01, "articles"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
