"""Plan shapes and properties that must hold for any input."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.operators import cleaning, conversations, keywords, profile, similarity
from newsloom.sources.tables import read_table

from .conftest import spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark, sf01):
    plan = _plan(cleaning.clean_corpus(read_table(spark, sf01, "articles")))
    assert "EvalPython" not in plan and "MapInArrow" not in plan


def test_top_k_plan_nodes(spark, sf01):
    counts = keywords.title_word_counts(read_table(spark, sf01, "articles"), read_table(spark, sf01, "seg_lexicon"))
    assert "TakeOrderedAndProject" in _plan(keywords.top_words(counts, 100))
    hits = similarity.top_similar(read_table(spark, sf01, "request_vectors"),
                                  similarity.candidate_vectors(read_table(spark, sf01, "article_vectors"), dedup=False))
    assert "WindowGroupLimit" in _plan(hits)


def test_scan_prunes_columns(spark, sf01):
    plan = _plan(profile.corpus_stats(read_table(spark, sf01, "articles")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "content" not in scan and "title" not in scan


def test_partitioning_does_not_change_results(spark, sf01):
    arts = read_table(spark, sf01, "articles")
    one = spark_rows(profile.profile_counts(arts.coalesce(1)))
    many = spark_rows(profile.profile_counts(arts.repartition(7)))
    assert one == many
    turns = read_table(spark, sf01, "chat_turns")
    assert spark_rows(conversations.trim_history(turns.repartition(5), 1000)) == \
        spark_rows(conversations.trim_history(turns.coalesce(1), 1000))


ART = ("article_id bigint, title string, content string, date string, num_words bigint, "
       "max_word_length bigint, frac_chars_non_alphanumeric double, source string, ingested_at timestamp")

# Text drawn from CJK, Latin, digits, punctuation, emoji, spaces and line breaks.
_TEXT = st.text(alphabet=st.sampled_from(list("中国发展的ab Z9_,.!？\n\t\r") + ["😀", "🇨", "é", "ｱ", "　"]),
                max_size=30)


@settings(max_examples=15, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=20))
def test_cleaning_is_idempotent(spark, texts):
    rows = [(i, None, t, "2020-01-01", 1, 1, 0.1, "s", dt.datetime(2024, 1, 1)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, ART)
    once = cleaning.clean_corpus(df)
    again = cleaning.clean_corpus(once.select("article_id", once["content_clean"].alias("content"),
                                              once["year"].cast("string").alias("date")))
    first = sorted((r.article_id, r.content_clean, r.content_unique) for r in once.collect())
    second = sorted((r.article_id, r.content_clean) for r in again.collect())
    assert [(a, c) for a, c, _ in first] == second
    for _, clean, unique in first:
        lines = clean.split("\n")
        assert unique.split("\n") == list(dict.fromkeys(lines))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=3000), min_size=1, max_size=12),
       st.integers(min_value=0, max_value=6000))
def test_trim_keeps_longest_fitting_suffix(spark, lengths, budget):
    rows = [(1, i, "user", "x" * n, dt.datetime(2024, 1, 1)) for i, n in enumerate(lengths)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, sent_at timestamp")
    kept = sorted(r.turn for r in conversations.trim_history(df, budget).collect())
    start = len(lengths)
    while start > 0 and sum(lengths[start - 1:]) <= budget:
        start -= 1
    assert kept == list(range(start, len(lengths)))


# Values a landing record field may hold: the right type, a wrong type, or null.
_FIELD_VALUES = {
    "id": st.one_of(st.integers(-2**63, 2**63 - 1), st.text(max_size=3), st.floats(allow_nan=False, allow_infinity=False), st.none()),
    "title": st.one_of(st.text(max_size=8), st.integers(0, 9), st.none()),
    "num_words": st.one_of(st.integers(0, 10**6), st.text(max_size=3), st.floats(0, 1, allow_nan=False), st.none()),
    "frac_chars_non_alphanumeric": st.one_of(st.floats(0, 1, allow_nan=False), st.integers(0, 1), st.text(max_size=2)),
}


def _expected_reason(rec: dict) -> str | None:
    """The quarantine rule, stated directly on the Python record."""
    idv = rec.get("id", "missing")
    if not (isinstance(idv, int) and not isinstance(idv, bool)):
        return "bad_id"
    t = rec.get("title")
    n = rec.get("num_words")
    f = rec.get("frac_chars_non_alphanumeric")
    ok = (t is None or isinstance(t, str)) and (n is None or (isinstance(n, int) and not isinstance(n, bool))) \
        and (f is None or (isinstance(f, (int, float)) and not isinstance(f, bool)))
    return None if ok else "bad_type"


@settings(max_examples=12, deadline=None)
@given(st.lists(st.fixed_dictionaries({}, optional=_FIELD_VALUES), min_size=1, max_size=15))
def test_landing_classification(spark, records):
    import json
    from newsloom.operators import landing
    # Made-up landing lines built from generated records.
    rows = [("p.jsonl", i + 1, json.dumps(r, ensure_ascii=i % 2 == 0), dt.datetime(2024, 1, 1))
            for i, r in enumerate(records)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, arrived_at timestamp")
    got = {r.line_no: r.reason for r in landing.parse_lines(df).collect()}
    assert got == {i + 1: _expected_reason(r) for i, r in enumerate(records)}
    for r in landing.valid_records(df).collect():
        rec = records[r.line_no - 1]
        assert r.article_id == rec["id"] and r.title == rec.get("title") and r.num_words == rec.get("num_words")


_FRAME = st.tuples(st.integers(0, 5), st.sampled_from(["ok0", "ok1", "ok2", "err", "bad"]), st.text(max_size=3))


@settings(max_examples=12, deadline=None)
@given(st.lists(_FRAME, min_size=1, max_size=12), st.randoms(use_true_random=False))
def test_reply_assembly_any_order(spark, frames, rnd):
    import json
    import pandas as pd
    from .test_chat_archive import _brute_assemble
    # Made-up frames of one reply: chunks with status 0/1/2, error frames and truncated JSON.
    def text(kind, chunk):
        if kind == "err":
            return json.dumps({"header": {"code": 9}})
        if kind == "bad":
            return '{"header": {"co'
        return json.dumps({"header": {"code": 0}, "payload": {"choices": {"status": int(kind[-1]),
                                                                          "text": [{"content": chunk}]}}})
    rows = [(1, 5, seq, text(kind, chunk), dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i))
            for i, (seq, kind, chunk) in enumerate(frames)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "request_id bigint, conv_id bigint, seq int, frame string, received_at timestamp")
    got = {r.request_id: (r.reply_text, r.complete, r.error_code)
           for r in conversations.assemble_replies(df).collect()}
    want = _brute_assemble(pd.DataFrame(rows, columns=["request_id", "conv_id", "seq", "frame", "received_at"]))
    assert got == want


def test_bucketed_archive_needs_no_shuffle(spark, sf01):
    from newsloom.operators import versions
    from newsloom.sources.tables import write_bucketed
    name = f"archive_{abs(hash(sf01)) % 10**6}_{dt.datetime.now().microsecond}"
    table = write_bucketed(read_table(spark, sf01, "articles"), name, buckets=8)
    plan = _plan(versions.latest_versions(table))
    assert "Exchange" not in plan
    assert spark_rows(versions.latest_versions(table)) == spark_rows(versions.latest_versions(read_table(spark, sf01, "articles")))


def test_read_vectors_keeps_only_full_width(spark, sf01):
    from newsloom.sources.tables import read_vectors
    got = read_vectors(spark, f"{sf01}/article_vectors.parquet")
    raw = read_table(spark, sf01, "article_vectors")
    want = raw.where("embedding IS NOT NULL AND size(embedding) = 768").count()
    assert got.count() == want and got.columns == ["article_id", "embedding"]


def test_order_distribution_puts_null_first(spark, sf01):
    rows = profile.order_distribution(profile.profile_counts(read_table(spark, sf01, "articles"))).collect()
    keys = [(r.chart, r.ord) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] is not None, k[1] or 0))
    assert [k for k in keys if k[0] == "chart5"][0][1] is None
