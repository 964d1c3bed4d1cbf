"""Conversation and archive jobs: DuckDB comparisons and hand-built cases."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest

from newsloom.operators import conversations, landing, versions
from newsloom.plans import archive, chat

from .conftest import assert_same, spark_rows

CASES = [
    ("conversation_lengths", chat.conversation_lengths, chat.CONVERSATION_LENGTHS_SQL),
    ("trim_history", chat.trim_history, chat.TRIM_HISTORY_SQL),
    ("parse_reply_frames", chat.parse_reply_frames, chat.PARSE_REPLY_FRAMES_SQL),
    ("ingest_landing_articles", archive.ingest_landing_articles, archive.INGEST_LANDING_ARTICLES_SQL),
    ("quarantine_landing_lines", archive.quarantine_landing_lines, archive.QUARANTINE_LANDING_LINES_SQL),
    ("landing_batch_report", archive.landing_batch_report, archive.LANDING_BATCH_REPORT_SQL),
    ("read_catalog", archive.read_catalog, archive.READ_CATALOG_SQL),
    ("latest_article_versions", archive.latest_article_versions, archive.LATEST_ARTICLE_VERSIONS_SQL),
    ("upsert_articles", archive.upsert_articles, archive.UPSERT_ARTICLES_SQL),
    ("encoding_backlog", archive.encoding_backlog, archive.ENCODING_BACKLOG_SQL),
    ("landing_change_types", archive.landing_change_types, archive.LANDING_CHANGE_TYPES_SQL),
    ("landing_duplicate_lines", archive.landing_duplicate_lines, archive.LANDING_DUPLICATE_LINES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb(spark, name, job, sql, which):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(job(spark, tables), tables, sql)


TURNS = "conv_id bigint, turn bigint, role string, text string, sent_at timestamp"
T0 = dt.datetime(2024, 1, 1)


def _turns(spark, convs):
    rows = []
    for cid, lengths in convs.items():
        for i, n in enumerate(lengths):
            rows.append((cid, i, "user" if i % 2 == 0 else "assistant", "x" * n, T0 + dt.timedelta(minutes=i)))
    return spark.createDataFrame(rows, TURNS)


def test_trim_budget_cases(spark):
    df = _turns(spark, {1: [5000, 3000], 2: [5000, 3000, 1], 3: [10, 8001]})
    kept = sorted((r.conv_id, r.turn) for r in conversations.trim_history(df).collect())
    assert kept == [(1, 0), (1, 1), (2, 1), (2, 2)]


def test_requests_json(spark):
    # "app-x" is a made-up application id.
    df = _turns(spark, {7: [3, 4]}).union(_turns(spark, {7: [3]}))  # a repeated row counts once
    row = conversations.build_requests(df, "app-x").collect()[0]
    req = json.loads(row.request)
    assert row.n_messages == 2 and row.n_chars == 7
    assert req["header"] == {"app_id": "app-x", "uid": "1234"}
    assert req["parameter"]["chat"] == {"domain": "general", "random_threshold": 0.5, "max_tokens": 2048,
                                        "auditing": "default"}
    assert [m["role"] for m in req["payload"]["message"]["text"]] == ["user", "assistant"]


FRAMES = "request_id bigint, conv_id bigint, seq int, frame string, received_at timestamp"


def _frame(code, status=None, chunk=None):
    # Made-up reply frame in the logged frame format, for the tests below.
    if code != 0:
        return json.dumps({"header": {"code": code, "message": "err", "sid": "s", "status": 2}})
    return json.dumps({"header": {"code": 0, "message": "Success", "sid": "s", "status": status},
                       "payload": {"choices": {"status": status, "seq": 0,
                                               "text": [{"content": chunk, "role": "assistant", "index": 0}]}}})


def test_assemble_cases(spark):
    rows = [(1, 9, 3, _frame(0, 1, "D"), T0), (1, 9, 0, _frame(0, 0, "A"), T0), (1, 9, 2, _frame(0, 2, "C"), T0),
            (1, 9, 1, _frame(0, 1, "B"), T0), (1, 9, 1, _frame(0, 1, "B"), T0 + dt.timedelta(seconds=5)),
            (2, 9, 0, _frame(0, 0, "A"), T0), (2, 9, 1, _frame(7), T0), (2, 9, 2, _frame(0, 2, "C"), T0),
            (3, 9, 0, _frame(0, 0, "A"), T0),
            (4, 9, 0, _frame(0, 0, "A"), T0), (4, 9, 1, '{"header": {"co', T0), (4, 9, 2, _frame(0, 2, "C"), T0)]
    df = spark.createDataFrame(rows, FRAMES)
    got = {r.request_id: (r.reply_text, r.complete, r.error_code)
           for r in conversations.assemble_replies(df).collect()}
    assert got == {1: ("ABC", True, None), 2: ("A", False, 7), 3: ("A", False, None), 4: ("AC", False, None)}


def _brute_assemble(frames: pd.DataFrame) -> dict:
    out = {}
    for rid, g in frames.groupby("request_id"):
        parsed = {}
        for _, r in g.sort_values("received_at").iterrows():
            try:
                f = json.loads(r.frame)
            except ValueError:
                continue
            parsed.setdefault(r.seq, f)
        text, complete, err = "", False, None
        for seq in sorted(parsed):
            f = parsed[seq]
            code = f.get("header", {}).get("code")
            if code not in (None, 0):
                err = code
                break
            ch = f.get("payload", {}).get("choices", {})
            t = (ch.get("text") or [{}])[0].get("content")
            text += t or ""
            if ch.get("status") == 2:
                complete = sorted(k for k in parsed if k <= seq) == list(range(seq + 1))
                break
        out[rid] = (text, complete, err)
    return out


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_assemble_matches_brute_force(spark, which):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    want = _brute_assemble(pd.read_parquet(f"{tables}/reply_frames.parquet"))
    got = {r.request_id: (r.reply_text, r.complete, r.error_code)
           for r in chat.assemble_chat_replies(spark, tables).collect()}
    assert got == want


def test_append_replies(spark, sf01):
    out = chat.append_assistant_replies(spark, sf01)
    turns = spark.read.parquet(f"{sf01}/chat_turns.parquet").dropDuplicates(["conv_id", "turn"])
    done = chat.assemble_chat_replies(spark, sf01).where("complete").count()
    assert out.count() == turns.count() + done
    assert out.groupBy("conv_id", "turn").count().where("count > 1").count() == 0


LINES = "file_name string, line_no bigint, line string, arrived_at timestamp"


def test_landing_reasons(spark):
    # Made-up landing lines covering each quarantine reason.
    rows = [("a.jsonl", 1, '  {"id": 1, "title": "t", "num_words": 3}\r', T0),
            ("a.jsonl", 2, "   ", T0), ("a.jsonl", 3, '{"id": 2', T0), ("a.jsonl", 4, '{"id": "3"}', T0),
            ("a.jsonl", 5, '{"id": 4, "num_words": "5"}', T0), ("a.jsonl", 6, '[1]', T0),
            ("a.jsonl", 7, '{"id": 5, "frac_chars_non_alphanumeric": 0.5, "tags": [1], "title": null}', T0),
            ("a.jsonl", 8, '{"id": 6} x', T0), ("a.jsonl", 9, '{"id": 7}{"id": 8}', T0),
            ("a.jsonl", 10, '{"id": 9, "title": "a} b\\"}"}', T0),
            ("b.json.bak", 1, "junk", T0)]
    df = spark.createDataFrame(rows, LINES)
    q = {r.line_no: r.reason for r in landing.quarantine(df).collect()}
    assert q == {2: "empty", 3: "not_json", 4: "bad_id", 5: "bad_type", 6: "not_json", 8: "not_json",
                 9: "not_json"}
    v = {r.article_id: r for r in landing.valid_records(df).collect()}
    assert sorted(v) == [1, 5, 9] and v[1].num_words == 3 and v[5].frac_chars_non_alphanumeric == 0.5
    assert v[9].title == 'a} b"}'
    rep = {r.file_name: (r.n_lines, r.skipped, r.n_valid, r.n_invalid) for r in landing.batch_report(df).collect()}
    assert rep == {"a.jsonl": (10, False, 3, 7), "b.json.bak": (1, True, 0, 0)}


def test_upsert_is_idempotent_and_changes(spark, sf01):
    a = spark.read.parquet(f"{sf01}/articles.parquet")
    lines = spark.read.parquet(f"{sf01}/landing_lines.parquet")
    once = versions.upsert(a, lines)
    # Re-merging the merged table with the same landing lines changes nothing.
    again = versions.upsert(once.withColumnRenamed("updated_at", "ingested_at"), lines)
    assert spark_rows(once) == spark_rows(again)
    kinds = {r.change for r in versions.change_types(a, lines).collect()}
    assert kinds <= {"insert", "update", "unchanged", "superseded"}


def test_suffix_chars_across_chunks(spark):
    lengths = [3, 0, 7, 1, 5, 2, 9, 4]
    df = _turns(spark, {5: lengths})
    got = {r.turn: r.suffix_chars for r in conversations.with_suffix_chars(df, chunk=3).collect()}
    assert got == {i: sum(lengths[i:]) for i in range(len(lengths))}


def test_append_turns_and_reset(spark):
    hist = _turns(spark, {1: [3, 4], 2: [5]})
    new = spark.createDataFrame([(1, "user", "hi", T0 + dt.timedelta(hours=1)), (3, "user", "new", T0)],
                                "conv_id bigint, role string, text string, sent_at timestamp")
    kept = sorted((r.conv_id, r.turn, r.text) for r in conversations.append_turns(hist, new).collect())
    assert kept == [(1, 0, "xxx"), (1, 1, "xxxx"), (1, 2, "hi"), (2, 0, "xxxxx"), (3, 0, "new")]
    reset = sorted((r.conv_id, r.turn, r.text) for r in conversations.append_turns(hist, new, reset=True).collect())
    assert reset == [(1, 0, "hi"), (2, 0, "xxxxx"), (3, 0, "new")]


def test_landing_files_to_lines(spark, tmp_path):
    from newsloom.sources.tables import read_landing_files
    # Made-up landing batch: a JSONL file with a blank and a '\r' line, and a manifest.
    (tmp_path / "zh" / "d1").mkdir(parents=True)
    (tmp_path / "zh" / "d1" / "part-0.jsonl").write_bytes('{"id": 1}\n\n{"id": 2}\r\n'.encode())
    (tmp_path / "manifest-0.txt").write_bytes(b"batch 0 ok")
    got = sorted((r.file_name, r.line_no, r.line) for r in read_landing_files(spark, str(tmp_path)).collect())
    assert got == [("manifest-0.txt", 1, "batch 0 ok"), ("zh/d1/part-0.jsonl", 1, '{"id": 1}'),
                   ("zh/d1/part-0.jsonl", 2, ""), ("zh/d1/part-0.jsonl", 3, '{"id": 2}\r')]
    lines = read_landing_files(spark, str(tmp_path))
    assert {r.article_id for r in landing.valid_records(lines).collect()} == {1, 2}
    assert [r.reason for r in landing.quarantine(lines).collect()] == ["empty"]


def test_raw_file_stream_ingest(spark, tmp_path):
    from newsloom.sources.tables import read_landing_file_stream, read_landing_files
    from newsloom.streaming import ingest
    # Made-up landing files: an update of article 1, a new article 7 and a bad line.
    land = tmp_path / "landing"
    land.mkdir()
    (land / "a.jsonl").write_bytes('{"id": 1, "title": "v2"}\n{"id": 7, "title": "n"}\n'.encode())
    (land / "b.jsonl").write_bytes('{"id": "x"}\n{"id": 1, "title": "v3"}\n'.encode())
    base = spark.createDataFrame([(1, "v1", None, None, None, None, None, None, T0)],
                                 "article_id bigint, title string, content string, date string, num_words bigint, "
                                 "max_word_length bigint, frac_chars_non_alphanumeric double, source string, "
                                 "ingested_at timestamp")
    state = str(tmp_path / "state")
    q = ingest.start_landing_ingest(read_landing_file_stream(spark, str(land)), state)
    q.awaitTermination()
    got = sorted((r.article_id, r.title) for r in ingest.current_archive(spark, base, state).collect())
    want = sorted((r.article_id, r.title) for r in versions.upsert(base, read_landing_files(spark, str(land))).collect())
    assert got == want and len(got) == 2
    assert [r.reason for r in ingest.quarantined_lines(spark, state).collect()] == ["bad_id"]
    compacted = ingest.compact(spark, base, state, str(tmp_path / "base2"))
    assert sorted((r.article_id, r.title) for r in compacted.collect()) == got


def test_duplicate_records_by_hand(spark):
    # Made-up archive row and landing lines: an exact repeat, a changed title and an unknown id.
    base = spark.createDataFrame([(1, "a", None, None, None, None, None, None, T0)],
                                 "article_id bigint, title string, content string, date string, num_words bigint, "
                                 "max_word_length bigint, frac_chars_non_alphanumeric double, source string, "
                                 "ingested_at timestamp")
    lines = spark.createDataFrame([("f.jsonl", 1, '{"id": 1, "title": "a"}', T0), ("f.jsonl", 2, '{"id": 1, "title": "b"}', T0),
                                   ("f.jsonl", 3, '{"id": 2, "title": "a"}', T0)], LINES)
    got = [(r.line_no, r.article_id) for r in versions.duplicate_records(base, lines).collect()]
    assert got == [(1, 1)]


def test_very_long_landing_line(spark):
    # Made-up line: a 300,000-character title full of escapes and quotes.
    title = ('ab\\"c\\\\d\\u4e2d' * 25000)
    line = '{"id": 11, "title": "' + title + '"}'
    df = spark.createDataFrame([("big.jsonl", 1, line, T0), ("big.jsonl", 2, line + " x", T0)], LINES)
    assert [r.article_id for r in landing.valid_records(df).collect()] == [11]
    assert [(r.line_no, r.reason) for r in landing.quarantine(df).collect()] == [(2, "not_json")]
