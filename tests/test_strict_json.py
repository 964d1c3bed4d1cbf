"""Only texts that are one JSON value as a whole count as JSON."""

import datetime as dt

from newsloom.operators.conversations import parse_reply_frames
from newsloom.operators.landing import parse_lines

NOT_JSON = ['{"id": 1}}', '{"id": 2}]}', '{"id": 3},}', '{"id": 4} x', '{"id": 5}{"id": 6}', '{"id": 7},', '{"id": 8', "{'id': 9}]"]
AT = dt.datetime(2024, 1, 1)


def test_landing_lines(spark):
    lines = {**dict.fromkeys(NOT_JSON, "not_json"), "　 \t": "empty", '　{"id": 1}　\r': None, "[1]": "not_json",
             '﻿{"id": 1}': "not_json", '{"id": 1, "title": "a } x ] \\" ,"}': None}
    df = spark.createDataFrame([("a.jsonl", i, x, AT) for i, x in enumerate(lines)],
                               "file_name string, line_no long, line string, arrived_at timestamp")
    parsed = parse_lines(df)
    assert {r.line: r.reason for r in parsed.collect()} == lines
    plan = parsed.where("reason is null")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") <= 1


def test_reply_frames(spark):
    frames = {**dict.fromkeys(NOT_JSON, False), "[1] x": False, '"a" b': False, "1 2": False, '{"header": {"code": 0}}': True, "[1, 2]": True,
              "": False}
    df = spark.createDataFrame([(i, 1, 0, x, AT) for i, x in enumerate(frames)],
                               "request_id long, conv_id long, seq int, frame string, received_at timestamp")
    got = {r.request_id: r.parsed for r in parse_reply_frames(df).collect()}
    assert [got[i] for i in range(len(frames))] == list(frames.values())


def test_of_a_repeated_key_the_last_value_counts(spark):
    df = spark.createDataFrame([("a.jsonl", 1, '{"id": 1, "title": "old", "id": 2, "title": "new"}', AT)],
                               "file_name string, line_no long, line string, arrived_at timestamp")
    row = parse_lines(df).first()
    assert (row.reason, row.article_id, row.title) == (None, 2, "new")
    frame = '{"header": {"code": 1, "code": 0}, "payload": {"choices": {"status": 1, "status": 2, "text": [{"content": "a", "content": "b"}]}}}'
    df = spark.createDataFrame([(1, 1, 0, frame, AT)], "request_id long, conv_id long, seq int, frame string, received_at timestamp")
    row = parse_reply_frames(df).first()
    assert (row.parsed, row.code, row.status, row.chunk) == (True, 0, 2, "b")
