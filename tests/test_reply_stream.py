"""Replies whose frames arrive after their streaming state was dropped."""

import json
from datetime import datetime, timedelta

from newsloom.operators.conversations import assemble_replies
from newsloom.sources.tables import REPLY_FRAME_SCHEMA
from newsloom.streaming import replies


def _frame(request, seq, text, status, day):
    # Chat frames below are made up for the test.
    frame = {"header": {"code": 0}, "payload": {"choices": {"status": status, "text": [{"content": text}]}}}
    return request, 7, seq, json.dumps(frame), datetime(2024, 1, 1) + timedelta(days=day, seconds=seq)


def test_frames_after_dropped_state_join_their_reply(spark, tmp_path):
    source, state = str(tmp_path / "frames"), str(tmp_path / "state")
    arrivals = [[_frame(1, 0, "A", 0, 0), _frame(1, 1, "B", 1, 0)], [_frame(2, 0, "x", 2, 500)],
                [_frame(3, 0, "y", 1, 501)], [_frame(1, 2, "C", 2, 502), _frame(2, 0, "x", 2, 503)]]
    for rows in arrivals:
        spark.createDataFrame(rows, REPLY_FRAME_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        replies.start_reply_assembly(replies.read_frame_stream(spark, source), state, state_partitions=2).awaitTermination()
    got = {r.request_id: (r.conv_id, r.reply_text, r.complete) for r in replies.assembled_replies(spark, state).collect()}
    assert got == {1: (7, "ABC", True), 2: (7, "x", True), 3: (7, "y", False)}


def test_ties_between_frames_received_together(spark):
    a, b = _frame(1, 0, "a", 2, 0), _frame(1, 0, "b", 2, 0)
    rows = [(1, 9, *b[2:]), (1, 8, *a[2:])]
    got = assemble_replies(spark.createDataFrame(rows, REPLY_FRAME_SCHEMA)).first()
    assert (got.conv_id, got.reply_text) == (8, "a")
