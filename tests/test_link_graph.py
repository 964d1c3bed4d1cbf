"""Graph layers over a free graph, hit rates and the chat report, against direct computations."""

import json
from datetime import date, datetime, timedelta

import numpy as np

from newsloom.operators import conversations, similarity
from newsloom.sources.tables import REPLY_FRAME_SCHEMA


def test_hit_rate_counts_misses_and_skips_requests_without_article(spark):
    hits = spark.createDataFrame([(1, 10, 1), (1, 11, 2), (2, 10, 1), (2, 12, 3)], "request_id long, article_id long, rank int")
    origins = spark.createDataFrame([(1, 10), (2, 12), (3, 10), (4, None)], "request_id long, article_id long")
    got = [tuple(r) for r in similarity.hit_rate(hits, origins).orderBy("k").collect()]
    assert got == [(k, 3, n, n / 3) for k, n in zip(range(1, 6), (1, 1, 2, 2, 2))]
    assert [tuple(r) for r in similarity.hit_rate(hits, origins.limit(0), 1).collect()] == [(1, 0, 0, None)]


def test_service_report(spark):
    start = datetime(2024, 3, 1, 23, 59, 50)

    # Chat frames below are made up for the test.
    def frame(request, seq, second, status, code=0):
        text = json.dumps({"header": {"code": code}, "payload": {"choices": {"status": status, "text": []}}})
        return request, 1, seq, text, start + timedelta(seconds=second)

    rows = [frame(1, 0, 0, 0), frame(1, 1, 15, 2), frame(1, 1, 40, 2), frame(2, 0, 1, 2), frame(3, 0, 0, 0, 500),
            frame(4, 0, 0, 0), frame(5, 0, 10, 0), (6, 1, 0, "{", start)]
    got = conversations.service_report(spark.createDataFrame(rows, REPLY_FRAME_SCHEMA)).orderBy("day").collect()
    assert [tuple(r) for r in got] == [(date(2024, 3, 1), 5, 2, 1, 2, 7.5), (date(2024, 3, 2), 1, 0, 0, 1, None)]
