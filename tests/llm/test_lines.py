import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from newsloom.llm import lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@given(st.binary(max_size=12), st.lists(st.tuples(st.integers(0, 12), st.sampled_from("idc"), st.integers(0, 3)), max_size=4),
       st.integers(0, 3))
def test_banded_distance(a, edits, most):
    b = bytearray(a)
    for at, how, byte in edits:
        b[min(at, len(b)):min(at, len(b)) + (how != "i")] = b"" if how == "d" else bytes([byte])
    assert lines.within_edits(a, bytes(b), most) == (distance(a, b) <= most)


def brute(docs):
    seen = [((i, k), x.encode().strip(b" \t\n\r\x0b\f")) for i, t in docs if t for k, x in enumerate(t.split("\n"))]
    seen = [(at, x) for at, x in seen if x]
    first = {}
    for at, x in sorted(seen):
        first.setdefault(x, at)
    gone = defaultdict(set)
    for at, x in seen:
        if first[x] < at or len(x) >= 20 and any(
                at > f and len(r) >= 20 and abs(len(r) - len(x)) <= 2 and distance(r, x) <= 2 for r, f in first.items()):
            gone[at[0]].add(at[1])
    return {i: t and "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[i]) for i, t in docs}


def test_removed_lines_match_brute_force(spark):
    rng = random.Random(7)
    line = lambda: "".join(rng.choice("abcdé ") for _ in range(rng.choice([10, 25, 40]))) + "x"
    pool = [line() for _ in range(12)]

    def edited(x):
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(x))
            x = x[:at] + rng.choice(["", "z", "q" + x[at]]) + x[at + 1:]
        return rng.choice(["", "  "]) + x + rng.choice(["", "\r"])

    docs = [(i, "\n".join(edited(rng.choice(pool)) if rng.random() < 0.6 else line() for _ in range(rng.randrange(1, 9))))
            for i in range(60)]
    docs += [(100, None), (101, ""), (102, "\n\n"), (103, docs[0][1]), (104, ("w" * 30 + "\n") * 3_000)]
    df = spark.createDataFrame([(i, t, "keep") for i, t in docs], "doc_id long, text string, LINE string")
    out = lines.remove_repeated_lines(df)
    got = {r.doc_id: r for r in out.collect()}
    assert out.columns == [*df.columns, "n_removed"]
    want = brute(docs)
    assert {i: r.text for i, r in got.items()} == want
    assert sum(r.n_removed for r in got.values()) > 3_000 and got[104].n_removed == 2_999


def test_links_grow_with_a_family_of_similar_lines_not_with_its_square():
    def links(n):
        rng = np.random.default_rng(n)
        # Counters in one sentence: any two share its segments, and about one pair in four is near.
        texts = np.frombuffer(b"".join(b"This page was read %03d times" % i for i in rng.permutation(1000)[:n]), np.uint8)
        start = np.arange(n) * 28
        line, other = lines.earlier_alike(np.zeros(n, np.int64), np.ones(n, bool), lines._parities(texts, start, start + 28), 2)
        assert (other < line).all() and len(np.unique(line)) == len(line)
        return len(line)

    assert 0 < links(1000) <= 2 * links(500) + 100


def test_rows_without_id_and_empty_table(spark):
    df = spark.createDataFrame([(None, "the same long line of text"), (1, "the same long line of text")], "doc_id long, text string")
    assert {r.n_removed for r in lines.remove_repeated_lines(df).collect()} == {0}
    assert lines.remove_repeated_lines(df.limit(0)).collect() == []


def test_lines_that_differ_in_every_copy_and_short_lines(spark):
    # Made-up boilerplate: its number changes each time, so no line of it occurs twice.
    docs = [(i, f"This page was read {i + 10} times today\nMore.\nNo. {i}") for i in range(5)]
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[0] == docs[0][1]
    assert all("times today" not in got[i] and "More." not in got[i] and f"No. {i}" in got[i] for i in range(1, 5))


def test_texts_are_put_in_order_without_copying_them_all():
    ids = np.random.default_rng(1).permutation(20_000)
    batch = pa.RecordBatch.from_arrays([pa.array(ids), pa.array([f"{i:01000d}" for i in ids])], names=["doc_id", "text"])
    before, seen = pa.total_allocated_bytes(), []
    for doc_ids, lo, data, offsets in lines._slices_in_order(batch):
        assert pa.total_allocated_bytes() - before < batch.nbytes / 4
        texts = [int(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
        assert texts == doc_ids.slice(lo, len(texts)).to_pylist()
        seen += texts
    assert seen == list(range(20_000))
