"""Line dedup: lines that repeat across the corpus, and lines a few edits away from them.

An edit-distance join by segments. Every line is cut into one more segment than
the edits allowed, so a line within that distance holds at least one segment
unchanged, near its old place. Hashes of segments and of the substrings that may
match them, by length and place, are counted first; lines meet at those that two of
them share. A line goes as soon as one earlier line is near it, so the lines of a
hash are tried from the earliest on, and each gets at most one candidate there. It is
verified with an edit distance over a narrow band of bit vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsloom.functions.sieve import key_sieve, may_hold
from newsloom.llm import bytewords as bw
from newsloom.llm.frames import ROWS, read_text_table, stored, without

#: Shorter lines (UTF-8 bytes, without surrounding white space) only match equal ones: two edits change too much of them.
MIN_BYTES = 20
#: Edits (inserted, deleted or changed bytes) within which a line counts as a copy.
MAX_EDITS = 2


def line_spans(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Start, end, text and 0-based number of every line long enough, without surrounding white space."""
    breaks = np.flatnonzero(data == 10)
    first = np.searchsorted(breaks, offsets)
    count = np.diff(first) + 1
    row = np.repeat(np.arange(len(count)), count)
    head = first[:-1] + np.arange(len(count))
    start, end = np.empty(len(row), np.int64), np.empty(len(row), np.int64)
    inner = np.ones(len(row), bool)
    inner[head] = False
    start[head], start[inner] = offsets[:-1], breaks + 1
    inner[:] = True
    inner[head + count - 1] = False
    end[head + count - 1], end[inner] = offsets[1:], breaks
    solid = np.flatnonzero(bw.NOT_SPACE[data])
    a, b = np.searchsorted(solid, start), np.searchsorted(solid, end)
    at = np.flatnonzero(b > a)
    start, end = solid[a[at]], solid[b[at] - 1] + 1
    long = end - start >= min_bytes
    at = at[long]
    return start[long], end[long], row[at], at - head[row[at]]


def within_edits(a: bytes, b: bytes, most: int) -> bool:
    """Whether ``a`` becomes ``b`` in at most ``most`` inserted, deleted or changed bytes.

    Each diagonal of the band is one bit vector of mismatches; a step runs along
    it to the next mismatch by bit arithmetic, and an edit moves one diagonal.
    """
    if abs(len(a) - len(b)) > most:
        return False
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    differ = {}
    for d in range(-most, most + 1):
        i = max(0, -d)
        n = min(len(a) - i, len(b) - i - d)
        bits = np.packbits(x[i:i + n] != y[i + d:i + d + n], bitorder="little").tobytes() if n > 0 else b""
        differ[d] = int.from_bytes(bits, "little") << i | 1 << i + max(n, 0)

    def run(d: int, i: int) -> int:
        rest = differ[d] >> i
        return i + (rest & -rest).bit_length() - 1 if rest else i

    reach = {0: run(0, 0)}
    goal = len(b) - len(a)
    for _ in range(most):
        if reach.get(goal, -1) >= len(a):
            return True
        step = {}
        for d in range(-most, most + 1):
            tries = [reach[e] + by for e, by in ((d, 1), (d - 1, 0), (d + 1, 1)) if e in reach]
            tries = [i for i in (min(t, len(a), len(b) - d) for t in tries) if i >= max(0, -d)]
            if tries:
                step[d] = run(d, max(tries))
        reach = step
    return reach.get(goal, -1) >= len(a)


def _segments(length: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Place and length of each of the ``edits + 1`` segments of lines of these lengths."""
    cuts = [length * i // (edits + 1) for i in range(edits + 2)]
    return [(a, b - a) for a, b in zip(cuts[:-1], cuts[1:])]


def _keys(sums: bw.WordRuns, start: np.ndarray, size: np.ndarray, length: np.ndarray, i: int) -> np.ndarray:
    return bw.mix(sums.at(start, size) + length.astype(np.uint64) * np.uint64(64) + np.uint64(i))


def _byte_runs(data: np.ndarray) -> bw.WordRuns:
    return bw.WordRuns(data.astype(np.uint64) + np.uint64(1))


def _probes(sums: bw.WordRuns, start: np.ndarray, end: np.ndarray, edits: int) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Substrings of each line that could be a segment of a line within ``edits`` that is not shorter.

    Yields whether they are the line's own segments, which lines, and the keys.
    """
    length = end - start
    for shift in range(-edits, 1):
        other = length - shift
        for i, (place, size) in enumerate(_segments(other, edits)):
            low = max(-i, shift - (edits - i))
            high = min(i, shift + (edits - i))
            for move in range(low, high + 1):
                fits = np.flatnonzero((place + move >= 0) & (place + move + size <= length))
                yield shift == move == 0, fits, _keys(sums, start[fits] + place[fits] + move, size[fits], other[fits], i)


def _parities(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line, bits that tell which bytes, and which pairs of neighbouring bytes, stand in it an odd number of times.

    One edit changes at most two bits of the first and four of the second.
    """
    one, low = np.uint64(1), np.uint64(63)
    byte = data.astype(np.uint64)
    pair = bw.mix(byte[:-1] * np.uint64(256) + byte[1:])
    odd = [np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(one << (x & low))]) for x in (byte, pair)]
    return odd[0][end] ^ odd[0][start], odd[1][end - 1] ^ odd[1][start]


def _distinct(lines: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Places of the first copy of each line that is not among ``seen``."""
    line, at = np.unique(lines, return_index=True)
    return at[~np.isin(line, seen)]


def _slices_in_order(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, int, np.ndarray, np.ndarray]]:
    """Slices of the texts (second column) by ascending id (first column), with the ids. Only some rows are copied at a time."""
    order = pc.sort_indices(batch.column(0))
    for i in range(0, len(batch), ROWS):
        part = batch.take(order.slice(i, ROWS))
        for lo, _, data, offsets in bw.text_slices(part.column(1)):
            yield part.column(0), lo, data, offsets


def _line_keys(docs: DataFrame, min_bytes: int, edits: int, shared: Broadcast | None = None) -> DataFrame:
    """``key, line, own, bytes, pairs, doc_id, number, body`` for the segments (``own``) and probes of every line.

    ``bytes`` and ``pairs`` are the line's parities, ``doc_id`` and ``number`` tell
    where it first stands in the batch. With a sieve ``shared``, only keys that it
    may hold, and for each line with such a key one more row with its ``body``;
    without one, only the first three columns.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = "key bigint, line bigint, own boolean"
    if shared is not None:
        schema += f", bytes bigint, pairs bigint, doc_id {kind}, number bigint, body binary"

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.zeros(0, np.uint64)
            # In order of doc_id, so that the first copy met is the earliest of the batch.
            for ids, lo, data, offsets in _slices_in_order(batch):
                start, end, row, number = line_spans(data, offsets, min_bytes)
                line = bw.span_hashes(data, start, end)
                at = _distinct(line, seen)
                if not len(at):
                    continue
                line, doc, number = line[at], ids.take(pa.array(lo + row[at])), number[at]
                seen = np.concatenate([seen, line])
                odd = _parities(data, start[at], end[at])
                met = np.zeros(len(at), bool)

                def rows(own: bool, fits: np.ndarray, key: np.ndarray, body: list[bytes] | None = None) -> pa.RecordBatch:
                    first = [pa.array(key.view(np.int64)), pa.array(line[fits].view(np.int64)), pa.array(np.full(len(key), own))]
                    if shared is None:
                        return pa.RecordBatch.from_arrays(first, names=["key", "line", "own"])
                    return pa.RecordBatch.from_arrays(
                        [*first, *(pa.array(x[fits].view(np.int64)) for x in odd), doc.take(pa.array(fits)), pa.array(number[fits]),
                         pa.nulls(len(key), pa.binary()) if body is None else pa.array(body, pa.binary())],
                        names=["key", "line", "own", "bytes", "pairs", "doc_id", "number", "body"])

                for own, fits, key in _probes(_byte_runs(data), start[at], end[at], edits):
                    if shared is not None:
                        hit = may_hold(shared.value, key)
                        fits, key = fits[hit], key[hit]
                        met[fits] = True
                    yield rows(own, fits, key)
                if met.any():
                    held = np.flatnonzero(met)
                    yield rows(False, held, line[held], [data[a:b].tobytes() for a, b in zip(start[at[held]], end[at[held]])])

    return docs.mapInArrow(kernel, schema)


def earlier_alike(key: np.ndarray, own: np.ndarray, odd: tuple[np.ndarray, np.ndarray], edits: int,
                  every: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For lines sorted by key and place: pairs of a line and an earlier one of its key that may be near it.

    Earlier lines are tried from the first on, and a line is done at its first
    hit, so it has at most one pair. Lines marked in ``every`` get all their pairs
    and the others none.
    """
    start = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), np.arange(len(key)), 0))
    todo = np.flatnonzero((start < np.arange(len(key))) & (True if every is None else every))
    tried = start[todo]
    found = []
    while len(todo):
        near = own[todo] | own[tried]
        for bits, most in zip(odd, (2 * edits, 4 * edits)):
            near &= np.bitwise_count(bits[todo] ^ bits[tried]) <= most
        found.append((todo[near], tried[near]))
        left = tried + 1 < todo
        if every is None:
            left &= ~near
        todo, tried = todo[left], tried[left] + 1
    return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))


def _candidates(keys: DataFrame, edits: int, every: Broadcast | None = None) -> DataFrame:
    """``line, other, other_first``: distinct pairs of ``earlier_alike`` over all keys."""
    first = keys.schema["first"].dataType.simpleString()

    def pairs(table: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(table).combine_chunks()
        key, line, *odd = (rows[c].to_numpy() for c in ("key", "line", "bytes", "pairs"))
        chosen = None if every is None else may_hold(every.value, line.view(np.uint64))
        a, b = earlier_alike(key, rows["own"].to_numpy(), odd, edits, chosen)
        return pa.RecordBatch.from_arrays([pa.array(line[a]), pa.array(line[b]), rows["first"].combine_chunks().take(pa.array(b))],
                                          names=["line", "other", "other_first"])

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            key = batch.column(0).to_numpy()
            # Lines of the last key may go on in the next batch.
            last = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if last or held and len(key) and held[-1].column(0)[-1].as_py() != key[0]:
                yield pairs([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
        if held:
            yield pairs(held)

    return keys.mapInArrow(kernel, f"line bigint, other bigint, other_first {first}").distinct()


def near_lines(docs: DataFrame, min_bytes: int, edits: int) -> DataFrame:
    """``line, first`` for each line with an earlier line within ``edits`` of it, and where such a line first stands."""
    context = docs.sparkSession.sparkContext
    shared = (_line_keys(docs, min_bytes, edits).groupBy("key")
              .agg(F.min("line").alias("a"), F.max("line").alias("b"), F.max("own").alias("own")).where("own and a != b"))
    found = stored(_line_keys(docs, min_bytes, edits, context.broadcast(key_sieve(shared, "key"))))
    texts = stored(found.where("body is not null").groupBy("line").agg(F.first("body").alias("body")))
    keys = stored(found.where("body is null").repartition("key")
                  .groupBy("key", "line").agg(F.max("own").alias("own"), F.first("bytes").alias("bytes"),
                                              F.first("pairs").alias("pairs"), F.min(F.struct("doc_id", "number")).alias("first"))
                  .sortWithinPartitions("key", "first"))
    once = stored(_candidates(keys, edits))
    hits = stored(_verified(texts, once, edits))
    # Where the one candidate of a line was not near after all, all others are tried.
    open_lines = context.broadcast(key_sieve(once.select("line").distinct().join(hits, "line", "left_anti"), "line"))
    rest = stored(_candidates(keys, edits, open_lines).join(once, ["line", "other"], "left_anti"))
    return hits.union(_verified(texts, rest, edits))


def _verified(texts: DataFrame, pairs: DataFrame, edits: int) -> DataFrame:
    """``line, first`` of the pairs ``line, other, other_first`` whose ``texts`` are within ``edits``."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [within_edits(a.as_py(), b.as_py(), edits) for a, b in zip(batch.column("body"), batch.column("other_body"))]
            yield batch.select(["line", "first"]).filter(pa.array(near, pa.bool_()))

    others = texts.select(F.col("line").alias("other"), F.col("body").alias("other_body"))
    return (pairs.withColumnRenamed("other_first", "first").join(texts, "line").join(others, "other")
            .mapInArrow(verify, f"line bigint, first {pairs.schema['other_first'].dataType.simpleString()}"))


def repeated_lines(docs: DataFrame, min_bytes: int, edits: int) -> tuple[DataFrame, DataFrame]:
    """All line occurrences, and for each line to remove somewhere, where its earliest copy stands."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, data, offsets in bw.text_slices(batch.column(1)):
                start, end, row, number = line_spans(data, offsets, 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bw.span_hashes(data, start, end).view(np.int64)),
                     batch.column(0).take(pa.array(lo + row)), pa.array(number)], names=["line", "doc_id", "number"])

    seen = stored(docs.mapInArrow(places, f"line bigint, doc_id {kind}, number bigint"))
    firsts = stored(seen.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("n")))
    # Stored, so that the join with all occurrences can split a very common line.
    earliest = stored(near_lines(docs, min_bytes, edits).union(firsts.where("n > 1").select("line", "first"))
                      .groupBy("line").agg(F.min("first").alias("first")))
    return seen, earliest


def remove_repeated_lines(docs: DataFrame, min_bytes: int = MIN_BYTES, edits: int = MAX_EDITS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_removed`` lines counted.

    A line goes if an earlier line of the corpus (by ``doc_id``, then line)
    equals it, or differs from it in at most ``edits`` bytes when both have at
    least ``min_bytes``. So the first copy always stays. Surrounding white space
    does not count, and blank lines stay. Every document
    stays, be it with an empty text; NULL texts stay NULL, and rows without an
    id are neither changed nor counted. Rows that share an id should be equal.
    """
    known = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    seen, earliest = repeated_lines(known, min_bytes, edits)
    gone = (seen.join(earliest, "line").where(F.struct("doc_id", "number") > F.col("first"))
            .groupBy("doc_id").agg(F.collect_set("number").alias("gone_lines")))
    base = without(docs, ["n_removed", "gone_lines"])
    joined = base.join(gone, "doc_id", "left").select(*base.columns, "gone_lines")
    names = [*base.columns, "n_removed"]
    at = names.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, len(b), ROWS)):
            gone_lines = batch.column(len(names) - 1).to_pylist()
            texts = batch.column(at).to_pylist()
            for i, drop in enumerate(gone_lines):
                if drop:
                    drop = set(drop)
                    texts[i] = "\n".join(x for k, x in enumerate(texts[i].split("\n")) if k not in drop)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            counts = pa.array([len(drop or ()) for drop in gone_lines], pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, counts], names=names)

    return joined.mapInArrow(rewrite, T.StructType([*base.schema.fields, T.StructField("n_removed", T.LongType())]))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its repeated lines removed: ``doc_id, n_removed, text``."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_removed", "text")
