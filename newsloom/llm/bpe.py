"""BPE encoding and decoding of texts of any length.

Short texts are encoded where they stand. A long text is cut into pieces that
tasks encode in parallel, and neighbouring results are joined as a tree. Most
cuts fall where the tokenizer splits text anyway, so their pieces just follow
each other. Inside a long run that it does not split, a few tokens on both sides
of the cut are encoded anew, and the window grows until it starts and ends with
the tokens that were there before. Every pair of neighbouring tokens then stands
as the tokenizer would put it, so the joined tokens are those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from newsloom.llm.frames import add_columns, read_text_table, stored, without

#: Longer texts (in characters) are cut into pieces of about this length.
PIECE = 1 << 15
#: Characters given to the tokenizer in one call; its records take many times their size.
CALL = 1 << 18

_SPLIT_HERE = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=[^\p{L}'])|(?<=\p{N})(?=[^\p{N}'])")


#: How byte-level tokenizers split text before merging.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary: itself if it prints, else the next one from U+0100."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(rest)}


def _by_rank(definition: str) -> tiktoken.Encoding | None:
    """The same tokenizer for a library that is several times faster, if it can be: ids must follow the order of merges."""
    parts = json.loads(definition)
    vocabulary, merges, split = parts["model"]["vocab"], parts["model"]["merges"], parts["pre_tokenizer"] or {}
    joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
    special = parts["added_tokens"]
    if (parts["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True)
            or any(t[k] for t in special for k in ("single_word", "lstrip", "rstrip", "normalized"))
            or any(vocabulary.get(t) != 256 + i for i, t in enumerate(joined))):
        return None
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in special}
    ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """A byte-level BPE tokenizer that can also join the tokens of adjacent pieces."""

    def __init__(self, definition: str):
        self._definition = definition
        self.fast = _by_rank(definition)
        special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._reach = max(map(len, special), default=0)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer as defined; tasks that only meet short texts seldom need it beside the faster one."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        if self.fast:
            for text in texts:
                yield self.fast.encode_to_numpy(text, allowed_special="all").astype(np.int32)
            return
        start = size = 0
        for i, text in enumerate([*texts, None]):
            if text is None or size > CALL:
                for e in self.tokenizer.encode_batch_fast(texts[start:i], add_special_tokens=False):
                    yield np.array(e.ids, np.int32)
                start, size = i, 0
            size += len(text or "")

    def decode(self, ids: list[int]) -> str:
        """The text that token ids stand for, special tokens included."""
        if self.fast:
            return self.fast.decode_bytes(ids).decode(errors="replace")
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    def _splits(self, text: str) -> list[str]:
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _in_special(self, text: str, at: int) -> bool:
        low = max(0, at - self._reach)
        return any(low + m.start() < at < low + m.end() for m in self._special.finditer(text[low:at + self._reach]))

    def pieces(self, text: str, size: int = PIECE) -> Iterator[tuple[str, bool, bool]]:
        """Cuts ``text``; yields each piece and whether the cuts before and after it lie in an unsplit run.

        A piece grows beyond ``size`` only while no place near its end can be judged.
        """
        start, joined, end = 0, False, size
        while end < len(text):
            low = max(start + 1, end - size // 2)
            for m in regex.finditer(_SPLIT_HERE, text, pos=low, endpos=min(len(text), end + 1)):
                at = m.start()
                if at < end and len(self._splits(text[at - 1:at + 1])) == 2 and not self._in_special(text, at):
                    yield text[start:at], joined, False
                    start, joined = at, False
                    break
            else:
                # Six characters that the tokenizer keeps together lie within one run.
                if end - start > 3 and len(self._splits(text[end - 3:end + 3])) == 1 and not self._in_special(text, end):
                    yield text[start:end], joined, True
                    start, joined = end, True
                else:
                    end += 1
                    continue
            end = start + size
        yield text[start:], joined, False

    def piece(self, text: str, ids: np.ndarray, joined: bool, goes_on: bool) -> "Piece":
        """The tokens of a piece, with the number of them in its first and last run where a cut lies in that run."""
        parts = self._special.split(text) if joined or goes_on else []
        head = self._splits(parts[0])[0] if joined else ""
        tail = self._splits(parts[-1])[-1] if goes_on else ""
        return Piece(ids, joined, *(len(self.tokenizer.model.tokenize(run)) for run in (head, tail)))

    def _encode_anew(self, ids: np.ndarray) -> np.ndarray:
        run = "".join(self.tokenizer.id_to_token(int(i)) for i in ids)
        return np.array([t.id for t in self.tokenizer.model.tokenize(run)], np.int32)

    def join(self, left: "Piece", right: "Piece") -> "Piece":
        """The tokens of two adjacent pieces as one."""
        a, b = left.ids, right.ids
        if not right.joined:
            return Piece(np.concatenate([a, b]), left.joined, left.head, right.tail)
        i = j = 8
        while True:
            i, j = min(i, left.tail), min(j, right.head)
            window = self._encode_anew(np.concatenate([a[len(a) - i:], b[:j]]))
            agree_left = i == left.tail or window[0] == a[len(a) - i]
            agree_right = j == right.head or window[-1] == b[j - 1]
            if agree_left and agree_right:
                break
            i, j = i if agree_left else 2 * i, j if agree_right else 2 * j
        run = left.tail - i + len(window) + right.head - j
        return Piece(np.concatenate([a[:len(a) - i], window, b[j:]]), left.joined,
                     run if left.tail == len(a) else left.head, run if right.head == len(b) else right.tail)

    def join_all(self, pieces: list["Piece"]) -> np.ndarray:
        """Joins neighbours, then their results, up to the whole text."""
        while len(pieces) > 1:
            pieces = [self.join(*pieces[i:i + 2]) if i + 1 < len(pieces) else pieces[i] for i in range(0, len(pieces), 2)]
        return pieces[0].ids


class Piece:
    """Tokens of a piece of text; ``head`` and ``tail`` count those of a first and last run that a cut divides."""

    def __init__(self, ids: np.ndarray, joined: bool, head: int, tail: int):
        self.ids, self.joined, self.head, self.tail = ids, joined, head, tail


@lru_cache(maxsize=4)
def _encoder(definition: str) -> Encoder:
    # Spark runs one task a core; the tokenizer's own threads would compete with them.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The definition of a byte-level BPE tokenizer, read here and sent to the tasks.

    ``path`` is a ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in
    the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _ids_array(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _encode_long(docs: DataFrame, text: str, tokenizer: Broadcast, size: int) -> DataFrame:
    """``docs`` with ``token_ids``, each text encoded in pieces by many tasks."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            for row, value in zip(batch.column(0), batch.column(1)):
                for i, (piece, joined, goes_on) in enumerate(encoder.pieces(value.as_py(), size)):
                    yield pa.RecordBatch.from_arrays([pa.array([row.as_py()]), pa.array([i], pa.int32()), pa.array([joined]),
                                                      pa.array([goes_on]), pa.array([piece])],
                                                     names=["row", "piece", "joined", "goes_on", "text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            texts = batch.column(4).to_pylist()
            done = [encoder.piece(*p) for p in zip(texts, encoder.encode(texts), *(batch.column(i).to_pylist() for i in (2, 3)))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array([getattr(p, edge) for p in done], pa.int32()) for edge in ("head", "tail")),
                 _ids_array([p.ids for p in done])], names=["row", "piece", "joined", "head", "tail", "ids"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            for row, pieces in zip(batch.column(0), batch.column(1)):
                _, joined, head, tail, ids = pieces.values.flatten()
                whole = encoder.join_all([Piece(i.values.to_numpy(), j.as_py(), h.as_py(), t.as_py())
                                          for i, j, h, t in zip(ids, joined, head, tail)])
                yield pa.RecordBatch.from_arrays([pa.array([row.as_py()], pa.int64()), _ids_array([whole])],
                                                 names=["row", "token_ids"])

    ids = (rows.select("row", f"doc.{text}").mapInArrow(cut, "row bigint, piece int, joined boolean, goes_on boolean, text string")
           .repartition("row", "piece")
           .mapInArrow(encode, "row bigint, piece int, joined boolean, head int, tail int, ids array<int>")
           .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("piece", "joined", "head", "tail", "ids"))).alias("p"))
           .mapInArrow(join, "row bigint, token_ids array<int>"))
    return rows.join(ids, "row").select("doc.*", "token_ids")


def add_token_ids(docs: DataFrame, tokenizer: Broadcast, text: str = "text", size: int = PIECE) -> DataFrame:
    """``docs`` with ``token_ids``: the whole text as the tokenizer encodes it, without added start or end.

    NULL and empty texts have no tokens. All other columns pass through, except
    one named ``token_ids``, which is replaced; repeated rows stay repeated.
    """
    docs = without(docs, ["token_ids"])
    short = F.coalesce(F.length(text), F.lit(0)) <= size
    schema = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType()))])

    def kernel(texts: pa.Array) -> list[pa.Array]:
        return [_ids_array(list(_encoder(tokenizer.value).encode(texts.fill_null("").to_pylist())))]

    return add_columns(docs.where(short), text, schema, kernel).union(
        _encode_long(docs.where(~short), text, tokenizer, size))


def add_decoded_text(docs: DataFrame, tokenizer: Broadcast, ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``: the text that the token ids stand for, special tokens included."""
    schema = T.StructType([T.StructField("decoded", T.StringType())])

    def kernel(column: pa.Array) -> list[pa.Array]:
        encoder = _encoder(tokenizer.value)
        flat, ends = column.flatten().to_numpy(), np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy()))
        return [pa.array([encoder.decode(flat[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])], pa.string())]

    return add_columns(docs, ids, schema, kernel)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, with digests of the ids and of the text decoded from them.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``.
    """
    tokenizer = load_tokenizer(spark)
    encoded = add_token_ids(read_text_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    return add_decoded_text(encoded.select("doc_id", "token_ids"), tokenizer).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
