"""Text encoding with a caller-supplied encoder, and mean pooling of token vectors.

An encoder is any object with ``token_vectors(texts, max_tokens)`` returning
``(states, mask)``: an array ``(batch, max_tokens, dim)`` of per-position vectors
after truncating or padding to ``max_tokens``, and a boolean ``(batch,
max_tokens)`` array that is False at padding. The caller passes a zero-argument
factory; each task builds the encoder once and reuses it for every Arrow batch,
so a model is loaded once per Python worker rather than per row.

``HashingEncoder`` is a model-free encoder with that interface: it splits text
into CJK characters and runs of other letters or numbers, and maps each token
to a fixed pseudo-random vector derived from its hash.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_TOKENS = 512
DIM = 768

_TOKEN = regex.compile(r"[\p{Han}]|[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")


class HashingEncoder:
    """Deterministic token-hashing encoder (no model weights needed).

    The vectors of the ``cache_size`` tokens used last are kept, 6 KB each; others are made anew.
    """

    def __init__(self, dim: int = DIM, seed: int = 0, cache_size: int = 1 << 14):
        self.dim = dim
        self.seed = seed
        self._vector = lru_cache(cache_size)(self._new_vector)
        self.pad = self._vector("[PAD]")

    def tokens(self, text: str | None) -> list[str]:
        return _TOKEN.findall(text.lower()) if text else []

    def _new_vector(self, token: str) -> np.ndarray:
        rng = np.random.default_rng(xxhash.xxh64_intdigest(token, seed=self.seed))
        return rng.standard_normal(self.dim) / np.sqrt(self.dim)

    def token_vectors(self, texts: list[str | None], max_tokens: int = MAX_TOKENS):
        states = np.empty((len(texts), max_tokens, self.dim))
        mask = np.zeros((len(texts), max_tokens), dtype=bool)
        states[:] = self.pad
        for i, t in enumerate(texts):
            toks = self.tokens(t)[:max_tokens]
            for p, tok in enumerate(toks):
                states[i, p] = self._vector(tok)
            mask[i, :len(toks)] = True
        return states, mask


    def pooled(self, texts: list[str | None], max_tokens: int = MAX_TOKENS, masked: bool = False) -> np.ndarray:
        """Mean of each text's position vectors without materialising them.

        Equal to ``pool(*token_vectors(texts, max_tokens), masked)``: the sum of
        the kept tokens' vectors plus the padding vector once per padded
        position, divided by the number of positions counted.
        """
        out = np.zeros((len(texts), self.dim))
        for i, t in enumerate(texts):
            toks = self.tokens(t)[:max_tokens]
            total = np.sum([self._vector(tok) for tok in toks], axis=0) if toks else np.zeros(self.dim)
            if masked:
                out[i] = total / len(toks) if toks else 0.0
            else:
                out[i] = (total + (max_tokens - len(toks)) * self.pad) / max_tokens
        return out


def pool(states: np.ndarray, mask: np.ndarray, masked: bool = False) -> np.ndarray:
    """Mean over positions; with ``masked`` only over non-padding positions."""
    if not masked:
        return states.mean(axis=1)
    w = mask.astype(np.float64)
    n = w.sum(axis=1, keepdims=True)
    return np.divide(np.einsum("bp,bpd->bd", w, states), n, out=np.zeros(states.shape[::2]), where=n > 0)


def embed_text(df: DataFrame, id_col: str, text_col: str, encoder_factory: Callable[[], object] = HashingEncoder,
               max_tokens: int = MAX_TOKENS, masked: bool = False, dim: int = DIM,
               batch_rows: int = 64) -> DataFrame:
    """``id_col, embedding``: one pooled vector per row, computed batch-wise per task.

    Encoders that offer ``pooled(texts, max_tokens, masked)`` are asked for the
    pooled vectors directly, so per-position states are never held in memory.
    """
    schema = T.StructType([T.StructField(id_col, df.schema[id_col].dataType),
                           T.StructField("embedding", T.ArrayType(T.FloatType()))])

    def run(batches):
        enc = encoder_factory()
        for b in batches:
            for s in range(0, b.num_rows, batch_rows):
                chunk = b.column(1).slice(s, batch_rows).to_pylist()
                if hasattr(enc, "pooled"):
                    vec = enc.pooled(chunk, max_tokens, masked).astype(np.float32)
                else:
                    states, mask = enc.token_vectors(chunk, max_tokens)
                    vec = pool(states, mask, masked).astype(np.float32)
                n = vec.shape[0]
                offsets = pa.array(np.arange(0, n * dim + 1, dim, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(s, n), pa.ListArray.from_arrays(offsets, pa.array(vec.ravel(), pa.float32()))],
                    names=[id_col, "embedding"])

    return df.select(id_col, text_col).mapInArrow(run, schema)


def token_vectors(df: DataFrame, id_col: str, text_col: str, encoder_factory: Callable[[], object] = HashingEncoder,
                  max_tokens: int = MAX_TOKENS, dim: int = DIM) -> DataFrame:
    """``id_col, position, is_padding, vector``: the encoder's per-position vectors as rows."""
    schema = T.StructType([T.StructField(id_col, df.schema[id_col].dataType),
                           T.StructField("position", T.IntegerType()), T.StructField("is_padding", T.BooleanType()),
                           T.StructField("vector", T.ArrayType(T.FloatType()))])

    def run(batches):
        enc = encoder_factory()
        for b in batches:
            texts = b.column(1).to_pylist()
            ids = b.column(0)
            for i, t in enumerate(texts):
                states, mask = enc.token_vectors([t], max_tokens)
                offsets = pa.array(np.arange(0, max_tokens * dim + 1, dim, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(np.full(max_tokens, i))), pa.array(np.arange(max_tokens, dtype=np.int32)),
                     pa.array(~mask[0]),
                     pa.ListArray.from_arrays(offsets, pa.array(states[0].astype(np.float32).ravel(), pa.float32()))],
                    names=[id_col, "position", "is_padding", "vector"])

    return df.select(id_col, text_col).mapInArrow(run, schema)


def mean_pool(tokens: DataFrame, id_col: str, masked: bool = False, dim: int = DIM) -> DataFrame:
    """Element-wise mean of each document's token vectors: ``id_col, n_positions, vector``.

    Pooling is a partial aggregate (numpy partial sums per Arrow batch, merged
    by key), so a document's tokens never need to sit in one task.
    """
    from newsloom.operators.similarity import vector_mean_by
    rows = tokens.where(~F.col("is_padding")) if masked else tokens
    pooled = vector_mean_by(rows.select(id_col, "vector"), id_col, "vector", dim)
    return pooled.select(id_col, F.col("n_vectors").alias("n_positions"), F.col("centroid").alias("vector"))

