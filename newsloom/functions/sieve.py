"""A bit table of fixed size that travels with the tasks and sifts join keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIEVE_WORDS = 1 << 18


def key_sieve(keys: DataFrame, key: str) -> np.ndarray:
    """A fixed 2 MB bit table of ``keys[key]``, well-mixed 64-bit hashes, to broadcast.

    A key whose bit is clear is certainly absent. With very many keys the table
    fills up and sifts less, but it never grows and never loses a key; an exact
    join follows every use.
    """
    rows = (keys.groupBy(F.col(key).bitwiseAND(F.lit(SIEVE_WORDS - 1)).alias("w"))
            .agg(F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned({key}, 18) & 63 as int)))").alias("b"))
            .toArrow())
    table = np.zeros(SIEVE_WORDS, np.int64)
    table[rows["w"].to_numpy()] = rows["b"].to_numpy()
    return table.view(np.uint64)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether it may be among the keys of the sieve."""
    return (table[hashes & np.uint64(SIEVE_WORDS - 1)] >> ((hashes >> np.uint64(18)) & np.uint64(63))) & np.uint64(1) == 1
