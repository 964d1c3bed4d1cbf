"""Exactly-once micro-batch logs for ``foreachBatch`` sinks.

Every attempt of a micro-batch writes its rows to a new folder
``<root>/batch_id=<id>/attempt=<uuid>``; nothing is ever overwritten or
deleted. Structured Streaming replays a batch with the same offsets and state
version, so a replayed attempt holds exactly the rows of the first one. The
readers are idempotent to such repeats (latest value per key, max-based merges,
deduplication by key), which makes every batch count once however often it ran.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def attempt_path(root: str, batch_id: int) -> str:
    """A fresh folder for one attempt of one micro-batch."""
    return f"{root.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"


def batch_log_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch attempt to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(attempt_path(root, batch_id))
    return write


def read_log(spark: SparkSession, root: str) -> DataFrame | None:
    """All logged rows with their ``batch_id``, or None before the first batch."""
    try:
        log = spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/batch_id=*/attempt=*")
    except AnalysisException:
        return None
    return log.drop("attempt")


def latest_per_key(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` for each key (NULL keys compare equal)."""
    best = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def start_with_state_partitions(writer, spark: SparkSession, state_partitions: int | None):
    """Starts ``writer``; with ``state_partitions`` the state store gets that many partitions.

    The number of state partitions is fixed when a query first starts (it is kept
    in the checkpoint), so it is set for the start only and the session's own
    value is restored right after.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)
