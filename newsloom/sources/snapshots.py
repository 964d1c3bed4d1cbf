"""Publishing several outputs together, so that readers see all of the old state or all of the new.

A site is a folder. Every output of a refresh is written to a new place in it, and
only then one file is added to its manifest, which names them all. Until that file
exists readers keep finding the previous snapshot, whatever happens to the refresh.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MANIFEST = "version bigint, snapshot string, name string, path string, inputs string"


@dataclass(frozen=True)
class Snapshot:
    """One published state: the path of each output by name, and what it was made from."""

    version: int
    inputs: str
    paths: dict[str, str]


def current_snapshot(spark: SparkSession, site: str) -> Snapshot | None:
    """The latest snapshot published in ``site``, or None before the first."""
    try:
        manifest = spark.read.schema(_MANIFEST).parquet(f"{site}/manifest")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = manifest.agg(F.max(F.struct("version", "snapshot")).alias("m"))
    rows = manifest.join(latest, F.struct("version", "snapshot") == F.col("m")).collect()
    return Snapshot(rows[0].version, rows[0].inputs, {r.name: f"{site}/{r.path}" for r in rows}) if rows else None


def new_folder(site: str) -> str:
    """A new place in ``site`` for the outputs of one refresh."""
    return f"{site}/snapshots/{uuid.uuid4().hex}"


def publish(spark: SparkSession, site: str, folder: str, names: list[str], inputs: str) -> Snapshot:
    """Makes the outputs ``<folder>/<name>``, all complete by now, the current snapshot of ``site``."""
    before = current_snapshot(spark, site)
    version = before.version + 1 if before else 1
    path = folder.removeprefix(f"{site}/")
    rows = [(version, path, name, f"{path}/{name}", inputs) for name in names]
    # One file, which appears as a whole.
    spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").parquet(f"{site}/manifest")
    return current_snapshot(spark, site)


def files_read(*tables: DataFrame) -> str:
    """A digest of the files behind ``tables``: their paths, sizes and times. Their contents are not read."""
    digests = []
    for table in tables:
        files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        row = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64("*").cast("decimal(38,0)")).alias("h")).first()
        digests.append(f"{row.n}:{row.h}")
    return " ".join(digests)
