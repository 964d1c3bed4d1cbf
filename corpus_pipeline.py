"""Prepares the ``documents`` table for training: five stages, each on all that the one before it kept.

``run`` writes every stage as Parquet below ``spark.checkpoint.dir`` and reads it
back, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm import decontaminate, lines, mixing, quality, simhash
from newsloom.llm.frames import read_text_table
from newsloom.sources.tables import output_dir, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, accepts."""
    model = quality.fit_on_labels(docs, read_text_table(spark, sf_dir, "labels"))
    return quality.score(docs, model).where(F.col("score") >= quality.THRESHOLD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that the corpus repeats; ``n_chars`` follows the text."""
    kept = lines.remove_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a ``benchmark`` item."""
    return decontaminate.without_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents the mix of sources takes, with the number of ``copies`` of each."""
    return mixing.mixed_corpus(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``<sf_dir>/documents.parquet`` and returns the training mix."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir(spark, name.replace(" ", "_")))
    return docs
