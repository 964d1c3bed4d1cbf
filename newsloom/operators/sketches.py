"""Approximate summaries in bounded memory: quantiles, distinct counts, heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def approx_quantiles(df: DataFrame, column: str, qs: list[float] = DECILES, rank_error: float = 0.01) -> DataFrame:
    """``q, value``: a value of ``column`` whose rank is within ``rank_error * N`` of ``q * N``.

    Spark's ``percentile_approx`` keeps a Greenwald-Khanna style summary per
    task; its accuracy parameter bounds the rank error by ``N / accuracy``, set
    here ten times tighter than asked. No rows when the column has no value.
    """
    accuracy = int(math.ceil(10 / rank_error))
    vals = df.agg(F.percentile_approx(column, qs, accuracy).alias("v"), F.count(column).alias("n"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return (vals.where(F.col("n") > 0)
            .select(F.inline(F.arrays_zip(qarr.alias("q"), F.col("v").alias("value"))))
            .select(F.col("q").cast("double"), F.col("value").cast("bigint")))


def approx_distinct_by(tokens: DataFrame, by: str, column: str = "word", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``column`` values per non-NULL ``by`` and overall (``by`` NULL).

    One grouping-sets aggregate over HyperLogLog++ sketches (relative standard
    error ``rsd``); rows whose ``by`` is NULL count only towards the overall row.
    ``n_tokens`` is exact.
    """
    agg = (tokens.groupingSets([[by], []], by)
           .agg(F.grouping_id().alias("_gid"),
                F.approx_count_distinct(column, rsd).cast("bigint").alias("distinct_words"),
                F.count(F.lit(1)).cast("bigint").alias("n_tokens")))
    return agg.where((F.col("_gid") == 1) | F.col(by).isNotNull()).drop("_gid")


def misra_gries(df: DataFrame, column: str = "word", k: int = 1000) -> DataFrame:
    """Heavy-hitter counts ``(word, count)`` with error at most ``N / (k + 1)``.

    Each task folds its Arrow batches into a Misra-Gries summary of at most
    ``k`` counters (add the batch's counts, then subtract the (k+1)-th largest
    and drop non-positive counters). Summaries are mergeable: summing them with
    an ordinary aggregate keeps the total under-count below ``N / (k + 1)``.
    """
    schema = T.StructType([T.StructField(column, T.StringType()), T.StructField("count", T.LongType())])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[column].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        if len(summary):
            yield pd.DataFrame({column: summary.index.astype(str), "count": summary.values.astype("int64")})

    partial = df.select(column).mapInPandas(summarize, schema)
    return partial.groupBy(column).agg(F.sum("count").cast("bigint").alias("count"))


def approx_top(df: DataFrame, column: str = "word", n: int = 100, epsilon: float = 0.001) -> DataFrame:
    """``rank, word, count`` of the ``n`` heaviest words by Misra-Gries estimate."""
    k = int(math.ceil(1 / epsilon))
    est = misra_gries(df, column, k).orderBy(F.desc("count"), F.asc(column)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc(column)))
    return est.select(rank.cast("int").alias("rank"), column, "count")
