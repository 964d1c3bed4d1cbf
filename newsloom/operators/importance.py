"""Importance of articles in the graph of related-reading links.

A reader follows links and now and then, or where an article has none, starts anew
at any article. An article's importance is its share of all visits. Up to one common
factor that is the number of readers who reach it, over all chains of links, if one
starts at every article. So each step sends only the readers of the step before along
the links, and the steps are added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.sources.tables import checkpoint_root


def _stored(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder, so that plans don't grow with the steps."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _shares(nodes: DataFrame, links: DataFrame, follow: float) -> DataFrame:
    """Links that count, with the share of its readers that an article sends along each."""
    counted = (links.select("src_id", "dst_id").where("src_id <> dst_id").distinct()
               .join(nodes.withColumnRenamed("article_id", "src_id").hint("merge"), "src_id", "left_semi")
               .join(nodes.withColumnRenamed("article_id", "dst_id").hint("merge"), "dst_id", "left_semi"))
    counted = _stored(counted)
    return _stored(counted.join(counted.groupBy("src_id").agg((F.lit(follow) / F.count("*")).alias("share")).hint("merge"), "src_id"))


def _may_stop(state: DataFrame, follow: float, tolerance: float) -> bool:
    """Whether all later steps together add less than ``tolerance`` of its value to every article.

    All later steps bring at most ``follow / (1 - follow)`` times the readers of this one.
    And if every article got at most ``c`` times what the step before brought it, that
    holds for all later steps too, so they bring it at most ``c / (1 - c)`` times this step.
    """
    moved = F.when(F.col("step") > 0, F.when(F.col("last") > 0, F.col("step") / F.col("last")).otherwise(F.lit(float("inf"))))
    r = state.agg(F.sum("step").alias("readers"), F.max(moved).alias("c"), F.max(F.col("step") / F.col("total")).alias("part")).first()
    if not r.readers:
        return True
    return r.readers * follow / (1 - follow) <= tolerance or (r.c < 1 and r.part * r.c / (1 - r.c) <= tolerance)


def article_importance(articles: DataFrame, links: DataFrame, follow: float = 0.85, tolerance: float = 2e-5) -> DataFrame:
    """``article_id, importance`` of every article; the values are positive and add up to 1.

    Repeated links, links of an article to itself and links from or to unknown
    articles don't count. ``follow`` is the probability of following a link, and
    every value is exact within a part of about ``tolerance``.
    """
    nodes = _stored(articles.select("article_id").distinct())
    shares = _shares(nodes, links, follow)
    state = nodes.select("article_id", F.lit(1.0).alias("total"), F.lit(1.0).alias("step"), F.lit(0.0).alias("last"))
    while True:
        sent = state.where("step > 0").select(F.col("article_id").alias("src_id"), "step")
        # Merged, not broadcast: a broadcast would take every step's rows through the driver.
        received = (shares.join(sent.hint("merge"), "src_id").groupBy(F.col("dst_id").alias("article_id"))
                    .agg(F.sum(F.col("step") * F.col("share")).alias("got")))
        got = F.coalesce("got", F.lit(0.0))
        state = _stored(state.join(received.hint("merge"), "article_id", "left")
                        .select("article_id", (F.col("total") + got).alias("total"), got.alias("step"), F.col("step").alias("last")))
        if _may_stop(state, follow, tolerance):
            readers = state.agg(F.sum("total")).first()[0] or 1.0
            return state.select("article_id", (F.col("total") / readers).alias("importance"))
