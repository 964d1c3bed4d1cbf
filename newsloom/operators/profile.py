"""Corpus profile: headline statistics and the six dashboard distributions.

Every distribution has a fixed, known set of bins (ten word-count bins, ten
word-length bins, three length categories, the years of a fixed range, twelve
months plus "undated", five ratio bins). The profile is therefore computed as a
single global aggregate of ``count_if`` columns: one scan, partial aggregation
in every task and a one-row final merge, with no Expand and no shuffle of
article rows. The histogram widths come from the corpus means, which need their
own scan; they enter the plan as one scalar subquery (a single-row result), so
nothing is collected by hand and no join is needed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.bins import (bin_index, length_category_ord, ratio_label,
                                     word_count_label, word_length_label)
from newsloom.functions.dates import parse_text_date

CHARTS = ("chart1", "chart2", "chart3", "chart4", "chart5", "chart6")
CATEGORIES = ("Short", "Medium", "Long")
FIRST_YEAR, LAST_YEAR = 2015, 2024
WORD_BINS, LENGTH_BINS, RATIO_BINS = 10, 10, 5


def bin_widths(articles: DataFrame) -> DataFrame:
    """One row of histogram widths derived from the corpus means.

    ``ceil(mean / 10)`` for word count and longest-word length, and the ratio
    mean over 5 rounded to three decimals (halves away from zero). NULL when a
    column has no value.
    """
    return articles.agg(
        F.ceil(F.avg("num_words") / F.lit(10.0)).cast("bigint").alias("word_count_width"),
        F.ceil(F.avg("max_word_length") / F.lit(10.0)).cast("bigint").alias("word_length_width"),
        F.round(F.avg("frac_chars_non_alphanumeric") / F.lit(5.0), 3).cast("double").alias("ratio_width"),
    )


def corpus_stats(articles: DataFrame) -> DataFrame:
    """Row count, extremes and means of the shipped metrics, in one aggregate."""
    return articles.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("num_words").cast("bigint").alias("max_num_words"),
        F.avg("num_words").cast("double").alias("avg_num_words"),
        F.max("max_word_length").cast("bigint").alias("max_word_length"),
        F.avg("max_word_length").cast("double").alias("avg_max_word_length"),
        F.avg("frac_chars_non_alphanumeric").cast("double").alias("avg_symbol_ratio"),
    )


def year_span(articles: DataFrame, date_col: str = "date") -> DataFrame:
    """Earliest and latest year of a parseable date and their difference."""
    year = F.year(parse_text_date(date_col))
    return (articles.select(year.alias("y"))
            .agg(F.min("y").alias("first_year"), F.max("y").alias("last_year"))
            .select(F.col("first_year").cast("int"), F.col("last_year").cast("int"),
                    (F.col("last_year") - F.col("first_year")).cast("int").alias("span")))


def _widths_struct(widths: DataFrame) -> Column:
    """The single widths row as a struct-valued scalar subquery."""
    return widths.select(F.struct("word_count_width", "word_length_width", "ratio_width")).scalar()


def profile_counts(articles: DataFrame, charts: Iterable[str] = CHARTS,
                   widths: DataFrame | None = None, first_year: int = FIRST_YEAR,
                   last_year: int = LAST_YEAR, empty_year: int = 0) -> DataFrame:
    """Rows ``(chart, ord, label, count, width)`` of the requested distributions.

    chart1 word-count bins, chart2 longest-word bins, chart3 length categories,
    chart4 years ``first_year..last_year`` (every year present, ``empty_year``
    for a year without articles), chart5 calendar months with NULL for undated
    rows, chart6 symbol-ratio bins. Empty bins are omitted except in chart4, and
    a histogram whose width is NULL has no rows. ``width`` is the histogram
    width as a double (NULL for the count-only charts).
    """
    charts = [c for c in CHARTS if c in set(charts)]
    need_widths = any(c in charts for c in ("chart1", "chart2", "chart6"))
    ws = _widths_struct(widths if widths is not None else bin_widths(articles)) if need_widths else None

    cols: dict[str, Column] = {}
    if "chart1" in charts:
        cols["b1"] = bin_index(F.col("num_words"), ws.getField("word_count_width"), WORD_BINS)
    if "chart2" in charts:
        cols["b2"] = bin_index(F.col("max_word_length"), ws.getField("word_length_width"), LENGTH_BINS)
    if "chart3" in charts:
        cols["b3"] = length_category_ord(F.col("num_words"))
    if "chart4" in charts or "chart5" in charts:
        d = parse_text_date("date")
        cols["y"] = F.year(d)
        cols["m"] = F.month(d)
    if "chart6" in charts:
        cols["b6"] = bin_index(F.col("frac_chars_non_alphanumeric"), ws.getField("ratio_width"), RATIO_BINS)
    binned = articles.select(*[c.alias(n) for n, c in cols.items()])

    # (chart, ord, label, count column name, width) per bin, all bins fixed in advance.
    specs: list[tuple[str, Column, Column, str, Column]] = []
    aggs: list[Column] = []

    def add(chart: str, ord_: int | None, label: Column, cond: Column, width: Column):
        name = f"c{len(aggs)}"
        aggs.append(F.count_if(cond).alias(name))
        specs.append((chart, F.lit(ord_).cast("int"), label, name, width))

    # Labels refer to the same (reused) scalar subquery after the aggregate, so
    # the aggregate itself holds only counts and stays a codegen hash aggregate.
    w1 = ws.getField("word_count_width") if need_widths else None
    w2 = ws.getField("word_length_width") if need_widths else None
    w6 = ws.getField("ratio_width") if need_widths else None
    no_width = F.lit(None).cast("double")
    if "chart1" in charts:
        for k in range(1, WORD_BINS + 1):
            add("chart1", k, word_count_label(k, w1), F.col("b1") == k, w1.cast("double"))
    if "chart2" in charts:
        for k in range(1, LENGTH_BINS + 1):
            add("chart2", k, word_length_label(k, w2), F.col("b2") == k, w2.cast("double"))
    if "chart3" in charts:
        for k, name in enumerate(CATEGORIES, start=1):
            add("chart3", k, F.lit(name), F.col("b3") == k, no_width)
    if "chart4" in charts:
        for y in range(first_year, last_year + 1):
            add("chart4", y, F.lit(str(y)), F.col("y") == y, no_width)
    if "chart5" in charts:
        add("chart5", None, F.lit(None).cast("string"), F.col("m").isNull(), no_width)
        for m in range(1, 13):
            add("chart5", m, F.lit(str(m)), F.col("m") == m, no_width)
    if "chart6" in charts:
        for k in range(1, RATIO_BINS + 1):
            add("chart6", k, ratio_label(k, w6), F.col("b6") == k, w6)

    one_row = binned.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(chart).alias("chart"), ord_.alias("ord"), label.alias("label"),
                 F.col(name).cast("bigint").alias("count"), width.alias("width"))
        for chart, ord_, label, name, width in specs]))
    out = one_row.select(rows)
    if "chart4" in charts and empty_year != 0:
        out = out.withColumn("count", F.when((F.col("chart") == "chart4") & (F.col("count") == 0),
                                             F.lit(empty_year).cast("bigint")).otherwise(F.col("count")))
    keep = (F.col("count") > 0) | (F.col("chart") == "chart4")
    has_width = F.col("chart").isin("chart3", "chart4", "chart5") | F.col("width").isNotNull()
    return out.where(keep & has_width)


def _histogram(articles: DataFrame, chart: str, width_type: str, widths: DataFrame | None) -> DataFrame:
    rows = profile_counts(articles, [chart], widths)
    return rows.select(F.col("ord").alias("bin"), "label",
                       F.col("width").cast(width_type).alias("width"), "count")


def word_count_histogram(articles: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Articles per word-count bin: ``bin, label, width, count``."""
    return _histogram(articles, "chart1", "bigint", widths)


def word_length_histogram(articles: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Articles per longest-word-length bin: ``bin, label, width, count``."""
    return _histogram(articles, "chart2", "bigint", widths)


def symbol_ratio_histogram(articles: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Articles per symbol-ratio bin: ``bin, label, width, count``."""
    return _histogram(articles, "chart6", "double", widths)


def length_category_counts(articles: DataFrame) -> DataFrame:
    """Articles per length category that has rows."""
    return profile_counts(articles, ["chart3"]).select(F.col("label").alias("category"), "count")


def yearly_counts(articles: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                  empty: int = 0) -> DataFrame:
    """Articles per year of the range, every year present (``empty`` when none)."""
    return (profile_counts(articles, ["chart4"], first_year=first_year, last_year=last_year,
                           empty_year=empty)
            .select(F.col("ord").alias("year"), "count"))


def monthly_counts(articles: DataFrame) -> DataFrame:
    """Articles per calendar month over all years; undated rows form the NULL month."""
    return profile_counts(articles, ["chart5"]).select(F.col("ord").alias("month"), "count")


def distribution_shares(profile: DataFrame, charts: Iterable[str] = ("chart3", "chart4", "chart5", "chart6")) -> DataFrame:
    """Each row's percentage of its own chart total (NULL when the total is 0).

    The input has at most a few dozen rows, so the per-chart window is cheap.
    """
    total = F.sum("count").over(Window.partitionBy("chart"))
    return (profile.where(F.col("chart").isin(*charts))
            .select("chart", "ord", "label", "count",
                    (F.lit(100.0) * F.col("count") / F.nullif(total, F.lit(0))).cast("double").alias("share")))


def source_profile(articles: DataFrame) -> DataFrame:
    """Per publishing site: rows, word-count mean and max, covered years, share.

    Grouped exactly as stored (NULL is its own group). The dominant site is
    handled by partial aggregation: each task pre-aggregates before the shuffle,
    so a site holding a third of all rows costs no more than any other.
    """
    year = F.year(parse_text_date("date"))
    per_source = (articles.select("source", "num_words", year.alias("y"))
                  .groupBy("source")
                  .agg(F.count(F.lit(1)).alias("n_rows"),
                       F.avg("num_words").cast("double").alias("avg_num_words"),
                       F.max("num_words").cast("bigint").alias("max_num_words"),
                       F.min("y").cast("int").alias("first_year"),
                       F.max("y").cast("int").alias("last_year")))
    # One row per source: the global total over this small result is cheap.
    total = F.sum("n_rows").over(Window.partitionBy())
    return per_source.withColumn("share", (F.lit(100.0) * F.col("n_rows") / total).cast("double"))


def order_distribution(profile: DataFrame) -> DataFrame:
    """Profile rows in dashboard order: by chart, then ``ord`` with NULL first."""
    return profile.orderBy("chart", F.asc_nulls_first("ord"))
