"""Equal-width bins closed on the right, as the dashboard histograms use them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_index(x: Column, width: Column, n: int) -> Column:
    """Smallest k < n with ``x <= k * width`` (product in double), otherwise n.

    Negatives land in bin 1; NULL and every value above ``(n-1) * width`` land in
    bin n. Comparisons are used instead of ``ceil(x / width)`` because the two
    disagree for doubles such as x = 0.033, width = 0.011, and because a zero
    width must not divide.
    """
    w = width.cast("double")
    expr = None
    for k in range(1, n):
        cond = x <= F.lit(float(k)) * w
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr.otherwise(F.lit(n)) if expr is not None else F.lit(n)


def word_count_label(k: int, width: Column) -> Column:
    """'0-w' for bin 1, '((k-1)w+1)-(kw)' after it."""
    lo = F.lit(0) if k == 1 else F.lit(k - 1) * width + 1
    return F.concat(lo.cast("string"), F.lit("-"), (F.lit(k) * width).cast("string"))


def word_length_label(k: int, width: Column) -> Column:
    """'((k-1)w)-(kw)': neighbouring labels share their ends."""
    return F.concat((F.lit(k - 1) * width).cast("string"), F.lit("-"),
                    (F.lit(k) * width).cast("string"))


def ratio_label(k: int, width: Column) -> Column:
    """Three-decimal labels, the lower end offset by 0.001 after bin 1."""
    hi = F.format_string("%.3f", F.lit(float(k)) * width)
    if k == 1:
        return F.concat(F.lit("0-"), hi)
    lo = F.format_string("%.3f", F.lit(float(k - 1)) * width + F.lit(0.001))
    return F.concat(lo, F.lit("-"), hi)


def length_category(num_words: Column, short: int = 1000, medium: int = 2000) -> Column:
    """'Short' up to ``short`` words, 'Medium' up to ``medium``, else 'Long' (NULL too)."""
    return (F.when(num_words <= short, F.lit("Short"))
             .when(num_words <= medium, F.lit("Medium"))
             .otherwise(F.lit("Long")))


def length_category_ord(num_words: Column, short: int = 1000, medium: int = 2000) -> Column:
    return (F.when(num_words <= short, F.lit(1))
             .when(num_words <= medium, F.lit(2))
             .otherwise(F.lit(3)))


def clamp_weight(count: Column, scale: float = 5000.0, lo: float = 16.0, hi: float = 42.0) -> Column:
    """``count / scale`` clamped to ``[lo, hi]``, unrounded; NULL stays NULL."""
    v = count.cast("double") / F.lit(float(scale))
    return (F.when(v.isNull(), F.lit(None).cast("double"))
             .when(v < lo, F.lit(float(lo)))
             .when(v > hi, F.lit(float(hi)))
             .otherwise(v))
