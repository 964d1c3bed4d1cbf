"""Parsing of the archive's free-text ``date`` column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-mm-dd at the start, then nothing, or a 'T' or a space followed by anything.
# \z (not $) so that a trailing line break is not accepted as "nothing".
_DATE_PREFIX = r"(?s)^\d{4}-\d{2}-\d{2}(?:[T ].*)?\z"


def parse_text_date(col: Column | str) -> Column:
    """Date of a text value whose first ten characters are a real yyyy-mm-dd date.

    The rest of the value must be empty or start with 'T' or a space, so
    '2019-03-04T08:00:00' and '2019-03-04 08:00' parse while '2019/03/04',
    'unknown', '' and impossible dates such as '2019-02-29' give NULL. Never
    raises under ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_DATE_PREFIX), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def with_date_parts(df, date_col: str = "date", prefix: str = ""):
    """Adds ``pub_date``, ``year`` and ``month`` parsed from ``date_col``."""
    d = parse_text_date(date_col)
    return (df.withColumn(f"{prefix}pub_date", d)
              .withColumn(f"{prefix}year", F.year(F.col(f"{prefix}pub_date")))
              .withColumn(f"{prefix}month", F.month(F.col(f"{prefix}pub_date"))))
