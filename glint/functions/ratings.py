"""Star-rating coercion, label mapping, banding and date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_whole_number(c) -> Column:
    """Trimmed text read as a number, kept only when it is a whole number.

    ``'4.0'`` gives 4 and ``' 5'`` gives 5; text, empty strings, fractions and
    NaN give NULL, and so do type suffixes as in ``'4d'``.  Parsing goes through
    double because ``try_cast('4.0' AS int)`` is NULL.
    """
    text = F.trim(_col(c).cast("string"))
    number = text.try_cast("double")
    whole = (~F.isnan(number)) & (number == F.floor(number)) & ~text.rlike("[dDfF]$")
    return F.when(whole, number.try_cast("int"))


def star_rating(c) -> Column:
    """A whole number 1-5, else NULL."""
    n = coerce_whole_number(c)
    return F.when(n.between(1, 5), n)


def sentiment_label(rating) -> Column:
    """0 for ratings 1-3, 1 for 4-5, NULL otherwise."""
    r = _col(rating)
    return F.when(r.isin(1, 2, 3), F.lit(0)).when(r.isin(4, 5), F.lit(1)).cast("int")


def band(score, cuts=((8.5, "legendary"), (7.0, "good")), otherwise: str = "bad") -> Column:
    """First band whose lower cut the score reaches; NULL score gives NULL."""
    s = _col(score)
    out = None
    for cut, label in cuts:
        out = F.when(s >= cut, F.lit(label)) if out is None else out.when(s >= cut, F.lit(label))
    return F.when(s.isNotNull(), out.otherwise(F.lit(otherwise)))


def parse_review_date(c) -> Column:
    """``YYYY-MM-DD`` or ``MM/DD/YYYY``, else NULL."""
    s = F.trim(_col(c))
    iso = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    us = F.when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(s, "MM/dd/yyyy"))
    return F.coalesce(iso, us)
