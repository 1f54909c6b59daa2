"""Genre text helpers.  The catalog stores genres as one pipe-separated string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_GENRES = "(no genres listed)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_array(genres) -> Column:
    """Split on '|' as stored: source order, no trimming, repeats kept; NULL stays NULL."""
    return F.split(_col(genres), r"\|")


def genre_list(genres) -> Column:
    """Split on '|' with items trimmed and empty items dropped.  NULL and
    '(no genres listed)' give an empty array."""
    g = _col(genres)
    items = F.filter(F.transform(F.split(g, r"\|"), lambda x: F.trim(x)), lambda x: x != F.lit(""))
    empty = F.array().cast("array<string>")
    return F.when(g.isNull() | (F.trim(g) == F.lit(NO_GENRES)), empty).otherwise(items)


def first_genre(genres) -> Column:
    """The first '|' item, trimmed; NULL when there is none."""
    first = F.trim(F.element_at(F.split(_col(genres), r"\|"), 1))
    return F.when(first != F.lit(""), first)


def genre_jaccard(a, b) -> Column:
    """Jaccard similarity of two genre arrays as sets (case-sensitive); 0 when
    either side is empty or NULL."""
    a, b = _col(a), _col(b)
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(
        (F.coalesce(F.size(a), F.lit(0)) > 0) & (F.coalesce(F.size(b), F.lit(0)) > 0),
        inter.cast("double") / union.cast("double"),
    ).otherwise(F.lit(0.0))
