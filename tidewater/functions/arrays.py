"""Array column functions for nested records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_distinct(authorships: Column, field: str, drop_empty: bool = False,
                    empty_when_null: bool = False) -> Column:
    """Collect ``authorships[].institutions[].<field>`` without NULLs or repeats.

    Values keep their first-seen order, authors then institutions.  An author
    whose institution list is NULL adds nothing: the inner NULL lists are
    compacted away before ``flatten``, which would otherwise return NULL for
    the whole work.  A NULL ``authorships`` gives NULL, or an empty array
    with ``empty_when_null``; ``drop_empty`` also drops '' values.
    """
    inner = F.array_compact(F.transform(authorships, lambda a: a["institutions"]))
    values = F.array_compact(F.transform(F.flatten(inner), lambda i: i[field]))
    if drop_empty:
        values = F.filter(values, lambda v: v != F.lit(""))
    result = F.array_distinct(values)
    if empty_when_null:
        result = F.coalesce(result, F.array().cast("array<string>"))
    return result


def array_count(col: Column) -> Column:
    """Number of elements, NULL counting as none."""
    return F.coalesce(F.array_size(col), F.lit(0))
