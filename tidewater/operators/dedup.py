"""Newest row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str] | str, version: str,
                   tiebreak: list[Column] | None = None) -> DataFrame:
    """Keep the row with the greatest ``version`` per key; a NULL version ranks lowest.

    Rows tied on the version are ordered by ``tiebreak`` so that the choice
    is repeatable.  Catalyst plans the ``row_number() = 1`` filter as a
    WindowGroupLimit below the exchange, so each map task ships at most one
    row per key and a key with many versions does not overload one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(version).desc_nulls_last(), *(tiebreak or [])]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


# Columns that order works changes sharing an updated_date, so that the
# choice among them is repeatable; the lists are compared as joined text.
WORK_TIEBREAK_COLUMNS = [
    "cited_by_count", "fwci", "title", "doi", "publication_date", "publication_year", "type",
    "language", "is_retracted", "is_xpac", "topic_id", "topic_name", "topic_score", "is_oa",
    "oa_status", "created_date",
]
WORK_TIEBREAK_LISTS = ["sdg_ids", "institution_ids", "country_codes"]


def work_tiebreak() -> list[Column]:
    """Repeatable order among works changes that share an updated_date."""
    return ([F.col(c).desc_nulls_last() for c in WORK_TIEBREAK_COLUMNS]
            + [F.array_join(F.col(c), "|").desc_nulls_last() for c in WORK_TIEBREAK_LISTS])
