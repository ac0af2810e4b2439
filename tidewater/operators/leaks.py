"""Search of stored tables for values that must not be in them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import clean_text

LIST = T.ArrayType(T.StringType())


def find_values(stored: dict[str, DataFrame], wanted: DataFrame) -> DataFrame:
    """How many rows of each text column of the ``stored`` tables hold a value of each field of ``wanted``.

    ``wanted`` has (personal_field, value).  Texts and the elements of text lists
    are compared whole, without white space at their ends; null and blank ones
    equal nothing.  Equal cells are counted before they are compared, so a value
    that most rows share is one row by then.  A column without any is left out.
    """
    tables = []
    for model, rows in stored.items():
        cells = [F.struct(F.lit(f.name).alias("column_name"),
                          (F.col(f"`{f.name}`") if f.dataType != T.StringType() else F.array(f"`{f.name}`")).alias("cell"))
                 for f in rows.schema if isinstance(f.dataType, T.StringType)
                 or isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StringType)]
        if cells:
            tables.append(rows.select(F.lit(model).alias("model"), F.inline(F.array(*cells))))
    cells = reduce(DataFrame.union, tables).groupBy("model", "column_name", "cell").agg(F.count("*").alias("rows"))
    values = wanted.select("personal_field", clean_text("value").alias("value")).where("value is not null").distinct()
    return (cells.select("*", F.explode(F.array_distinct(F.transform("cell", clean_text))).alias("value"))
            .join(values, "value").select("model", "column_name", "cell", "rows", "personal_field").distinct()
            .groupBy("model", "column_name", "personal_field").agg(F.sum("rows").alias("rows")))
