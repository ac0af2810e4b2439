"""String column functions: Unicode-aware stripping, blanks and white-space runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts: ASCII controls
# 9-13 and 28-31, NEL (U+0085), and the Unicode separator categories
# (Zs, Zl, Zp), which hold NBSP, the U+2000 spaces, U+3000 and friends.
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space at both ends (Spark's trim removes only spaces unless told otherwise).

    A pattern would be tried at every character of the text, and again within
    each run of white space.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def blank_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def clean_text(col: Column | str) -> Column:
    """Strip Unicode white space, then turn an empty value into NULL."""
    return blank_to_null(strip_ws(col))


def squeeze_ws(col: Column | str) -> Column:
    """Make each run of white space one space and trim the ends."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_ws(F.regexp_replace(c, f"{WHITE_SPACE_CLASS}+", " "))
