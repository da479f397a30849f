"""Text helpers: white-space stripping, case folding and name normalisation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode white space: tabs, line breaks and no-break spaces too, which trim() leaves in place by itself.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_ONLY_WS = r"(?U)^\s*$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def norm(c: Column | str) -> Column:
    """Cast to text, strip white space and lower-case: the comparison form of a category."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(strip_ws(col.cast("string")))


def is_blank(c: Column | str) -> Column:
    """True for non-null text that is empty or only white space."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & col.rlike(_ONLY_WS)


_NAME_SEP = re.compile(r"[\s\-]+")


def standard_name(name: str) -> str:
    """Strip, lower-case and turn each run of white space or hyphens into '_'.

    Camel case is not split: ``TotalCharges`` becomes ``totalcharges``.
    """
    return _NAME_SEP.sub("_", name.strip().lower())


def standard_key(c: Column) -> Column:
    """The column form of :func:`standard_name`, for keys inside JSON payloads."""
    return F.regexp_replace(F.lower(strip_ws(c)), r"(?U)[\s\-]+", "_")
