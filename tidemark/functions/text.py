"""Reading of untidy text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip(text: Column) -> Column:
    """``text`` without outer white space of any kind."""
    return F.trim(text, F.lit(WHITE_SPACE))


def whole_number(text: Column) -> Column:
    """A base-10 integer as long; NULL for other text and for numbers that do not fit."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))
