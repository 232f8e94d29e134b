"""Event times of any source as epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import strip, whole_number

DATE_TIME = "yyyy-MM-dd HH:mm:ss"
FIRST_MS, END_MS = -62_135_596_800_000, 253_402_300_800_000  # years 1 to 9999


def event_ms(value: Column, form: str = DATE_TIME, zone: str = "UTC", shift_ms: int = 0) -> Column:
    """Epoch milliseconds of a time, moved by ``shift_ms``; NULL if it is unreadable or over a day outside the years 1 to 9999.

    ``form`` is ``s`` or ``ms`` for epoch seconds or milliseconds, as numbers or
    as text, or else a date-time pattern. Such text must have the length of the pattern
    and is read in ``zone``. Outer white space is ignored. The session's zone must be UTC.
    """
    text = strip(value.cast("string"))
    if form in ("s", "ms"):
        ms = F.try_multiply(whole_number(text), F.lit(1000 if form == "s" else 1))
    else:
        whole = F.when(F.length(text) == len(form.replace("'", "")), text)
        ms = F.unix_millis(F.to_utc_timestamp(F.try_to_timestamp(whole, F.lit(form)), zone))
    # A day of room on both sides, for zones in which the year has begun or not ended yet.
    return F.when(ms.between(FIRST_MS - 86_400_000, END_MS + 86_400_000), ms + shift_ms)


def local_ms(ms: Column, zone: str) -> Column:
    """What clocks in ``zone`` show at ``ms``, in milliseconds since they showed 1970; NULL outside the years 1 to 9999."""
    local = F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), zone))
    return F.when((local >= FIRST_MS) & (local < END_MS), local)
