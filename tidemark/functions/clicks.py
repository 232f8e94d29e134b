"""Decoding of ad-click messages ``ts,area,city,user_id,ad_id`` (ts in epoch ms)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import strip, whole_number

DAY_MS = 86_400_000
CLICK_FIELDS = ["ts", "area", "city", "user_id", "ad_id"]


def parse_clicks(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add the click fields and a ``valid`` flag to each message.

    A click is valid when its text splits on ',' into exactly five fields that
    are non-empty after trimming, and ts is a base-10 integer. Fields are
    trimmed; invalid messages keep NULL fields. Message columns are kept.
    """
    text = F.col(value).cast("string")
    parts = F.split(text, ",", -1)
    trimmed = [strip(F.get(parts, i)) for i in range(5)]
    ts = whole_number(trimmed[0])
    valid = (
        text.isNotNull()
        & (F.size(parts) == 5)
        & F.coalesce(F.least(*[F.length(t) for t in trimmed]) > 0, F.lit(False))
        & ts.isNotNull()
    )
    out = messages.withColumn("valid", valid)
    typed = {
        "ts": F.when(F.col("valid"), ts),
        "area": F.when(F.col("valid"), trimmed[1]),
        "city": F.when(F.col("valid"), trimmed[2]),
        "user_id": F.when(F.col("valid"), trimmed[3]),
        "ad_id": F.when(F.col("valid"), trimmed[4]),
    }
    return out.withColumns(typed)


def valid_clicks(messages: DataFrame) -> DataFrame:
    """Only the valid clicks, with ``day`` (UTC date of ts).

    The day is counted from ts itself: a far-off ts has a date but no timestamp.
    """
    return (
        parse_clicks(messages)
        .where("valid")
        .withColumn("day", F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts") / DAY_MS).try_cast("int")))
    )
