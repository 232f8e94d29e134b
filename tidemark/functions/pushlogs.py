"""Client action logs of push notifications: base64 JSON inside tab-separated log lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Head of a log line: time, thread and level, then the event name and the encoded record.
LOG_HEAD = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}  \[.+\] - \[ INFO \]  \[(\w+)\](.+)$"
# Codes of the push channels by the names that clients report, and the code of all others.
CHANNEL_CODES = {"极光通道": 1, "小米通道": 2, "个推通道": 3, "oppo通道": 4}
OTHER_CHANNEL = 30


def map_codes(name: Column, codes: dict[str, int], default: int) -> Column:
    """The code of ``name``, or ``default`` for unknown and null names."""
    table = F.create_map(*(F.lit(part) for pair in codes.items() for part in pair))
    return F.coalesce(F.try_element_at(table, name), F.lit(default))


def decode_push_logs(lines: DataFrame, actions: dict[str, str], is_android: Callable[[Column], Column],
                     value: str = "value") -> DataFrame:
    """One row per record in the action logs of clients.

    A line holds the log head, a field that is not used and the device id. The
    record's ``properties`` are one object or an array of them. ``actions`` maps event names to actions;
    lines with other names, unreadable lines and records without a task id are
    dropped. Returns task_id, partner, partner_name, is_android, subset_id (-1 if
    absent), device_id and action.
    """
    fields = F.split(value, "\t")
    record = F.try_parse_json(F.try_to_binary(F.regexp_extract(fields[0], LOG_HEAD, 2), F.lit("base64")).cast("string"))
    parsed = lines.select(
        F.get(fields, F.lit(2)).alias("device_id"),
        F.try_element_at(F.create_map(*(F.lit(part) for pair in actions.items() for part in pair)),
                         F.regexp_extract(fields[0], LOG_HEAD, 1)).alias("action"),
        record.alias("record"),
    ).where("device_id IS NOT NULL AND action IS NOT NULL")
    each = F.coalesce(F.try_variant_get("record", "$.properties", "array<variant>"),
                      F.array(F.try_variant_get("record", "$.properties", "variant")))
    part = lambda name, kind: F.try_variant_get("part", f"$.{name}", kind)
    return (
        parsed.select("device_id", "action", F.explode(each).alias("part"))
        .select(part("PushTaskID", "long").alias("task_id"), part("MsgSDK", "string").alias("partner_name"),
                F.coalesce(part("PushTaskSubsetID", "long"), F.lit(-1)).alias("subset_id"), "device_id", "action")
        .where("task_id IS NOT NULL")
        .select("task_id", map_codes(F.col("partner_name"), CHANNEL_CODES, OTHER_CHANNEL).alias("partner"), "partner_name",
                is_android(F.col("device_id")).alias("is_android"), "subset_id", "device_id", "action")
    )
