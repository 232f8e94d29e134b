"""Keyed stream jobs that need each key's rows in order of time, and timers.

Rows may arrive out of order. Spark's state store keeps them by time, with a timer for
each time, which goes off once the watermark has passed it. Rows are thus handed on in
order, whatever files or micro-batches brought them, and only rows that are due are
read. A restarted query goes on where it stopped, as state and timers are in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.functions.envelopes import position_key
from tidemark.operators.windows import parse_duration_ms
from tidemark.plans.activity import dictionary_changes, parse_activities, parse_logins
from tidemark.plans.inventory import DIMENSION_COLUMNS, position_items
from tidemark.plans.sensors import present

Memory = dict[str, Any]


class Follower(NamedTuple):
    """What to do with the rows of one key. ``memory`` is kept between rows; an empty one takes no space."""
    memory: str  # schema of what it keeps
    row: Callable[[Memory, dict], list[tuple]]  # handles the next row and returns output rows
    due: Callable[[Memory], int | None] = lambda memory: None  # when it wants to be called (epoch ms), if at all
    ring: Callable[[Memory], list[tuple]] = lambda memory: []  # handles that call, after which ``due`` is later or None


class InOrder(StatefulProcessor):
    """Hands each key's rows to a follower by time, then by the columns ``order``."""

    def __init__(self, follower: Follower, rows: str, order: list[str], output: list[str]):
        self.follower, self.rows, self.order, self.output = follower, rows, order, output
        self.names = [field.split()[0] for field in follower.memory.split(", ")]
        self.columns = [field.split()[0] for field in rows.split(", ")]
        # Pandas makes floats of whole numbers next to nulls.
        self.whole = {field.split()[0]: "Int64" for field in rows.split(", ") if field.split()[1] in ("bigint", "int")}

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "ms long", f"rows array<struct<{self.rows}>>")
        self.memory = handle.getValueState("memory", self.follower.memory)

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        for part in rows:
            for ms, own in part.astype(self.whole).astype(object).where(part.notna(), None).groupby("row_ms"):
                known = self.waiting.getValue((int(ms),))
                if known is None:
                    self.handle.registerTimer(int(ms))
                self.waiting.updateValue((int(ms),), ([*(known[0] if known else []), *own[self.columns].itertuples(index=False, name=None)],))
        return iter(())

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        now = expiredTimerInfo.getExpiryTimeInMs()
        kept = self.memory.get()
        memory = {name: value for name, value in zip(self.names, kept or ()) if value is not None}
        before, out = self.follower.due(memory), []

        def ring_until(time: int) -> None:
            while (due := self.follower.due(memory)) is not None and due <= time:
                out.extend(self.follower.ring(memory))

        found = self.waiting.getValue((now,))
        for row in sorted((dict(zip(self.columns, row)) for row in (found[0] if found else [])),
                          key=lambda r: [(r[c] is not None, r[c]) for c in self.order]):
            ring_until(now)
            out.extend(self.follower.row(memory, row))
        ring_until(now)
        if found:
            self.waiting.removeKey((now,))
        due, passed = self.follower.due(memory), timerValues.getCurrentWatermarkInMs()
        if due is not None and due <= passed:
            # Timers of this round are set already, so a call before the next row is made at once.
            ring_until(min([passed, *(time for time in self.handle.listTimers() if time > now)]))
            due = self.follower.due(memory)
        if due != before:
            if before is not None and before > now and not self.waiting.containsKey((before,)):
                self.handle.deleteTimer(before)
            if due is not None and not self.waiting.containsKey((due,)):
                self.handle.registerTimer(due)
        if memory:
            self.memory.update(tuple(memory.get(name) for name in self.names))
        elif kept is not None:
            self.memory.clear()
        if out:
            yield pd.DataFrame(out, columns=self.output)


def follow(rows: DataFrame, keys: list[str], time: str, order: list[str], follower: Follower, output: str, delay: str) -> DataFrame:
    """Hand each key's rows to ``follower`` in order of the timestamp ``time``, then of the columns ``order``.

    Rows more than ``delay`` behind the latest one are dropped. A call that is due at
    the time of a row comes before that row.
    """
    # Rounded up, so that a row is released only when the watermark has reached it.
    timed = rows.withColumn("row_ms", F.ceil(F.unix_micros(time) / 1000)).withWatermark(time, delay)
    columns = ", ".join(f"{c} {kind}" for c, kind in rows.dtypes if c != time)
    processor = InOrder(follower, columns, order, [field.split()[0] for field in output.split(", ")])
    return timed.groupBy(*keys).transformWithStateInPandas(processor, output, "append", "eventTime")


# --- sensors ------------------------------------------------------------------------------

def _timed_readings(readings: DataFrame) -> DataFrame:
    return present(readings).select("id", "ts", "temperature", F.timestamp_millis("ts").alias("event_time"))


def jump_alert_stream(readings: DataFrame, threshold: float, ttl: str = "1 hour", delay: str = "1 minute") -> DataFrame:
    """Alerts when a reading differs from the sensor's previous one by more than ``threshold``; sensors idle for ``ttl`` are forgotten."""
    ttl_ms = parse_duration_ms(ttl)

    def compare(last: Memory, row: dict) -> list[tuple]:
        jumped = last and abs(row["temperature"] - last["temperature"]) > threshold
        alerts = [(row["id"], row["ts"], last["temperature"], row["temperature"])] if jumped else []
        last.update(ts=row["ts"], temperature=row["temperature"])
        return alerts

    def forget(last: Memory) -> list[tuple]:
        last.clear()
        return []

    follower = Follower("ts long, temperature double", compare, lambda last: last["ts"] + ttl_ms + 1 if last else None, forget)
    return follow(_timed_readings(readings), ["id"], "event_time", ["temperature"], follower,
                  "id string, ts long, previous double, temperature double", delay)


def rise_alert_stream(readings: DataFrame, hold: str = "1 second", delay: str = "1 minute") -> DataFrame:
    """Alerts when a sensor's temperature keeps rising for ``hold`` without any fall."""
    hold_ms = parse_duration_ms(hold)

    def compare(memory: Memory, row: dict) -> list[tuple]:
        before = memory.get("temperature", row["temperature"])
        if row["temperature"] < before:
            memory["timer"] = None
        elif row["temperature"] > before and memory.get("timer") is None:
            memory["timer"] = row["ts"] + hold_ms
        memory.update(id=row["id"], temperature=row["temperature"])
        return []

    def alert(memory: Memory) -> list[tuple]:
        due, memory["timer"] = memory["timer"], None
        return [(memory["id"], due)]

    return follow(_timed_readings(readings), ["id"], "event_time", ["temperature"],
                  Follower("id string, temperature double, timer long", compare, lambda memory: memory.get("timer"), alert), "id string, alert_ts long", delay)


# --- logins and user types ------------------------------------------------------------------

def login_failure_stream(events: DataFrame, within: str = "10 seconds", fail: str = "fail", delay: str = "1 minute") -> DataFrame:
    """Adjacent failure pairs of one user less than ``within`` apart."""
    within_ms = parse_duration_ms(within)

    def compare(last: Memory, row: dict) -> list[tuple]:
        both = last and row["event_type"] == fail
        pairs = [(row["user_id"], last["time"], row["time"], last["ip"], row["ip"])] if both else []
        last.clear()
        if row["event_type"] == fail:
            last.update(time=row["time"], ip=row["ip"])
        return pairs

    def forget(last: Memory) -> list[tuple]:
        last.clear()
        return []

    logins = parse_logins(events).select("user_id", "time", "ip", "event_type", F.timestamp_seconds("time").alias("event_time"))
    user = logins.schema["user_id"].dataType.simpleString()
    return follow(logins, ["user_id"], "event_time", ["ip", "event_type"],
                  Follower("time long, ip string", compare, lambda last: last["time"] * 1000 + within_ms if last else None, forget),
                  f"user_id {user}, first_time long, second_time long, first_ip string, second_ip string", delay)


def type_name_stream(activity: DataFrame, changes: DataFrame, delay: str = "1 minute", shares: int = 32) -> DataFrame:
    """Each activity with the name its type had at that time, from a live stream of dictionary changes.

    There are few types, so the activities of each are spread over ``shares``
    keys by user, and every change goes to all of them.
    """
    def look_up(memory: Memory, row: dict) -> list[tuple]:
        if row["is_activity"]:
            return [(row["user_id"], row["type_id"], row["second"], memory.get("name"))]
        memory.clear()
        if row["is_put"]:
            memory["name"] = row["name"]
        return []

    acts = parse_activities(activity).where("activity_ts is not null").select(
        F.col("id").alias("user_id"), F.col("type").alias("type_id"), F.col("activity_ts").alias("event_time"),
        F.unix_seconds("activity_ts").alias("second"), F.unix_micros("activity_ts").alias("micros"), F.lit(True).alias("is_activity"),
        F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int").alias("share"))
    puts = dictionary_changes(changes).select(
        F.col("id").alias("type_id"), F.col("ts").alias("event_time"), F.unix_micros("ts").alias("micros"), F.lit(False).alias("is_activity"),
        "is_put", "name", "msg_id", "entry", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    user, kind = (acts.schema[c].dataType.simpleString() for c in ("user_id", "type_id"))
    named = follow(acts.unionByName(puts, allowMissingColumns=True), ["type_id", "share"], "event_time",
                   ["micros", "is_activity", "msg_id", "entry"], Follower("name string", look_up),
                   f"user_id {user}, type_id {kind}, second long, type_name string", delay)
    return named.select("user_id", "type_id", F.timestamp_seconds("second").alias("activity_ts"), "type_name")


# --- stock ------------------------------------------------------------------------------------

def shortage_stream(messages: DataFrame, store: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Items that take the running stock of their position below zero, in order of broker time."""
    def move(memory: Memory, row: dict) -> list[tuple]:
        before = memory.get("stock", row["start"] or 0)
        after = memory["stock"] = before + row["delta"]
        short = before >= 0 > after
        return [(*(row[c] for c in ("message_partition", "message_offset", "item_index", "store_id", "commodity_code")), before, after)] if short else []

    start = store.select(position_key(DIMENSION_COLUMNS).alias("position"), F.col("id").alias("store_id"),
                         F.col("sum_inventory_number").alias("start"))
    items = position_items(messages).select(
        position_key(DIMENSION_COLUMNS).alias("position"), "commodity_code", "delta", "message_partition", "message_offset", "item_index",
        F.unix_micros("timestamp").alias("micros"), "timestamp").join(start, "position", "left")
    return follow(items, ["position"], "timestamp", ["micros", "message_partition", "message_offset", "item_index"], Follower("stock long", move),
                  "message_partition int, message_offset long, item_index int, store_id long, commodity_code string, "
                  "stock_before long, stock_after long", delay)
