"""Decoding of push action logs. The log lines are made up for the test."""

from __future__ import annotations

import base64
import json

from tidemark.functions.pushlogs import decode_push_logs


def line(event, record, device="a1", head="2020-11-16 14:36:00  [worker-1] - [ INFO ]  "):
    text = record if isinstance(record, str) else json.dumps(record)
    return f"{head}[{event}]{base64.b64encode(text.encode()).decode()}\tx\t{device}"


def test_push_logs(spark):
    one = {"PushTaskID": 7, "PushTaskSubsetID": 2, "MsgSDK": "小米通道"}
    lines = [
        line("PushClick", {"properties": one}),
        line("PushReceive", {"properties": [one, {"PushTaskID": "8"}, {"MsgSDK": "none"}]}, "i2"),
        line("Other", {"properties": one}),
        line("PushClick", {"other": 1}),
        line("PushClick", "{"),
        line("PushClick", {"properties": one}, head="yesterday "),
        line("PushClick", {"properties": one}).rsplit("\t", 1)[0],
        "2020-11-16 14:36:00  [worker-1] - [ INFO ]  [PushClick]%%%\tx\ta1", "", None,
    ]
    got = decode_push_logs(spark.createDataFrame([(v,) for v in lines], "value string"),
                           {"PushClick": "click", "PushReceive": "receive"}, lambda device: device.startswith("a"))
    assert sorted(map(tuple, got.collect())) == [
        (7, 2, "小米通道", False, 2, "i2", "receive"), (7, 2, "小米通道", True, 2, "a1", "click"), (8, 30, None, False, -1, "i2", "receive")]
