"""Hand-derived cases for the operators, including rows with nulls and repeats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.clicks import parse_clicks
from tidemark.functions.envelopes import decode_envelopes, explode_items
from tidemark.operators.ordered import previous_row, running_total, sequence_number
from tidemark.operators.relational import sort_limit, word_count
from tidemark.plans import activity, inventory, sensors
from tidemark.plans.engagement import current_favourites


def test_word_count(spark):
    df = spark.createDataFrame([("aa bb cc",), ("aa",), ("bb",), ("vv",), ("cc",), ("dd",), ("dd",), (None,), ("KK-x",)], "text string")
    got = {r.word: r["count"] for r in word_count(df, "text").collect()}
    assert got == {"aa": 2, "bb": 2, "cc": 2, "dd": 2, "vv": 1, "k": 1, "x": 1}


def test_sort_limit_is_global(spark):
    df = spark.createDataFrame([(2, "zs"), (4, "ls"), (3, "ww"), (1, "xw"), (1, "aw"), (1, "mw")], "k int, v string").repartition(3)
    got = [tuple(r) for r in sort_limit(df, [F.col("k").asc(), F.col("v").desc()], 6).collect()]
    assert got == [(1, "xw"), (1, "mw"), (1, "aw"), (2, "zs"), (3, "ww"), (4, "ls")]


def test_running_total_across_chunks(spark):
    df = spark.createDataFrame([(1, 0, 2.0), (2, 1, 3.0), (2, 5, 2.0), (1, 9, 5.0), (1, 9, None)], "k int, t long, v double")
    got = sorted(tuple(r) for r in running_total(df, ["k"], ["t"], "v", F.col("t")).select("k", "t", "running_sum").collect())
    assert got == [(1, 0, 2.0), (1, 9, 7.0), (1, 9, 7.0), (2, 1, 3.0), (2, 5, 5.0)]


def test_sequence_and_previous_row_across_chunks(spark):
    df = spark.createDataFrame([("a", t) for t in (5, 1, 3, 8, 2)] + [("b", 4)], "k string, t long")
    seq = {(r.k, r.t): r.seq for r in sequence_number(df, ["k"], ["t"], F.floor(F.col("t") / 2)).collect()}
    assert seq == {("a", 1): 1, ("a", 2): 2, ("a", 3): 3, ("a", 5): 4, ("a", 8): 5, ("b", 4): 1}
    prev = {(r.k, r.t): (r.prev_t, r.prev_exists) for r in previous_row(df, ["k"], ["t"], ["t"], F.floor(F.col("t") / 2)).collect()}
    assert prev[("a", 1)] == (None, False) and prev[("a", 5)] == (3, True) and prev[("a", 8)] == (5, True)
    assert prev[("b", 4)] == (None, False)


def test_login_fail_pairs(spark):
    base = 1_700_000_000
    # Made-up login events, including unreadable times, for the test.
    rows = [("1", "ip", "fail", str(base + s)) for s in (0, 1, 2, 6, 26, 27)] + [("2", "ip", "success", str(base + 3)),
                                                                                 ("1", None, "fail", "n/a"), ("1", None, "FAIL", " ")]
    df = spark.createDataFrame(rows, "user_id string, ip string, event_type string, event_time string")
    got = sorted((r.first_time - base, r.second_time - base) for r in activity.consecutive_failures(activity.parse_logins(df)).collect())
    assert got == [(0, 1), (1, 2), (2, 6), (26, 27)]


def test_envelope_items_and_reasons(spark):
    # Made-up messages, some deliberately truncated or malformed for the test.
    msgs = [
        b'{"ip":"1","timestamp":5,"companyName":"c","businessName":"inventory","dataList":[{"inventoryNumber":20},{"inventoryNumber":8}]}',
        b'{"ip":"1","timestamp":5,"businessName":"inventory","dataList":{"inventoryNumber":3,"inventoryOrganizationId":1003}}',
        b'{"dataList":[1,{"inventoryNumber":1}]}', b'{"dataList":[]}', b"[1]", b'{"ip":', b"  ", None,
    ]
    df = spark.createDataFrame([(m, i) for i, m in enumerate(msgs)], "value binary, offset long")
    decoded = decode_envelopes(df, fields=["inventoryNumber", "inventoryOrganizationId"])
    reasons = {r.offset: r.reason for r in decoded.collect()}
    assert reasons == {0: None, 1: None, 2: "no_items", 3: None, 4: "malformed", 5: "malformed", 6: "empty", 7: "empty"}
    items = explode_items(decoded).select("offset", "item_index", "item.*").collect()
    assert sorted((r.offset, r.item_index, r.inventoryNumber, r.inventoryOrganizationId) for r in items) == [
        (0, 0, 20, None), (0, 1, 8, None), (1, 0, 3, "1003")]


def test_merge_with_store_new_position_starts_from_zero(spark):
    dims = inventory.DIMENSION_COLUMNS
    schema = ", ".join(f"{c} {'bigint' if c in ('effective_date', 'produced_date') else 'string'}" for c in dims)
    sums = spark.createDataFrame([tuple([None] * 22) + (28,)], schema + ", sum_inventory_number bigint")
    store = spark.createDataFrame([], "id bigint, " + schema + ", sum_inventory_number bigint, sum_inventory_number_realtime bigint")
    row = inventory.merge_with_store(sums, store).first()
    assert (row.sum_inventory_number, row.sum_inventory_number_realtime) == (0, 28)


def test_as_of_enrichment_follows_deletes(spark):
    def t(hour):
        return dt.datetime(2026, 3, 2, hour)

    changes = spark.createDataFrame([
        (1, "INSERT", [("x", "first")], t(1)), (2, "UPDATE", [("x", "second")], t(3)), (3, "DELETE", [("x", None)], t(5)),
        (4, "QUERY", [], t(2)),
    ], "msg_id long, type string, data array<struct<id:string,name:string>>, ts timestamp")
    acts = spark.createDataFrame([("u", "x", f"2026-03-02 0{h}:00:00") for h in (0, 2, 3, 4, 6)] + [("u", None, "2026-03-02 02:00:00")],
                                 "id string, type string, time string")
    got = sorted((r.activity_ts.hour, r.type_name) for r in activity.enrich_as_of(acts, changes).collect() if r.type_id)
    assert got == [(0, None), (2, "first"), (3, "second"), (4, "second"), (6, None)]


def test_rise_alert_example(spark):
    df = spark.createDataFrame([("s", ms, v) for ms, v in [(0, 10.0), (100, 11.0), (600, 11.0), (1200, 12.0), (1500, 9.0)]],
                               "id string, ts long, temperature double")
    assert [tuple(r) for r in sensors.rise_alerts(df, hold="1000 ms").collect()] == [("s", 1100)]


def test_gate_extends_to_latest_deadline(spark):
    readings = spark.createDataFrame([("s", ms, 1.0) for ms in (3000, 12000, 15000)] + [("s", 12000, None)],
                                     "id string, ts long, temperature double")
    controls = spark.createDataFrame([("s", 10000, 0), ("s", 10000, 5000), ("s", 0, 0)], "id string, duration_ms long, ts long")
    got = sorted((r.ts, r.temperature is None) for r in sensors.gated(readings, controls).collect())
    assert got == [(3000, False), (12000, False), (12000, True)]


def test_blacklist_keeps_the_reaching_batch(spark):
    from tidemark.plans.clicks import counts_after_blacklist
    ts = 1772409600000
    # Made-up click messages for the test.
    rows = [(f"{ts},A,C,u,1".encode(), dt.datetime(2026, 3, 2, 0, 0, s)) for s in (1, 11, 12, 21)]
    msgs = spark.createDataFrame(rows, "value binary, timestamp timestamp")
    clicks = parse_clicks(msgs).where("valid").withColumn("day", F.to_date(F.timestamp_millis("ts")))
    got = counts_after_blacklist(clicks, threshold=2).collect()
    assert [r.clicks for r in got] == [3] and got[0].field == "2026-03-02:A:C:1"


def test_current_favourites(spark):
    rows = [(1, 7, 1, 10, 1), (1, 7, 0, 20, 2), (1, 8, 1, 5, 3), (1, 8, 0, 5, 2), (2, 7, 1, 1, 4)]
    df = spark.createDataFrame(rows, "user_id long, target_id long, status int, favourite_time long, event_id long")
    assert sorted(tuple(r) for r in current_favourites(df).collect()) == [(1, 8, 5), (2, 7, 1)]


def test_search_documents_become_bulk_requests(spark, tmp_path):
    import json

    from tidemark.plans import inventory
    # Made-up export lines: the later one of an id wins, an empty document is skipped.
    lines = ['{"_index": "s", "_source": {"id": "1", "name": "old"}}', '{"_index": "s", "_source": {"id": "1", "name": "a\\nb", "x": null}}', "no hit"]
    dump = spark.createDataFrame(list(enumerate(lines)), "row_no long, line string")
    path = str(tmp_path / "bulk")
    inventory.write_bulk_requests(inventory.search_documents(dump), path)
    got = [json.loads(r.value) for r in spark.read.text(path).collect()]
    assert got == [{"index": {"_index": "s", "_id": "1"}}, {"id": "1", "name": "a\nb"}]
    assert [r.line for r in inventory.rejected_lines(dump).collect()] == ["no hit"]
