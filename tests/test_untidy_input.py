"""Values that must not stop a job. All of them are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidemark.functions.clicks import valid_clicks
from tidemark.functions.envelopes import decode_envelopes, position_key
from tidemark.operators.windows import pane_aggregate
from tidemark.plans import activity, locations, relational, sensors
from tidemark.session import configure
from tidemark.sinks import tables


def test_clicks_survive_any_text(spark):
    values = ["9999999999999999999,a,b,c,d", "000000000000000000000000086400000,a,b,c,d", "9300000000000000,a,b,c,d",
              "\t5 ,a,b,c,d", "5,\t,b,c,d", "1e3,a,b,c,d", "5\n,a,b,c,d", "", None]
    rows = valid_clicks(spark.createDataFrame([(None if v is None else v.encode(),) for v in values], "value binary"))
    got = sorted((r.ts, r.day) for r in rows.select("ts", F.col("day").cast("string").alias("day")).collect())
    assert [ts for ts, _ in got] == [5, 5, 86_400_000, 9_300_000_000_000_000]
    assert [day for _, day in got][:3] == ["1970-01-01", "1970-01-01", "1970-01-02"]


def test_logins_survive_any_time(spark):
    rows = [("u", t) for t in ("9999999999999999999", "0000000000000000000007", "\t8\n", "8.0", "", None)]
    got = activity.parse_logins(spark.createDataFrame(rows, "user_id string, event_time string")).collect()
    assert sorted(r.time for r in got) == [7, 8]


def test_messages_are_one_json_object(spark):
    configure(spark)
    good = b'{"ip":"1","dataList":[{"batchNo":"b"}]}'
    values = {good: None, good + b" ": None, good + b" x": "malformed", good + good: "malformed", good + b"," + good: "malformed",
              b'{"ip":"\xff","dataList":[]}': "malformed", b"\t\n": "empty", b'{"ip":"1","ip":"2","dataList":[]}': None}
    rows = decode_envelopes(spark.createDataFrame([(v,) for v in values], "value binary"), ["batchNo"]).select("value", "reason").collect()
    assert {bytes(r.value): r.reason for r in rows} == values


def test_windows_with_gaps_between_them(spark):
    rows = spark.createDataFrame([("a", t) for t in (0, 4, 5, 19, 20, 24, 27)], "k string, t long")
    got = pane_aggregate(rows, "t", ["k"], 5, 20, {"n": F.count("*")}, {"n": F.sum("n")}).collect()
    assert sorted((r.window_start_ms, r.n) for r in got) == [(0, 2), (20, 2)]
    readings = spark.createDataFrame([("a", t, float(t)) for t in range(1, 11)], "id string, ts long, temperature double")
    got = sensors.count_windows(readings, size=2, slide=5).collect()
    assert sorted((r.seq, r.window_sum, r.readings) for r in got) == [(5, 9.0, 2), (10, 19.0, 2)]


def test_large_sides_are_not_refused(spark, monkeypatch):
    monkeypatch.setattr(relational, "CROSS_ROW_LIMIT", 3)
    left, right = spark.range(5), spark.range(7).withColumnRenamed("id", "other")
    assert relational.cartesian(left, right).count() == 35


def test_a_broken_log_is_an_error(spark, tmp_path):
    path = str(tmp_path / "table")
    assert tables.current_version(spark, path) is None
    build = lambda current: spark.range(3)
    assert tables.apply_once(spark, path, 1, build) and not tables.apply_once(spark, path, 1, build)
    (tmp_path / "table" / "_log" / "part-broken.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception) as caught:
        tables.apply_once(spark, path, 2, build)
    assert not isinstance(caught.value, AnalysisException) or caught.value.getCondition() != "PATH_NOT_FOUND"
    assert not (tmp_path / "table" / "v=2").exists()


def test_province_of_points(spark):
    areas = spark.createDataFrame([(2, "B", 0.5, 0.0, 2.5, 1.0), (1, "A", 0.0, 0.0, 1.0, 1.0)],
                                  "area_id long, province string, min_longitude double, min_latitude double, max_longitude double, max_latitude double")
    lines = ["a,n,d,0.7,0.5", "b,n,d, 2.4 ,0.5", "c,n,d,9,9", "d,n,d,x,1", "e,n,d,1", "f,n,d,200,0", "", None]
    got = locations.province_of(locations.parse_locations(spark.createDataFrame([(v,) for v in lines], "line string")), areas).collect()
    assert {r.id: r.province for r in got} == {"a": "A", "b": "B", "c": None, "d": None, "e": None, "f": None, "": None, None: None}


def test_fixed_times_do_not_follow_the_clock_of_the_machine(spark):
    from tidemark.plans.inventory import RESUME_STOP_TS
    assert RESUME_STOP_TS.utcoffset() == dt.timedelta(0)


def test_position_keys_tell_values_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "c"), ("", "c")], "x string, y string")
    keys = [r[0] for r in rows.select(position_key(["x", "y"])).collect()]
    assert len(set(keys)) == 4 and all(len(k) == 32 for k in keys)
