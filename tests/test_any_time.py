"""No time stops a job, however far off, and long runs and intervals give the results of row-by-row versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.test_arrival_order import rise_by_rows
from tidemark.plans import activity, sensors
from tidemark.session import configure

FAR = [9_300_000_000_000_000, -9_300_000_000_000_000, 2**63 - 1, -2**63]


@pytest.fixture(autouse=True)
def settings(spark):
    configure(spark)


def test_windows_of_far_off_times_have_no_timestamp(spark):
    readings = spark.createDataFrame([("s", ts, 1.0) for ts in [0, *FAR]], "id string, ts long, temperature double")
    windows = sensors.window_average(readings).collect()
    assert len(windows) == 5 and sum(r.window_start is not None for r in windows) == 1
    logins = spark.createDataFrame([("u", None, "fail", str(ts)) for ts in [0, *FAR]], "user_id string, ip string, event_type string, event_time string")
    assert sum(r.window_start is not None for r in activity.login_windows(activity.parse_logins(logins)).collect()) == 1


def test_gates_of_any_length(spark):
    readings = spark.createDataFrame([("s", ts, None if ts == 5 else 1.0) for ts in (-1, 0, 5, 5, 10, 10**15)] + [("t", 5, 1.0)], "id string, ts long, temperature double")
    for controls, want in [([("s", 10**16, 0)], [0, 5, 5, 10, 10**15]), ([("s", 2**63 - 1, 5)], [5, 5, 10, 10**15]),
                           ([("s", 5, 0), ("s", 0, 3), ("s", 9, 1)], [0, 5, 5]), ([("s", 10, 0), ("s", 3, 5), ("s", 0, 20)], [0, 5, 5])]:
        table = spark.createDataFrame(controls, "id string, duration_ms long, ts long")
        assert sorted(r.ts for r in sensors.gated(readings, table).collect()) == want, controls


def test_alerts_of_long_rises(spark):
    rng = random.Random(1)
    rows, heat = [], 0.0
    for i in range(1500):  # a sensor that hardly ever falls
        heat += rng.choice([0.0, 1.0, 1.0, 1.0]) if i % 400 else -5.0
        rows.append({"id": "s", "ts": i * 700 + rng.randrange(3) * 350, "temperature": heat})
    rows += [{"id": "t", "ts": ts, "temperature": heat} for ts, heat in [(1, 1.0), (1, 2.0), (1, 3.0), (1001, 2.0), (1001, 9.0)]]
    table = spark.createDataFrame([tuple(r.values()) for r in rows], "id string, ts long, temperature double")
    assert sorted(map(tuple, sensors.rise_alerts(table).collect())) == sorted(map(tuple, rise_by_rows(rows)))


def test_names_of_one_type_in_chunks(spark):
    changes = spark.range(50).select(
        F.col("id").alias("msg_id"), F.lit("UPDATE").alias("type"), F.timestamp_seconds(F.col("id") * 40_000).alias("ts"),
        F.array(F.struct(F.when(F.col("id") % 2 == 0, "a").alias("id"), F.when(F.col("id") % 5 > 0, F.concat(F.lit("n"), "id")).alias("name"))).alias("data"))
    got = {r.msg_id: r.names for r in activity.name_history(changes, chunk=4).collect()}
    assert got == {i: [f"n{k}" if k % 5 else None for k in range(i % 2, i + 1, 2)] for i in range(50)}


def test_merged_url_sketches_count_each_url_once(spark):
    visits = spark.range(3000).select((F.col("id") % 2).alias("user_id"), F.lit("2026-03-02").cast("date").alias("visit_date"),
                                      F.when(F.col("id") % 2 == 0, F.col("id").cast("string")).otherwise("home").alias("url"))
    parts = [activity.daily_url_sketches(visits.where(F.col("id") % 3 != part)) for part in (0, 1)]
    merged = activity.merge_url_sketches(parts[0].unionByName(parts[1])).select("user_id", F.hll_sketch_estimate("urls").alias("n"), F.length("urls").alias("size"))
    got = {r.user_id: r for r in merged.collect()}
    assert got[1].n == 1 and got[1].size < 100 and abs(got[0].n - 1500) < 45
