"""Streams with state and timers give the batch results on out-of-order files, also after a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from tidemark.plans import activity, inventory, sensors
from tidemark.session import configure
from tidemark.streaming import ordered
from tidemark.streaming.runner import run_stream

FILES, DISORDER = 5, 600  # rows are up to DISORDER seconds out of order
DELAY = "15 minutes"


class Replay:
    """Writes a table as files in a disturbed order of time, some before the stream starts and the rest before it restarts."""

    def __init__(self, spark, folder, rows, seconds, closing):
        self.spark, self.folder, self.closing = spark, str(folder), closing
        arrival = seconds + F.pmod(F.xxhash64(*rows.columns[:3]), F.lit(DISORDER))
        low, high = rows.select(F.min(arrival), F.max(arrival)).first()
        self.rows = rows.withColumn("_part", F.floor((arrival - low) * FILES / (high - low + 1))).persist()
        self.schema = rows.schema

    def write(self, parts):
        for i in parts:
            self.rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(self.folder)

    def close(self):
        self.closing.coalesce(1).write.mode("append").parquet(self.folder)

    def stream(self):
        return self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", 1).parquet(self.folder)


def run_twice(spark, tmp_path, replays, job):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        run_stream(job(*(r.stream() for r in replays)), checkpoint, trigger={"availableNow": True}, foreach_batch=lambda batch, i: (
            batch.write.mode("overwrite").parquet(f"{out}/batch={i}"))).awaitTermination()

    for r in replays:
        r.write(range(3))
    run()
    for r in replays:
        r.write(range(3, FILES))
        r.close()
    run()
    return spark.read.parquet(out).drop("batch")


@pytest.fixture
def tables(spark, data_root):
    configure(spark)
    return lambda name: spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))


@pytest.mark.parametrize("kind", ["jump", "rise"])
def test_sensor_alerts(spark, tables, tmp_path, kind):
    readings = tables("sensor_readings")
    # A made-up last reading moves the watermark past all others.
    closing = spark.createDataFrame([("closing", 4_000_000_000_000, 1.0)], "id string, ts long, temperature double").select(*readings.columns)
    replay = Replay(spark, tmp_path / "in", readings, F.floor(F.col("ts") / 1000), closing)
    job, batch = {
        "jump": (lambda s: ordered.jump_alert_stream(s, 1.0, delay=DELAY), lambda df: sensors.jump_alerts(df, 1.0)),
        "rise": (lambda s: ordered.rise_alert_stream(s, delay=DELAY), sensors.rise_alerts)}[kind]
    want = bag(batch(readings.unionByName(closing)).collect())
    assert want and bag(run_twice(spark, tmp_path, [replay], job).collect()) == want


def test_login_failures(spark, tables, tmp_path):
    events = tables("login_events")
    closing = events.limit(1).withColumn("event_time", F.lit("4000000000")).withColumn("event_type", F.lit("success"))
    logins = activity.parse_logins(events).select(*events.columns)
    replay = Replay(spark, tmp_path / "in", logins, F.trim("event_time").cast("long"), closing)
    want = bag(activity.consecutive_failures(activity.parse_logins(events), "1 hour").collect())
    got = run_twice(spark, tmp_path, [replay], lambda s: ordered.login_failure_stream(s, "1 hour", delay=DELAY))
    assert want and bag(got.collect()) == want


def test_type_names(spark, tables, tmp_path):
    acts, changes = tables("user_activity"), tables("user_type_changes")
    good = activity.parse_activities(acts).where("activity_ts is not null").select(*acts.columns)
    last_act = good.limit(1).withColumn("time", F.lit("2090-01-01 00:00:00"))
    last_change = changes.limit(1).withColumn("ts", F.timestamp_seconds(F.lit(4_000_000_000)))
    replays = [Replay(spark, tmp_path / "acts", good, F.unix_seconds(F.try_to_timestamp("time", F.lit("yyyy-MM-dd HH:mm:ss"))), last_act),
               Replay(spark, tmp_path / "changes", changes, F.unix_seconds("ts"), last_change)]
    # The two streams need not keep pace, so the delay covers their whole time.
    got = run_twice(spark, tmp_path, replays, lambda a, c: ordered.type_name_stream(a, c, delay="400 days", shares=2))
    want = bag(activity.enrich_as_of(acts, changes).collect())
    assert want and bag(got.where("activity_ts < '2089-01-01'").collect()) == want


def test_stock_shortages(spark, tables, tmp_path):
    messages, store = tables("stock_messages"), tables("stock_position_store")
    messages = messages.select("topic", "partition", "offset", "timestamp", "key", "value", "timestampType")
    # An item of a made-up position moves the watermark past all others.
    closing = messages.limit(1).withColumns({
        "timestamp": F.timestamp_seconds(F.lit(4_000_000_000)),
        "value": F.lit('{"dataList": [{"ownerName": "closing", "inventoryNumber": 1}]}').cast("binary")})
    replay = Replay(spark, tmp_path / "in", messages, F.unix_seconds("timestamp"), closing)
    # Stored stock is set to 0 here, so that positions do run short.
    low = store.withColumn("sum_inventory_number", F.lit(0).cast("long"))
    want = bag(inventory.shortages(inventory.position_items(messages), low).collect())
    got = run_twice(spark, tmp_path, [replay], lambda s: ordered.shortage_stream(s, low, DELAY))
    assert want and bag(got.collect()) == want
