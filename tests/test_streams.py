"""Stream forms give the batch results when the tables are replayed as files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.helpers import bag
from tidemark.plans import clicks, engagement, inventory, text
from tidemark.sinks import tables
from tidemark.streaming import pipelines
from tidemark.streaming.runner import read_message_files, run_stream


def test_position_stream_upserts_and_skips_replays(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    messages = spark.read.parquet(f"{d}/stock_messages.parquet")
    store = spark.read.parquet(f"{d}/stock_position_store.parquet")
    src = str(tmp_path / "msgs")
    messages.withColumn("day", F.to_date("timestamp")).write.partitionBy("day").parquet(src)
    table = str(tmp_path / "positions")
    pipelines.seed_position_table(spark, store.select(*store.columns), table)
    writer = pipelines.upsert_positions(spark, table)
    q = run_stream(pipelines.position_totals(read_message_files(spark, src)), str(tmp_path / "ck"), mode="update",
                   foreach_batch=writer, trigger={"availableNow": True})
    q.awaitTermination()
    cols = inventory.DIMENSION_COLUMNS + ["sum_inventory_number", "sum_inventory_number_realtime"]
    got = tables.read_current(spark, table).select(*cols)
    want = inventory.stock_position_realtime(spark, d).select(*cols)
    assert bag(got.collect()) == bag(want.collect())
    before = tables.current_version(spark, table)
    writer(spark.createDataFrame([], got.schema), 0)
    assert tables.current_version(spark, table) == before


def test_blacklist_batches_equal_batch_form(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    messages = spark.read.parquet(f"{d}/ad_clicks.parquet").withColumn(
        "_day", F.floor(F.unix_millis("timestamp") / 86_400_000))
    days = sorted(r[0] for r in messages.select("_day").distinct().collect())
    write = pipelines.blacklist_and_counts(spark, str(tmp_path / "state"), threshold=5)
    for b in days:
        write(messages.where(F.col("_day") == b).drop("_day"), int(b))
    write(messages.where(F.col("_day") == days[1]).drop("_day"), int(days[1]))  # a replayed batch changes nothing
    got = tables.read_current(spark, str(tmp_path / "state" / "ad_counts"))
    want = clicks.counts_after_blacklist(clicks.valid_clicks(messages.drop("_day")), threshold=5, batch="1 day")
    assert bag(got.select("day", "area", "city", "ad_id", "clicks").collect()) == bag(
        want.select("day", "area", "city", "ad_id", "clicks").collect())
    fields = tables.read_current(spark, str(tmp_path / "state" / "count_fields"))
    assert bag(fields.collect()) == bag(pipelines.ad_count_fields(got).collect())
    members = tables.read_current(spark, str(tmp_path / "state" / "blacklist_members")).collect()
    black = tables.read_current(spark, str(tmp_path / "state" / "blacklist")).collect()
    assert black and {tuple(m) for m in members} == {(f"day:blcklist:{b.day}", b.user_id) for b in black}
    assert (max(b.day for b in black) - min(b.day for b in black)).days <= 7


def test_spend_report_is_upserted(spark, data_root, tmp_path):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "orders.parquet")).select(
        F.col("o_custkey").alias("account_id"), F.col("o_orderkey").alias("amount"), F.col("o_orderdate").cast("timestamp").alias("transaction_time"))
    src, table = str(tmp_path / "src"), str(tmp_path / "report")
    orders.repartition(2).write.parquet(src)
    stream = spark.readStream.schema(orders.schema).option("maxFilesPerTrigger", 1).parquet(src)
    run_stream(pipelines.running_spend(stream, "9000 days"), str(tmp_path / "ck"), mode="update", trigger={"availableNow": True},
               foreach_batch=pipelines.publish_totals(spark, table, "spend", ["account_id", "log_ts"])).awaitTermination()
    assert bag(spark.table("spend").collect()) == bag(engagement.hourly_spend(orders).collect())


def test_push_counters_add_up(spark, tmp_path):
    # Made-up push events.
    rows = [("send", 1, 0, task, subset, dt.date(2026, 3, day)) for task in (0, 1, 2) for subset in (0, 1) for day in (1, 2)]
    events = spark.createDataFrame(rows, "event string, platform int, partner int, task_id long, subset_id long, day date")
    write = pipelines.add_push_counts(spark, str(tmp_path))
    for batch_id, day in [(0, 1), (1, 2), (1, 2)]:  # the last one is a replay
        write(events.where(F.dayofmonth("day") == day), batch_id)
    got = tables.read_current(spark, str(tmp_path / "counters"))
    want = engagement.push_funnel(events)
    assert bag(got.select(want.columns).collect()) == bag(want.collect())
    assert bag(tables.read_current(spark, str(tmp_path / "task_subsets")).collect()) == bag([(1, 1), (2, 1)])


def test_word_count_stream_equals_batch(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{d}/documents.parquet").select(F.col("text").alias("value"))
    src = str(tmp_path / "docs")
    docs.repartition(3).write.parquet(src)
    stream = spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).parquet(src)
    q = run_stream(pipelines.cumulative_word_counts(stream), str(tmp_path / "ck"), mode="complete", sink="memory",
                   name="word_counts_test", trigger={"availableNow": True})
    q.awaitTermination()
    got = spark.table("word_counts_test")
    assert bag(got.collect()) == bag(text.word_count(spark, d).collect())
