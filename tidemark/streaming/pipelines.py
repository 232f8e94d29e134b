"""Streaming forms of the jobs.

Each function takes a streaming DataFrame (file replay in tests, Kafka in
production) and returns either a streaming DataFrame to start with
:func:`tidemark.streaming.runner.run_stream`, or a ``foreachBatch`` function
whose writes are replay-safe (a batch id already in a table's commit log is
skipped).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clicks import valid_clicks
from tidemark.functions.envelopes import decode_envelopes, explode_items, position_dimension_columns
from tidemark.functions.text import strip
from tidemark.operators.relational import top_n_per_group, word_count
from tidemark.plans.clicks import blacklist_set_members
from tidemark.plans.engagement import push_funnel
from tidemark.plans.inventory import DIMENSION_COLUMNS, delta_bitmaps, keyed_positions, merge_delta_bitmaps, next_offsets, sum_delta_bitmaps
from tidemark.schemas import POSITION_DIMENSIONS
from tidemark.sinks import tables

BatchFn = Callable[[DataFrame, int], None]


# --- hot items ------------------------------------------------------------------------

def closed_window_view_counts(behavior: DataFrame, size: str = "60 minutes", slide: str = "5 minutes",
                              delay: str = "10 milliseconds") -> DataFrame:
    """Views per item and sliding window, emitted once (append mode) when the watermark closes the window."""
    views = (behavior.where(F.col("behavior") == "pv")
             .withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay))
    return views.groupBy(F.window("event_time", size, slide), "item_id").agg(F.count(F.lit(1)).alias("views"))


def rank_closed_windows(path: str, n: int = 3) -> BatchFn:
    """foreachBatch: rank each closed window's items and write the batch's rankings to ``path/batch=<id>``.

    All counts of a window close in the same micro-batch, so ranking inside
    the batch is exact; rewriting a replayed batch's folder is idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = top_n_per_group(batch, ["window"], [F.col("views").desc(), F.col("item_id").asc()], n)
        ranked.select(F.col("window.end").alias("window_end"), "item_id", "views", F.col("rank").cast("int")).write.mode(
            "overwrite").parquet(f"{path}/batch={batch_id}")
    return write


# --- stock positions ---------------------------------------------------------------------

def position_totals(messages: DataFrame) -> DataFrame:
    """Running stream sum per 22-dimension position (update mode emits changed positions)."""
    items = explode_items(decode_envelopes(messages, fields=POSITION_DIMENSIONS + ["inventoryNumber"]))
    rows = items.select(*position_dimension_columns(), F.coalesce(F.col("item.inventoryNumber"), F.lit(0)).alias("delta"))
    return rows.groupBy(*DIMENSION_COLUMNS).agg(F.sum("delta").alias("stream_sum"))


def upsert_positions(spark: SparkSession, path: str) -> BatchFn:
    """foreachBatch: upsert changed positions into the position table at ``path`` (seeded with the store).

    Update mode delivers the cumulative stream sum of each changed position,
    so ``realtime = baseline + stream sum`` is recomputed from the stored
    baseline and a replayed batch writes the same values; the commit log skips it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        def build(current: DataFrame | None) -> DataFrame:
            changed = keyed_positions(batch)
            base = current.select("position_key", "id", "sum_inventory_number") if current is not None else None
            if base is not None:
                changed = changed.join(base, "position_key", "left")
            else:
                changed = changed.withColumn("id", F.lit(None).cast("long")).withColumn(
                    "sum_inventory_number", F.lit(None).cast("long"))
            rows = changed.select(
                "position_key", "id", *DIMENSION_COLUMNS,
                F.coalesce("sum_inventory_number", F.lit(0).cast("long")).alias("sum_inventory_number"),
                (F.coalesce("sum_inventory_number", F.lit(0).cast("long")) + F.col("stream_sum")).alias(
                    "sum_inventory_number_realtime"),
                F.current_timestamp().alias("update_time"),
            )
            return tables.upsert(rows, current, ["position_key"])
        tables.merge_once(spark, path, batch_id, keyed_positions(batch), ["position_key"], build)
    return write


def seed_position_table(spark: SparkSession, store: DataFrame, path: str) -> None:
    """Initial version of the position table: the stored rows with their MD5 keys."""
    rows = keyed_positions(store)
    tables.merge_once(spark, path, -1, rows, ["position_key"], lambda current: rows)


# --- clicks -----------------------------------------------------------------------------------

def running_ad_clicks(messages: DataFrame) -> DataFrame:
    """Checkpointed per-ad totals over all valid clicks (update mode)."""
    clicks = valid_clicks(messages)
    return clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"), F.max("ts").alias("last_click_ts"))


def publish_totals(spark: SparkSession, path: str, view: str, keys: list[str]) -> BatchFn:
    """foreachBatch: upsert changed totals into the table at ``path`` and expose it as temp view ``view``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        tables.merge_once(spark, path, batch_id, batch, keys, lambda current: tables.upsert(batch, current, keys))
        tables.read_current(spark, path).createOrReplaceTempView(view)
    return write


def blacklist_and_counts(spark: SparkSession, root: str, threshold: int, keep_days: int = 7) -> BatchFn:
    """foreachBatch for one query that reads the click topic once for both the blacklist and the counts.

    Per batch: drop clicks of (day, user) blacklisted by an earlier batch; add
    the kept clicks to the ad counts and to the per-(day, user, ad) totals;
    list pairs whose total reaches ``threshold``. Each table has its own
    commit log, and the blacklist is read as of the previous batch, so a replay
    recomputes exactly the same rows. Totals and blacklists of days more than
    ``keep_days`` before the broker time of the batch are dropped, so a click with
    a wrong date costs nothing.

    Key-value stores load two more tables: ``count_fields``, hash fields with the
    counts that the batch changed, and ``blacklist_members``, one set per day.
    """
    counts_path, pairs_path, black_path = f"{root}/ad_counts", f"{root}/pair_totals", f"{root}/blacklist"

    def write(batch: DataFrame, batch_id: int) -> None:
        today = batch.agg(F.max(F.to_date("timestamp"))).first()[0]

        def recent(rows: DataFrame) -> DataFrame:
            return rows if today is None else rows.where(F.col("day") >= F.date_sub(F.lit(today), keep_days))

        clicks = valid_clicks(batch).persist()
        black = tables.read_current(spark, black_path)
        kept = clicks
        if black is not None:
            earlier = black.where(F.col("since_batch") < batch_id).select("day", "user_id")
            kept = clicks.join(earlier, ["day", "user_id"], "left_anti")
        ad_batch = kept.groupBy("day", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
        ad_keys, pair_keys = ["day", "area", "city", "ad_id"], ["day", "user_id", "ad_id"]
        tables.merge_once(spark, counts_path, batch_id, ad_batch, ad_keys, lambda cur: tables.add_to_totals(ad_batch, cur, ad_keys, "clicks"))
        pair_batch = kept.groupBy("day", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
        tables.merge_once(spark, pairs_path, batch_id, pair_batch, pair_keys, lambda cur: recent(tables.add_to_totals(pair_batch, cur, pair_keys, "clicks")))

        def extend(cur: DataFrame | None) -> DataFrame:
            reached = recent(tables.read_current(spark, pairs_path)).where(F.col("clicks") >= threshold).select("day", "user_id").distinct()
            new = reached.withColumn("since_batch", F.lit(batch_id).cast("long"))
            if cur is None:
                return new
            return recent(cur.unionByName(new.join(cur.select("day", "user_id"), ["day", "user_id"], "left_anti")))
        tables.apply_once(spark, black_path, batch_id, extend)
        changed = tables.read_current(spark, counts_path).join(ad_batch.drop("clicks"), ["day", "area", "city", "ad_id"], "left_semi")
        fields = ad_count_fields(changed)
        tables.merge_once(spark, f"{root}/count_fields", batch_id, fields, ["key", "field"], lambda cur: tables.upsert(fields, cur, ["key", "field"]))
        tables.apply_once(spark, f"{root}/blacklist_members", batch_id,
                          lambda cur: blacklist_set_members(tables.read_current(spark, black_path)))
        clicks.unpersist()
    return write


def ad_count_fields(counts: DataFrame) -> DataFrame:
    """Hash fields 'yyyy-MM-dd:area:city:ad' -> clicks of the key 'date:area:city:ads'."""
    return tables.write_kv_hash(
        counts, F.lit("date:area:city:ads"),
        F.concat_ws(":", F.col("day").cast("string"), "area", "city", "ad_id"), F.col("clicks"),
    )


def sliding_behavior_counts(behavior: DataFrame, size: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Rows per sliding window and normalised behaviour word, for complete mode."""
    words = behavior.select(F.lower(strip(F.col("behavior"))).alias("behavior"), F.timestamp_seconds("ts").alias("event_time"))
    return words.groupBy(F.window("event_time", size, slide), "behavior").agg(F.count(F.lit(1)).alias("events"))


def publish_sorted_counts(path: str) -> BatchFn:
    """foreachBatch: sort the whole result by window, write it to ``path/json/batch=<id>`` and replace the table ``path/latest``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "behavior", "events")
        rows = rows.orderBy("window_start", "behavior").persist()
        if not rows.isEmpty():
            rows.write.mode("overwrite").json(f"{path}/json/batch={batch_id}")
            rows.write.mode("overwrite").parquet(f"{path}/latest")
        rows.unpersist()
    return write


def dedupe_messages(messages: DataFrame, delay: str | None = None) -> DataFrame:
    """Drop repeated click messages by their text.

    Without ``delay`` the state keeps every text for ever (late copies are
    still recognised). With ``delay`` the state holds a text only while the
    watermark on click time is within ``delay`` of it.
    """
    clicks = valid_clicks(messages).withColumn("text", F.col("value").cast("string"))
    if delay is None:
        return clicks.dropDuplicates(["text"])
    timed = clicks.withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", delay)
    return timed.dropDuplicatesWithinWatermark(["text"])


def cumulative_word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Word counts over all lines seen so far (complete or update mode)."""
    return word_count(lines, col)


# --- reports and counters --------------------------------------------------------------------------

def running_spend(transactions: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Spend per account and hour for update mode; :func:`publish_totals` puts it into a report table by account and hour."""
    hours = transactions.withWatermark("transaction_time", delay).groupBy("account_id", F.window("transaction_time", "1 hour"))
    return hours.agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("transactions")).select(
        "account_id", F.col("window.start").alias("log_ts"), "amount", "transactions")


def add_push_counts(spark: SparkSession, root: str) -> BatchFn:
    """foreachBatch: add the batch's push events to the table ``counters`` and new pairs of task and subset to ``task_subsets``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = push_funnel(batch)
        keys = [c for c in counts.columns if c != "events"]
        tables.merge_once(spark, f"{root}/counters", batch_id, counts, keys, lambda cur: tables.add_to_totals(counts, cur, keys, "events"))
        pairs = counts.where("grain = 'task_subset'").select("task_id", "subset_id").distinct()
        tables.merge_once(spark, f"{root}/task_subsets", batch_id, pairs, ["task_id", "subset_id"], lambda cur: tables.upsert(pairs, cur, ["task_id", "subset_id"]))
    return write


# --- joins ----------------------------------------------------------------------------------------

def stream_cart_buy_join(behavior_left: DataFrame, behavior_right: DataFrame) -> DataFrame:
    """Every cart with every buy of the same user and item; join state is never dropped."""
    carts = behavior_left.where(F.col("behavior") == "cart").select("user_id", "item_id", F.col("ts").alias("cart_ts"))
    buys = behavior_right.where(F.col("behavior") == "buy").select(
        F.col("user_id").alias("b_user"), F.col("item_id").alias("b_item"), F.col("ts").alias("buy_ts"))
    joined = carts.join(buys, (F.col("user_id") == F.col("b_user")) & (F.col("item_id") == F.col("b_item")))
    return joined.select("user_id", "item_id", "cart_ts", "buy_ts")


def stream_interval_join(behavior_left: DataFrame, behavior_right: DataFrame, upper: str = "1 minute",
                         cart_delay: str = "2 minutes", buy_delay: str = "1 minute") -> DataFrame:
    """Carts with the buys that follow within ``upper``; watermarks bound the join state."""
    carts = (behavior_left.where(F.col("behavior") == "cart")
             .select("user_id", "item_id", F.col("ts").alias("cart_ts"), F.timestamp_seconds("ts").alias("cart_time"))
             .withWatermark("cart_time", cart_delay))
    buys = (behavior_right.where(F.col("behavior") == "buy")
            .select(F.col("user_id").alias("b_user"), F.col("item_id").alias("b_item"), F.col("ts").alias("buy_ts"),
                    F.timestamp_seconds("ts").alias("buy_time"))
            .withWatermark("buy_time", buy_delay))
    cond = (
        (F.col("user_id") == F.col("b_user")) & (F.col("item_id") == F.col("b_item"))
        & (F.col("buy_time") >= F.col("cart_time")) & (F.col("buy_time") <= F.col("cart_time") + F.expr(f"INTERVAL {upper}"))
    )
    return carts.join(buys, cond).select("user_id", "item_id", "cart_ts", "buy_ts")


def delta_totals_batch(spark: SparkSession, path: str, batch: str = "5 seconds") -> BatchFn:
    """foreachBatch: add each micro-batch's summed deltas per (owner, location) to stored totals, once.

    A ``batch`` is a span of broker time, whatever the trigger. The table keeps a row per
    owner, location and block of such spans, with a bitmap of those that brought
    items; :func:`read_delta_totals` adds them up.
    """
    def write(messages: DataFrame, batch_id: int) -> None:
        sums = delta_bitmaps(messages, batch)
        tables.merge_once(spark, path, batch_id, sums, ["owner_name", "goods_location"],
                          lambda cur: sums if cur is None else merge_delta_bitmaps(cur.unionByName(sums)))
    return write


def read_delta_totals(spark: SparkSession, path: str) -> DataFrame | None:
    """Totals per owner and location, and the number of 5-second batches that touched them."""
    rows = tables.read_current(spark, path)
    return None if rows is None else sum_delta_bitmaps(rows)


def load_with_offsets(spark: SparkSession, path: str, build: Callable[[DataFrame], DataFrame]) -> BatchFn:
    """foreachBatch: append ``build(messages)`` and the offsets after these messages in one commit.

    A reader without Spark's checkpoint goes on from them with :func:`tidemark.plans.inventory.resume_after`.
    """
    def write(messages: DataFrame, batch_id: int) -> None:
        tables.append_once(spark, path, batch_id, build(messages), next_offsets(messages))
    return write
