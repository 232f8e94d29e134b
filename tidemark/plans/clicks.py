"""Ad-click jobs over the click topic (one message per click, read as a message table).

Arrival order is broker timestamp, then partition, then offset. Jobs that
depend on arrival order scan it in one-second blocks of broker time, so no task
orders more than the clicks of some seconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.clicks import CLICK_FIELDS, parse_clicks, valid_clicks
from tidemark.operators.ordered import running_max_before, sequence_number
from tidemark.operators.relational import observe_counts, top_n_per_group
from tidemark.operators.windows import ms_to_ts, pane_aggregate, parse_duration_ms
from tidemark.session import configure, fresh_dir, read_table

ARRIVAL_ORDER = ["timestamp", "partition", "offset"]
BLOCK_MS = 1_000
# Blacklist threshold used by the registered jobs: the heaviest clicker on one
# ad makes about 20 to 25 clicks a day per 1% of full volume. The operators keep
# the threshold a parameter (the evident production intent is 100 a day).
JOB_THRESHOLD = 20


def load_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "ad_clicks")


def _arrival_block() -> Column:
    return F.floor(F.unix_millis(F.col("timestamp")) / BLOCK_MS)


_VALID_SQL = """
WITH m AS (SELECT *, string_split(decode(value), ',') AS f FROM ad_clicks),
p AS (SELECT *, trim(f[1]) AS t1, trim(f[2]) AS t2, trim(f[3]) AS t3, trim(f[4]) AS t4, trim(f[5]) AS t5 FROM m),
v AS (SELECT *, TRY_CAST(t1 AS BIGINT) AS ts_ms, t2 AS area, t3 AS city, t4 AS uid, t5 AS ad_id,
        CAST(to_timestamp(TRY_CAST(t1 AS BIGINT) / 1000.0) AS DATE) AS day FROM p
      WHERE value IS NOT NULL AND len(f) = 5 AND t1 <> '' AND t2 <> '' AND t3 <> '' AND t4 <> '' AND t5 <> ''
        AND regexp_full_match(t1, '[+-]?[0-9]+') AND TRY_CAST(t1 AS BIGINT) IS NOT NULL)
"""


# --- blacklist and counts -----------------------------------------------------

def blacklist(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """(day, user_id) whose clicks on some single ad that day reach ``threshold``.

    One aggregate with a map-side partial count, so a hot user or ad reduces
    to one row per task before the shuffle.
    """
    per_ad = clicks.groupBy("day", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    return per_ad.where(F.col("clicks") >= threshold).select("day", "user_id").distinct()


def ad_click_blacklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily blacklist of users whose clicks on one ad in a day reach the threshold."""
    return blacklist(valid_clicks(load_clicks(spark, base_dir)), JOB_THRESHOLD)


AD_CLICK_BLACKLIST_SQL = _VALID_SQL + f"""
SELECT DISTINCT day, uid AS user_id FROM (
  SELECT day, uid, ad_id, count(*) AS n FROM v GROUP BY ALL) WHERE n >= {JOB_THRESHOLD}
"""


def blacklist_set_members(blacklisted: DataFrame) -> DataFrame:
    """Key-value set rows ``(key, member)`` for the per-day blacklist sets 'day:blcklist:<yyyy-MM-dd>'."""
    return blacklisted.select(
        F.concat(F.lit("day:blcklist:"), F.col("day").cast("string")).alias("key"),
        F.col("user_id").alias("member"),
    ).distinct()


def counts_after_blacklist(clicks: DataFrame, threshold: int = 100, batch: str = "10 seconds") -> DataFrame:
    """Clicks per (day, area, city, ad) after dropping users blacklisted in earlier arrival batches.

    Batch k holds the messages with broker time in [k*B, (k+1)*B). A
    (day, user) is blacklisted after the first batch in which its clicks on one
    ad that day reach ``threshold``; its clicks of later batches are dropped.
    Computed as a running count per (day, user, ad) over batches, which only
    orders one row per batch and key.
    """
    batch_ms = parse_duration_ms(batch)
    # Clicks are counted per batch before anything is joined, so a busy user leaves few rows.
    counted = clicks.groupBy("day", "user_id", "area", "city", "ad_id", F.floor(F.unix_millis("timestamp") / batch_ms).alias("batch")).agg(
        F.count(F.lit(1)).alias("n"))
    per_batch = counted.groupBy("day", "user_id", "ad_id", "batch").agg(F.sum("n").alias("n"))
    # Only pairs that reach the threshold at all need their batches in order.
    heavy = per_batch.groupBy("day", "user_id", "ad_id").agg(F.sum("n").alias("total")).where(F.col("total") >= threshold)
    upto = Window.partitionBy("day", "user_id", "ad_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    reached = per_batch.join(heavy, ["day", "user_id", "ad_id"], "left_semi").withColumn("cum", F.sum("n").over(upto))
    blocked = reached.where(F.col("cum") >= threshold).groupBy("day", "user_id").agg(F.min("batch").alias("block_batch"))
    kept = counted.join(blocked, ["day", "user_id"], "left").where(
        F.col("block_batch").isNull() | (F.col("batch") <= F.col("block_batch"))
    )
    counts = kept.groupBy("day", "area", "city", "ad_id").agg(F.sum("n").alias("clicks"))
    return counts.withColumn(
        "field", F.concat_ws(":", F.col("day").cast("string"), "area", "city", "ad_id")
    )


def ad_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad clicks per day, area, city and ad, without users blacklisted in earlier batches."""
    return counts_after_blacklist(valid_clicks(load_clicks(spark, base_dir)), JOB_THRESHOLD)


AD_CLICK_COUNTS_SQL = _VALID_SQL + f""",
b AS (SELECT *, epoch_ms("timestamp") // 10000 AS batch FROM v),
pb AS (SELECT day, uid, ad_id, batch, count(*) AS n FROM b GROUP BY ALL),
cum AS (SELECT *, sum(n) OVER (PARTITION BY day, uid, ad_id ORDER BY batch) AS c FROM pb),
blk AS (SELECT day, uid, min(batch) AS block_batch FROM cum WHERE c >= {JOB_THRESHOLD} GROUP BY ALL)
SELECT b.day, area, city, ad_id, count(*) AS clicks,
       strftime(b.day, '%Y-%m-%d') || ':' || area || ':' || city || ':' || ad_id AS field
FROM b LEFT JOIN blk ON b.day = blk.day AND b.uid = blk.uid
WHERE block_batch IS NULL OR batch <= block_batch
GROUP BY b.day, area, city, ad_id
"""


# --- arrival batches and windows -----------------------------------------------

def arrival_window_counts(messages: DataFrame, size: str = "5 seconds") -> DataFrame:
    """All messages and valid clicks per broker-time window [start, start + size)."""
    size_ms = parse_duration_ms(size)
    parsed = parse_clicks(messages).withColumn("_arr", F.unix_millis("timestamp"))
    counts = parsed.groupBy(F.floor(F.col("_arr") / size_ms).alias("_w")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("valid").alias("valid_clicks")
    )
    return counts.select(ms_to_ts(F.col("_w") * size_ms).alias("window_start"), "messages", "valid_clicks")


def arrival_window_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unkeyed message and click counts per 5-second arrival window."""
    return arrival_window_counts(load_clicks(spark, base_dir))


ARRIVAL_WINDOW_CLICKS_SQL = """
WITH m AS (SELECT *, string_split(decode(value), ',') AS f FROM ad_clicks),
p AS (SELECT *, trim(f[1]) AS t1, trim(f[2]) AS t2, trim(f[3]) AS t3, trim(f[4]) AS t4, trim(f[5]) AS t5 FROM m),
q AS (SELECT epoch_ms("timestamp") // 5000 AS w,
        (value IS NOT NULL AND len(f) = 5 AND t1 <> '' AND t2 <> '' AND t3 <> '' AND t4 <> '' AND t5 <> ''
         AND regexp_full_match(t1, '[+-]?[0-9]+') AND TRY_CAST(t1 AS BIGINT) IS NOT NULL) AS ok FROM p)
SELECT make_timestamp(w * 5000 * 1000) AS window_start, count(*) AS messages, count(*) FILTER (WHERE ok) AS valid_clicks
FROM q GROUP BY w
"""


def per_batch_counts(clicks: DataFrame, batch: str = "5 seconds") -> DataFrame:
    """Valid clicks per arrival batch and ad; each batch starts from zero."""
    batch_ms = parse_duration_ms(batch)
    counts = clicks.groupBy(F.floor(F.unix_millis("timestamp") / batch_ms).alias("_b"), "ad_id").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    return counts.select(ms_to_ts(F.col("_b") * batch_ms).alias("batch_start"), "ad_id", "clicks")


def clicks_per_arrival_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click counts per ad that restart with every 5-second arrival batch."""
    return per_batch_counts(valid_clicks(load_clicks(spark, base_dir)))


CLICKS_PER_ARRIVAL_BATCH_SQL = _VALID_SQL + """
SELECT make_timestamp(epoch_ms("timestamp") // 5000 * 5000 * 1000) AS batch_start, ad_id, count(*) AS clicks
FROM v GROUP BY ALL
"""


def running_ad_totals(clicks: DataFrame) -> DataFrame:
    """Clicks and latest click time per ad; the same plan runs as a checkpointed streaming aggregate."""
    return clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"), F.max("ts").alias("last_click_ts"))


def cumulative_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total clicks and latest click time per ad over the whole topic."""
    return running_ad_totals(valid_clicks(load_clicks(spark, base_dir)))


CUMULATIVE_AD_CLICKS_SQL = _VALID_SQL + """
SELECT ad_id, count(*) AS clicks, max(ts_ms) AS last_click_ts FROM v GROUP BY ad_id
"""


def trailing_counts(clicks: DataFrame, size: str = "15 seconds", slide: str = "10 seconds") -> DataFrame:
    """Clicks per ad and in total over windows that end on multiples of ``slide``."""
    size_ms, slide_ms = parse_duration_ms(size), parse_duration_ms(slide)
    offset = (-size_ms) % slide_ms
    per_ad = pane_aggregate(
        clicks, "ts", ["ad_id"], size_ms, slide_ms,
        partial={"n": F.count(F.lit(1))}, final={"clicks": F.sum("n")}, offset_ms=offset,
    )
    totals = per_ad.groupBy("window_end_ms").agg(F.sum("clicks").alias("window_total"))
    return per_ad.join(totals, "window_end_ms").select(
        ms_to_ts(F.col("window_end_ms")).alias("window_end"), "ad_id", "clicks", "window_total"
    )


def trailing_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per ad and in total over 15-second windows ending every 10 seconds."""
    return trailing_counts(valid_clicks(load_clicks(spark, base_dir)))


TRAILING_CLICK_COUNTS_SQL = _VALID_SQL + """,
w AS (SELECT (ts_ms // 10000 + i) * 10000 AS end_ms, ad_id FROM v, range(1, 3) t(i)
      WHERE ts_ms >= (ts_ms // 10000 + i) * 10000 - 15000),
c AS (SELECT end_ms, ad_id, count(*) AS clicks FROM w GROUP BY ALL)
SELECT make_timestamp(end_ms * 1000) AS window_end, ad_id, clicks, sum(clicks) OVER (PARTITION BY end_ms) AS window_total
FROM c
"""


# --- deduplication and ordering -------------------------------------------------

def first_arrivals(messages: DataFrame) -> DataFrame:
    """One row per distinct message value: its first arrival and the number of copies."""
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    grouped = messages.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.min_by(F.struct("partition", "offset"), arrival).alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select(F.col("value").cast("string").alias("value"), "_first.partition", "_first.offset", "copies")


def dedupe_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop repeated click messages, keeping the first arrival of each distinct text."""
    return first_arrivals(load_clicks(spark, base_dir))


DEDUPE_CLICKS_SQL = """
SELECT decode(value) AS value, arg_min(partition, ("timestamp", partition, "offset")) AS partition,
       arg_min("offset", ("timestamp", partition, "offset")) AS "offset", count(*) AS copies
FROM ad_clicks WHERE value IS NOT NULL GROUP BY value
"""


def dedupe_within_watermark(clicks: DataFrame, delay: str = "2 minutes") -> DataFrame:
    """Keep each click unless it is late or a copy of a message still held in deduplication state.

    The watermark before a click is the largest earlier click time minus
    ``delay``. An on-time click is never older than the watermark, and copies of
    one text share their click time. So while copies are on time, the first of
    them is still in state, and the first on-time copy is the one that stays: a
    grouping with a partial step, however many copies there are.
    """
    delay_ms = parse_duration_ms(delay)
    if delay_ms <= 0:
        raise ValueError("without a delay no message is held, so copies cannot be found")
    marked = running_max_before(clicks, ARRIVAL_ORDER, "ts", _arrival_block())
    on_time = marked.where(F.col("max_before").isNull() | (F.col("ts") >= F.col("max_before") - F.lit(delay_ms)))
    first = on_time.groupBy("value").agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("first"))
    return first.select("first.partition", "first.offset", F.col("value").cast("string").alias("value"))


def dedupe_clicks_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop late and repeated clicks, keeping deduplication state only within a 2-minute watermark delay."""
    return dedupe_within_watermark(valid_clicks(load_clicks(spark, base_dir)))


def first_clicks(clicks: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` valid clicks of each ad in arrival order."""
    ranked = top_n_per_group(clicks, ["ad_id"], [F.col(c) for c in ARRIVAL_ORDER], n)
    return ranked.select("ad_id", F.col("rank").cast("int"), "partition", "offset", "user_id", "ts")


def first_clicks_per_ad(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first two clicks to arrive for each ad."""
    return first_clicks(valid_clicks(load_clicks(spark, base_dir)))


FIRST_CLICKS_PER_AD_SQL = _VALID_SQL + """
SELECT ad_id, CAST(rnk AS INTEGER) AS rank, partition, "offset", uid AS user_id, ts_ms AS ts FROM (
  SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY "timestamp", partition, "offset") AS rnk FROM v)
WHERE rnk <= 2
"""


def retraction_log(clicks: DataFrame) -> DataFrame:
    """Per-ad click count as a change log: (seq, false, ad, k-1) then (seq, true, ad, k)."""
    numbered = sequence_number(clicks, [], ARRIVAL_ORDER, _arrival_block(), out="seq")
    numbered = sequence_number(numbered, ["ad_id"], ARRIVAL_ORDER, _arrival_block(), out="k")
    changes = F.array(
        F.struct(F.lit(False).alias("is_add"), (F.col("k") - 1).alias("clicks")),
        F.struct(F.lit(True).alias("is_add"), F.col("k").alias("clicks")),
    )
    exploded = numbered.select("seq", "ad_id", "k", F.inline(changes))
    return exploded.where(F.col("is_add") | (F.col("k") > 1)).select("seq", "is_add", "ad_id", "clicks")


def retract_ad_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-ad click count as a retract/add change log in arrival order."""
    return retraction_log(valid_clicks(load_clicks(spark, base_dir)))


RETRACT_AD_COUNTS_SQL = _VALID_SQL + """,
n AS (SELECT ad_id, row_number() OVER (ORDER BY "timestamp", partition, "offset") AS seq,
        row_number() OVER (PARTITION BY ad_id ORDER BY "timestamp", partition, "offset") AS k FROM v)
SELECT seq, false AS is_add, ad_id, k - 1 AS clicks FROM n WHERE k > 1
UNION ALL SELECT seq, true AS is_add, ad_id, k AS clicks FROM n
"""


# --- writes -----------------------------------------------------------------------

def click_rows(clicks: DataFrame) -> DataFrame:
    return clicks.select("ts", "area", "city", "user_id", "ad_id")


def archive_clicks(clicks: DataFrame, path: str) -> None:
    """Write clicks as Parquet partitioned by dt=yyyy-MM-dd/hour=HH (UTC), replacing earlier output."""
    stamped = clicks.select("day", *CLICK_FIELDS).withColumns({
        "dt": F.col("day").cast("string"),
        "hour": F.lpad(F.pmod(F.floor(F.col("ts") / 3_600_000), F.lit(24)).cast("string"), 2, "0"),
    })
    # An hour's clicks come together first, so files follow the data; large hours are split.
    stamped.drop("day").hint("rebalance", "dt", "hour").write.mode("overwrite").partitionBy("dt", "hour").parquet(path)


def click_archive_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive parsed clicks partitioned by day and hour, and read the archive back."""
    path = fresh_dir(spark, "click-archive")
    archive_clicks(valid_clicks(load_clicks(spark, base_dir)), path)
    back = spark.read.option("basePath", path).parquet(path)
    return back.select(
        "ts", "area", "city", "user_id", "ad_id",
        F.date_format(F.col("dt").cast("date"), "yyyy-MM-dd").alias("dt"), F.lpad(F.col("hour").cast("string"), 2, "0").alias("hour"),
    )


CLICK_ARCHIVE_PARTITIONED_SQL = _VALID_SQL + """
SELECT ts_ms AS ts, area, city, uid AS user_id, ad_id, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') AS dt,
       strftime(make_timestamp(ts_ms * 1000), '%H') AS hour FROM v
"""


def load_day_partition(spark: SparkSession, clicks: DataFrame, table: str, load_day: dt.date, location: str) -> DataFrame:
    """Append the clicks of ``load_day`` to partition dt=load_day of catalog table ``table``.

    The table is created (Parquet, partitioned by dt) when missing. The day is
    a typed value, never spliced into SQL text. Returns the loaded partition.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (ts BIGINT, area STRING, city STRING, user_id STRING, ad_id STRING, dt DATE) "
        f"USING parquet PARTITIONED BY (dt) LOCATION '{location}'"
    )
    day_rows = click_rows(clicks.where(F.col("day") == F.lit(load_day))).withColumn("dt", F.lit(load_day))
    day_rows.write.insertInto(table)
    return spark.table(table).where(F.col("dt") == F.lit(load_day))


def load_daily_clicks(spark: SparkSession, base_dir: str, load_day: dt.date = dt.date(2026, 3, 4)) -> DataFrame:
    """Append one day's parsed clicks to its partition of a catalog table."""
    location = fresh_dir(spark, "daily-clicks")
    table = "daily_clicks_" + location.rsplit("-", 1)[-1][:12]
    return load_day_partition(spark, valid_clicks(load_clicks(spark, base_dir)), table, load_day, location)


LOAD_DAILY_CLICKS_SQL = _VALID_SQL + """
SELECT ts_ms AS ts, area, city, uid AS user_id, ad_id, day AS dt FROM v WHERE day = DATE '2026-03-04'
"""


def write_with_metrics(messages: DataFrame, path: str) -> dict[str, int]:
    """Write the parsed valid clicks to ``path`` and count read, valid and written rows during that write."""
    parsed = parse_clicks(messages)
    seen, read_obs = observe_counts(parsed, "read", {"messages": F.count(F.lit(1)), "valid": F.count_if("valid")})
    out, written_obs = observe_counts(click_rows(seen.where("valid")), "written", {"written": F.count(F.lit(1))})
    out.write.mode("overwrite").parquet(path)
    read, written = read_obs.get, written_obs.get
    return {"messages": read["messages"], "valid": read["valid"], "invalid": read["messages"] - read["valid"],
            "written": written["written"]}


def click_write_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of read, valid, invalid and written click messages gathered during the write."""
    m = write_with_metrics(load_clicks(spark, base_dir), fresh_dir(spark, "click-metrics"))
    return spark.createDataFrame(
        [(m["messages"], m["valid"], m["invalid"], m["written"])],
        "messages bigint, valid bigint, invalid bigint, written bigint",
    )


CLICK_WRITE_METRICS_SQL = _VALID_SQL + """
SELECT (SELECT count(*) FROM ad_clicks) AS messages, (SELECT count(*) FROM v) AS valid,
       (SELECT count(*) FROM ad_clicks) - (SELECT count(*) FROM v) AS invalid, (SELECT count(*) FROM v) AS written
"""
