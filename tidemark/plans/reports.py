"""Reports for the shop: log volume by hour, visits that ads brought, users who come back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.clicks import valid_clicks
from tidemark.functions.times import END_MS, FIRST_MS, event_ms, local_ms
from tidemark.operators.ordered import last_known
from tidemark.operators.windows import parse_duration_ms
from tidemark.plans.activity import SEPARATOR, parse_page_lines
from tidemark.session import configure, read_table

DAY_MS = 86_400_000


def _date(days: Column) -> Column:
    """The date so many days after 1970-01-01."""
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


# --- log volume ------------------------------------------------------------------------

def volume_by_hour(logs: dict[str, tuple[DataFrame, Column]], zone: str = "+08:00") -> DataFrame:
    """Records per log, date and hour as clocks in ``zone`` show them.

    ``logs`` maps each log's name to its table and the record's time in epoch ms.
    Records without a time are counted under a null date and hour.
    """
    def count(source: str, log: DataFrame, ms: Column) -> DataFrame:
        hour = F.floor(local_ms(ms, zone) / 3_600_000)
        return (log.groupBy(hour.alias("hour")).agg(F.count("*").alias("records"))
                .select(F.lit(source).alias("source"), _date(F.floor(F.col("hour") / 24)).alias("local_date"),
                        F.pmod("hour", F.lit(24)).cast("int").alias("local_hour"), "records"))

    return reduce(DataFrame.unionByName, [count(source, *log) for source, log in logs.items()])


def hourly_log_volume(spark: SparkSession, base_dir: str, text_zone: str = "UTC", zone: str = "+08:00") -> DataFrame:
    """Records of the five logs per local hour, unreadable times apart."""
    configure(spark)
    times = {
        "user_behavior": event_ms(F.col("ts"), "s"),
        "sensor_readings": event_ms(F.col("ts"), "ms"),
        "login_events": event_ms(F.col("event_time"), "s"),
        "user_activity": event_ms(F.col("time"), zone=text_zone),
        "page_logs": event_ms(F.get(F.split("line", SEPARATOR, -1), 1), zone=text_zone),
    }
    return volume_by_hour({name: (read_table(spark, base_dir, name), ms) for name, ms in times.items()}, zone)


HOURLY_LOG_VOLUME_SQL = r"""
WITH texts AS (
  SELECT 'user_activity' AS source, trim(time) AS t FROM user_activity
  UNION ALL SELECT 'page_logs', trim(string_split(line, chr(1))[2]) FROM page_logs),
numbers AS (
  SELECT 'user_behavior' AS source, ts::HUGEINT * 1000 AS ms FROM user_behavior
  UNION ALL SELECT 'sensor_readings', ts::HUGEINT FROM sensor_readings
  UNION ALL SELECT 'login_events', CASE WHEN regexp_full_match(trim(event_time), '[+-]?[0-9]+')
                                        THEN TRY_CAST(trim(event_time) AS BIGINT)::HUGEINT * 1000 END FROM login_events),
times AS (
  SELECT * FROM numbers
  UNION ALL SELECT source, CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                THEN epoch_ms(try_strptime(t, '%Y-%m-%d %H:%M:%S'))::HUGEINT END FROM texts),
hours AS (
  SELECT source, CASE WHEN ms + 28800000 BETWEEN -62135596800000 AND 253402300799999
                      THEN make_timestamp(((ms + 28800000) * 1000)::BIGINT) END AS t FROM times)
SELECT source, t::DATE AS local_date, hour(t)::INTEGER AS local_hour, count(*) AS records FROM hours GROUP BY ALL
"""


# --- visits from ads -------------------------------------------------------------------

def credit_visits(clicks: DataFrame, visits: DataFrame, lookback: str = "24 hours") -> DataFrame:
    """Clicks, credited visits and their distinct users per ad.

    ``clicks`` holds user_id, ad_id and ts, ``visits`` user_id and ts, both in epoch
    ms. A visit belongs to its user's latest click at or before it, if that is at
    most ``lookback`` old; of clicks at one time the smallest ad_id counts. Visits
    without such a click are counted under a null ad. Users are followed in
    chunks of a day, so that one with very many clicks is spread over tasks.
    """
    none = F.lit(None).cast("string")
    moments = (clicks.select("user_id", "ts", "ad_id", F.lit(0).alias("visit"))
               .unionByName(visits.select("user_id", "ts", none.alias("ad_id"), F.lit(1).alias("visit")))
               .groupBy("user_id", "ts").agg(F.min("ad_id").alias("ad_id"), F.sum("visit").alias("visits"))
               .withColumn("click", F.when(F.col("ad_id").isNotNull(), F.struct("ts", "ad_id"))))
    followed = last_known(moments, ["user_id"], ["ts"], "click", F.floor(F.col("ts") / DAY_MS), "latest").where("visits > 0")
    recent = F.col("latest.ts") >= F.col("ts") - parse_duration_ms(lookback)
    credited = (followed.groupBy(F.when(recent, F.col("latest.ad_id")).alias("ad_id"), "user_id").agg(F.sum("visits").alias("visits"))
                .groupBy("ad_id").agg(F.sum("visits").alias("visits"), F.count("*").alias("users")))
    zero = F.lit(0).cast("long")
    return (clicks.groupBy("ad_id").agg(F.count("*").alias("clicks")).withColumns({"visits": zero, "users": zero})
            .unionByName(credited.withColumn("clicks", zero))
            .groupBy("ad_id").agg(*(F.sum(c).alias(c) for c in ("clicks", "visits", "users"))))


def ad_visit_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page visits credited to the ad that their user clicked last in the 24 hours before."""
    configure(spark)
    visits = parse_page_lines(read_table(spark, base_dir, "page_logs")).where("valid")
    return credit_visits(valid_clicks(read_table(spark, base_dir, "ad_clicks")),
                         visits.select("user_id", F.unix_millis("visit_ts").alias("ts")))


AD_VISIT_ATTRIBUTION_SQL = r"""
WITH m AS (SELECT list_transform(string_split(decode(value), ','), lambda x: trim(x)) AS f FROM ad_clicks WHERE value IS NOT NULL),
c AS (SELECT TRY_CAST(f[1] AS BIGINT) AS ms, f[4] AS user_id, f[5] AS ad_id FROM m
      WHERE len(f) = 5 AND NOT list_contains(f, '') AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL),
l AS (SELECT string_split(line, chr(1)) AS f FROM page_logs),
v AS (SELECT f[3] AS user_id, epoch_ms(try_strptime(f[2], '%Y-%m-%d %H:%M:%S')) AS ms FROM l
      WHERE len(f) >= 4 AND f[3] <> '' AND f[4] <> '' AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL),
k AS (SELECT user_id, ms, min(ad_id) AS ad_id FROM c GROUP BY ALL),
credited AS (SELECT v.user_id, CASE WHEN k.ms >= v.ms - 86400000 THEN k.ad_id END AS ad_id
             FROM v ASOF LEFT JOIN k ON v.user_id = k.user_id AND v.ms >= k.ms),
a AS (SELECT ad_id, count(*) AS clicks FROM c GROUP BY ALL),
b AS (SELECT ad_id, count(*) AS visits, count(DISTINCT user_id) AS users FROM credited GROUP BY ALL)
SELECT coalesce(a.ad_id, b.ad_id) AS ad_id, coalesce(clicks, 0) AS clicks, coalesce(visits, 0) AS visits, coalesce(users, 0) AS users
FROM a FULL JOIN b ON a.ad_id = b.ad_id
"""


# --- retention -------------------------------------------------------------------------

def retention(events: DataFrame) -> DataFrame:
    """Share of the users first seen on one day that is active so many days later.

    ``events`` holds user_id and ts (epoch seconds). Each task reduces its rows to
    the days of a user before the shuffle, so a user's group holds days, not rows.
    """
    day = F.floor(F.col("ts") / 86_400).cast("int")
    users = (events.where(F.col("ts").between(FIRST_MS // 1000, END_MS // 1000 - 1))
             .groupBy("user_id").agg(F.collect_set(day).alias("days")))
    first = F.array_min("days")
    active = (users.select(first.alias("first"), F.explode("days").alias("day"))
              .groupBy("first", (F.col("day") - F.col("first")).alias("day_no")).agg(F.count("*").alias("active_users")))
    # Everyone is active on the first day, which therefore has the largest number.
    cohort = F.max("active_users").over(Window.partitionBy("first"))
    return active.withColumn("cohort_users", cohort).select(
        _date(F.col("first")).alias("cohort_date"), "day_no", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention of shop users by the day they were first seen."""
    configure(spark)
    return retention(read_table(spark, base_dir, "user_behavior"))


USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, make_timestamp(ts * 1000000)::DATE AS day FROM user_behavior
           WHERE ts BETWEEN -62135596800 AND 253402300799),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_date FROM d),
c AS (SELECT cohort_date, count(DISTINCT user_id) AS cohort_users FROM f GROUP BY ALL)
SELECT cohort_date, (day - cohort_date)::INTEGER AS day_no, any_value(cohort_users) AS cohort_users, count(*) AS active_users,
  count(*) / any_value(cohort_users) AS retention
FROM f JOIN c USING (cohort_date) GROUP BY cohort_date, day
"""
