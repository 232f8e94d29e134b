"""Login, page-visit and user-type jobs.

* login events ``(user_id, ip, event_type, event_time)`` with epoch seconds as text;
* raw page-log lines ``host \\x01 time \\x01 user \\x01 url``;
* a user-type dictionary fed by a change log ``(msg_id, type, data[id, name], ts)``
  and user activities ``(id, type, time)`` that look it up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import strip, whole_number
from tidemark.operators.ordered import last_known, previous_row, running_total, sequence_number
from tidemark.operators.windows import parse_duration_ms, s_to_ts
from tidemark.session import configure, fits_broadcast, fresh_dir, read_table
from tidemark.sources.files import with_file_position

DAY_S = 86_400
LINE_BLOCK = 1_000_000


# --- logins --------------------------------------------------------------------------

def parse_logins(events: DataFrame) -> DataFrame:
    """Keep rows whose event_time is a base-10 integer (after trimming) and add ``time`` (epoch s)."""
    return events.withColumn("time", whole_number(strip(F.col("event_time")))).where("time is not null")


def consecutive_failures(logins: DataFrame, within: str = "10 seconds", fail: str = "fail") -> DataFrame:
    """Adjacent failure pairs of one user less than ``within`` apart.

    Events of a user are ordered by time, ip (NULL first) and type; any other
    event between two failures breaks the pair, and pairs overlap. The previous
    event is found with a chunked scan (one-day chunks), so a user with very
    many events is still spread over tasks.
    """
    within_s = parse_duration_ms(within) / 1000
    prev = previous_row(logins, ["user_id"], ["time", "ip", "event_type"], ["time", "ip", "event_type"],
                        F.floor(F.col("time") / DAY_S))
    pairs = prev.where(
        F.col("prev_exists") & (F.col("event_type") == fail) & (F.col("prev_event_type") == fail)
        & (F.col("time") - F.col("prev_time") < within_s)
    )
    return pairs.select("user_id", F.col("prev_time").alias("first_time"), F.col("time").alias("second_time"),
                        F.col("prev_ip").alias("first_ip"), F.col("ip").alias("second_ip"))


def login_fail_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two consecutive failed logins of one user within 10 seconds."""
    configure(spark)
    return consecutive_failures(parse_logins(read_table(spark, base_dir, "login_events")))


_LOGINS_SQL = """
WITH l AS (SELECT *, TRY_CAST(trim(event_time) AS BIGINT) AS time FROM login_events
           WHERE regexp_full_match(trim(event_time), '[+-]?[0-9]+') AND TRY_CAST(trim(event_time) AS BIGINT) IS NOT NULL)
"""

LOGIN_FAIL_PAIRS_SQL = _LOGINS_SQL + """,
p AS (SELECT *, lag(time) OVER w AS pt, lag(ip) OVER w AS pip, lag(event_type) OVER w AS pe FROM l
      WINDOW w AS (PARTITION BY user_id ORDER BY time, ip NULLS FIRST, event_type))
SELECT user_id, pt AS first_time, time AS second_time, pip AS first_ip, ip AS second_ip FROM p
WHERE event_type = 'fail' AND pe = 'fail' AND time - pt < 10
"""


def login_windows(logins: DataFrame, size: str = "3 seconds") -> DataFrame:
    """Event count, earliest and latest time per user and tumbling window."""
    size_s = parse_duration_ms(size) // 1000
    agg = logins.groupBy("user_id", F.floor(F.col("time") / size_s).alias("_w")).agg(
        F.count(F.lit(1)).alias("events"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    return agg.select(
        "user_id", s_to_ts(F.try_multiply("_w", F.lit(size_s))).alias("window_start"),
        s_to_ts(F.try_multiply(F.col("_w") + 1, F.lit(size_s))).alias("window_end"), "events", "first_time", "last_time",
    )


def login_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and 3-second window: event count, earliest and latest time, window bounds."""
    configure(spark)
    return login_windows(parse_logins(read_table(spark, base_dir, "login_events")))


LOGIN_WINDOW_SUMMARY_SQL = _LOGINS_SQL + """
SELECT user_id, make_timestamp(time // 3 * 3 * 1000000) AS window_start, make_timestamp((time // 3 + 1) * 3 * 1000000) AS window_end,
  count(*) AS events, min(time) AS first_time, max(time) AS last_time
FROM l GROUP BY user_id, time // 3
"""


# --- page logs -------------------------------------------------------------------------

SEPARATOR = "\u0001"


def parse_page_lines(lines: DataFrame) -> DataFrame:
    """Split page-log lines and add ``valid`` plus the typed fields.

    Valid lines have at least 4 fields, a real calendar time
    'yyyy-MM-dd HH:mm:ss' (UTC) in field 2 and non-empty user and URL fields.
    """
    parts = F.split(F.col("line"), SEPARATOR, -1)
    time_text = F.get(parts, 1)
    ts = F.when(time_text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                F.try_to_timestamp(time_text, F.lit("yyyy-MM-dd HH:mm:ss")))
    user, url = F.get(parts, 2), F.get(parts, 3)
    valid = (F.size(parts) >= 4) & ts.isNotNull() & (F.length(user) > 0) & (F.length(url) > 0)
    return lines.withColumns({
        "valid": F.coalesce(valid, F.lit(False)), "host": F.get(parts, 0), "visit_ts": ts,
        "visit_date": F.to_date(ts), "user_id": user, "url": url,
    })


def page_visits(lines_with_position: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid visits and rejected lines (with their line numbers)."""
    parsed = parse_page_lines(lines_with_position)
    visits = parsed.where("valid").select(F.col("row_no").alias("line_no"), "host", "visit_ts", "visit_date", "user_id", "url")
    rejected = parsed.where(~F.col("valid")).select(F.col("row_no").alias("line_no"), "line")
    return visits, rejected


def load_page_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return with_file_position(read_table(spark, base_dir, "page_logs"))


def parse_page_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed visits from raw page-log lines; malformed lines go to a table of rejects with their line numbers."""
    visits, rejected = page_visits(load_page_lines(spark, base_dir))
    rejected.write.parquet(fresh_dir(spark, "page-log-rejects"))
    return visits


def distinct_so_far(visits: DataFrame) -> DataFrame:
    """For each visit, the exact number of distinct URLs of that user and day up to it (line order).

    A visit is new when it is the first of its (user, day, url); the count is a
    running sum of new flags per (user, day), computed as a chunked scan over
    blocks of line numbers.
    """
    first = visits.groupBy("user_id", "visit_date", "url").agg(F.min("line_no").alias("line_no"))
    flagged = visits.join(first.select("line_no", F.lit(1).cast("long").alias("_new")), "line_no", "left").fillna(0, ["_new"])
    counted = running_total(flagged, ["user_id", "visit_date"], ["line_no"], "_new",
                            F.floor(F.col("line_no") / LINE_BLOCK), out="distinct_so_far")
    return counted.select("line_no", "user_id", "visit_date", "url", "distinct_so_far")


def daily_distinct_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every visit, how many distinct URLs the user has visited so far that day."""
    return distinct_so_far(page_visits(load_page_lines(spark, base_dir))[0])


def daily_url_sketches(visits: DataFrame, size: int = 14) -> DataFrame:
    """A sketch of the URLs of each user and day.

    A sketch of few URLs takes some bytes; none takes more than 2 ** ``size``. Stored
    ones can be merged with those of later visits.
    """
    return visits.groupBy("user_id", "visit_date").agg(F.hll_sketch_agg("url", size).alias("urls"))


def merge_url_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per user and day."""
    return sketches.groupBy("user_id", "visit_date").agg(F.hll_union_agg("urls").alias("urls"))


def approx_daily_urls(visits: DataFrame) -> DataFrame:
    """Approximate distinct URLs per user and day, with an error of about 1%."""
    return daily_url_sketches(visits).select("user_id", "visit_date", F.hll_sketch_estimate("urls").alias("approx_urls"))


def daily_distinct_urls_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct URLs per user and day."""
    configure(spark)
    return approx_daily_urls(page_visits(read_table(spark, base_dir, "page_logs").withColumn("row_no", F.lit(0)))[0])


# --- sessions ---------------------------------------------------------------------------

def sessions(lines: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits of each user cut into sessions wherever more than ``gap`` passes without one.

    Repeated visits are counted first. Session starts come from scans in one-day
    chunks, so a user with very many visits is spread over tasks.
    """
    gap_s = parse_duration_ms(gap) / 1000
    valid = parse_page_lines(lines).where("valid")
    seen = valid.groupBy("user_id", F.unix_seconds("visit_ts").alias("time"), "url").agg(F.count(F.lit(1)).alias("visits"))
    day = F.floor(F.col("time") / DAY_S)
    steps = previous_row(seen, ["user_id"], ["time", "url"], ["time"], day)
    opens = ~F.col("prev_exists") | (F.col("time") - F.col("prev_time") > gap_s)
    numbered = running_total(steps.withColumn("opens", opens.cast("long")), ["user_id"], ["time", "url"], "opens", day, out="session")
    moment = F.struct("time", "url")
    grouped = numbered.groupBy("user_id", "session").agg(
        s_to_ts(F.min("time")).alias("session_start"), s_to_ts(F.max("time")).alias("session_end"),
        F.sum("visits").alias("visits"), F.count_distinct("url").alias("urls"),
        F.min(moment)["url"].alias("entry_url"), F.max(moment)["url"].alias("exit_url"))
    return grouped.drop("session")


def visit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page visits of every user as sessions separated by 30 minutes without a visit."""
    configure(spark)
    return sessions(read_table(spark, base_dir, "page_logs"))


VISIT_SESSIONS_SQL = r"""
WITH f AS (SELECT string_split(line, chr(1)) AS p FROM page_logs),
v AS (SELECT p[3] AS user_id, p[4] AS url, try_strptime(p[2], '%Y-%m-%d %H:%M:%S') AS t FROM f
      WHERE len(p) >= 4 AND p[3] <> '' AND p[4] <> '' AND regexp_full_match(p[2], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')),
o AS (SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t, url) AS before FROM v WHERE t IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR t - before > INTERVAL 30 MINUTE) OVER (
        PARTITION BY user_id ORDER BY t, url ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM o)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS visits, count(DISTINCT url) AS urls,
  arg_min(url, (t, url)) AS entry_url, arg_max(url, (t, url)) AS exit_url
FROM s GROUP BY user_id, session
"""


# --- user-type dictionary ---------------------------------------------------------------

def dictionary_changes(changes: DataFrame) -> DataFrame:
    """One row per entry of INSERT, UPDATE and DELETE messages: (id, name, is_put, ts, msg_id, entry)."""
    kept = changes.where(F.col("type").isin("INSERT", "UPDATE", "DELETE"))
    return kept.select(
        "msg_id", "ts", F.col("type").isin("INSERT", "UPDATE").alias("is_put"),
        F.posexplode("data").alias("entry", "e"),
    ).select(F.col("e.id").alias("id"), F.col("e.name").alias("name"), "is_put", "ts", "msg_id",
             F.col("entry").cast("int").alias("entry"))


def parse_activities(activity: DataFrame) -> DataFrame:
    return activity.withColumn("activity_ts", F.try_to_timestamp(F.col("time"), F.lit("yyyy-MM-dd HH:mm:ss")))


def enrich_as_of(activity: DataFrame, changes: DataFrame) -> DataFrame:
    """Attach to each activity the type name valid at its time (changes at the same instant apply first).

    Changes and activities of a type are put in one order of time, and the last change
    is carried forward to the activities behind it, across chunks of a day. So a busy
    type is spread over tasks, and a name that stays for years costs no more than one
    that stays for a minute.
    """
    acts = parse_activities(activity).where(F.col("activity_ts").isNotNull()).select(
        F.col("id").alias("user_id"), F.col("type").alias("type_id"), "activity_ts", F.unix_micros("activity_ts").alias("micros"), F.lit(True).alias("is_activity"))
    puts = dictionary_changes(changes).select(
        F.col("id").alias("type_id"), F.unix_micros("ts").alias("micros"), F.lit(False).alias("is_activity"), "msg_id", "entry",
        F.struct(F.when(F.col("is_put"), F.col("name")).alias("name")).alias("change"))
    both = acts.unionByName(puts, allowMissingColumns=True)
    named = last_known(both, ["type_id"], ["micros", "is_activity", "msg_id", "entry"], "change", F.floor(F.col("micros") / (DAY_S * 1_000_000)), out="known")
    # A missing type has no name, even if the dictionary names a missing id.
    name = F.when(F.col("type_id").isNotNull(), F.col("known.name"))
    return named.where("is_activity").select("user_id", "type_id", "activity_ts", name.alias("type_name"))


def user_type_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each activity with the name its user type had at that moment."""
    configure(spark)
    return enrich_as_of(read_table(spark, base_dir, "user_activity"), read_table(spark, base_dir, "user_type_changes"))


_ENTRIES_SQL = """
WITH e AS (SELECT msg_id, ts, type IN ('INSERT', 'UPDATE') AS is_put, u.entry, u.d.id AS id, u.d.name AS name
  FROM user_type_changes, LATERAL (SELECT unnest(data) AS d, unnest(range(CAST(len(data) AS BIGINT))) AS entry) u
  WHERE type IN ('INSERT', 'UPDATE', 'DELETE'))
"""

USER_TYPE_ENRICHMENT_SQL = _ENTRIES_SQL + """,
a AS (SELECT id AS user_id, type AS type_id, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS activity_ts FROM user_activity),
m AS (SELECT a.*, (SELECT CASE WHEN e.is_put THEN e.name END FROM e WHERE e.id = a.type_id AND e.ts <= a.activity_ts
                   ORDER BY e.ts DESC, e.msg_id DESC, e.entry DESC LIMIT 1) AS type_name FROM a WHERE activity_ts IS NOT NULL)
SELECT user_id, type_id, activity_ts, type_name FROM m
"""


def dictionary_snapshot(changes: DataFrame) -> DataFrame:
    """The dictionary after all changes: one (id, type_name) per id still present."""
    entries = dictionary_changes(changes)
    last = entries.groupBy("id").agg(F.max_by(F.struct("is_put", "name"), F.struct("ts", "msg_id", "entry")).alias("_l"))
    return last.where("_l.is_put").select(F.col("id").alias("type_id"), F.col("_l.name").alias("type_name"))


def lookup_snapshot(activity: DataFrame, changes: DataFrame) -> DataFrame:
    """Every activity with its type's name in the current snapshot (NULL when absent).

    The snapshot has one row per id; it is broadcast when within the bound.
    """
    snap = dictionary_snapshot(changes)
    if fits_broadcast(snap):
        snap = F.broadcast(snap)
    acts = activity.select(F.col("id").alias("user_id"), F.col("type").alias("type_id"), "time")
    return acts.join(snap, "type_id", "left").select("user_id", "type_id", "time", "type_name")


def activity_type_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each activity with its type name from the current dictionary snapshot."""
    configure(spark)
    return lookup_snapshot(read_table(spark, base_dir, "user_activity"), read_table(spark, base_dir, "user_type_changes"))


ACTIVITY_TYPE_LOOKUP_SQL = _ENTRIES_SQL + """,
s AS (SELECT id, arg_max(CASE WHEN is_put THEN 1 ELSE 0 END, (ts, msg_id, entry)) AS put,
        arg_max(name, (ts, msg_id, entry)) AS name FROM e GROUP BY id)
SELECT a.id AS user_id, a.type AS type_id, a.time, CASE WHEN s.put = 1 THEN s.name END AS type_name
FROM user_activity a LEFT JOIN s ON a.type = s.id
"""


def name_history(changes: DataFrame, chunk: int = 1000) -> DataFrame:
    """For each put, the names given to its type id so far, in change order (NULL names kept).

    Lists are built for ``chunk`` puts at a time and follow the lists of earlier chunks,
    so no task needs all changes of one id.
    """
    order = ["ts", "msg_id", "entry"]
    puts = dictionary_changes(changes).where("is_put").select(F.col("id").alias("type_id"), "msg_id", "entry", "ts", F.struct("name").alias("_name"))
    numbered = sequence_number(puts, ["type_id"], order, F.to_date("ts")).withColumn("_part", F.floor((F.col("seq") - 1) / chunk))
    upto = Window.partitionBy("type_id", "_part").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    own = numbered.withColumn("_names", F.collect_list("_name").over(upto))
    lists = numbered.groupBy("type_id", "_part").agg(F.transform(F.array_sort(F.collect_list(F.struct("seq", "_name"))), lambda e: e["_name"]).alias("_list"))
    later = numbered.select(F.col("type_id").alias("_id"), F.col("_part").alias("_later")).distinct()
    earlier = (lists.join(later, F.col("type_id").eqNullSafe(F.col("_id")) & (F.col("_part") < F.col("_later"))).groupBy("_id", "_later")
               .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_part", "_list"))), lambda e: e["_list"])).alias("_earlier")))
    joined = own.join(earlier, F.col("type_id").eqNullSafe(F.col("_id")) & (F.col("_part") == F.col("_later")), "left")
    names = F.concat(F.coalesce("_earlier", F.slice("_names", 1, 0)), "_names")
    return joined.select("type_id", "msg_id", "entry", "ts", F.transform(names, lambda e: e["name"]).alias("names"))


def type_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling list of the names each user type has been given."""
    configure(spark)
    return name_history(read_table(spark, base_dir, "user_type_changes"))


TYPE_NAME_HISTORY_SQL = _ENTRIES_SQL + """
SELECT id AS type_id, msg_id, CAST(entry AS INTEGER) AS entry, ts,
  list(name) OVER (PARTITION BY id ORDER BY ts, msg_id, entry ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS names
FROM e WHERE is_put
"""
