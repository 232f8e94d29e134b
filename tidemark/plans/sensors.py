"""Sensor jobs over temperature readings ``(id, ts epoch ms, temperature)`` and gate controls.

Ordered per-sensor logic (running sums, previous readings, count windows) runs
as chunked scans: each sensor's readings are cut into one-hour chunks, so a
sensor holding a large share of all readings is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import last_known, previous_row, running_max_before, running_total, sequence_number
from tidemark.operators.relational import route_rows
from tidemark.operators.windows import ms_to_ts, parse_duration_ms, tumbling_aggregate
from tidemark.session import configure, fresh_dir, read_table
from tidemark.sources.files import with_file_position

CHUNK_MS = 3_600_000
ARRIVAL_BLOCK_ROWS = 262_144
# Degrees between consecutive readings that raise a jump alert in the registered job.
JUMP_THRESHOLD = 1.7
READING_ORDER = ["ts", "temperature"]


def load_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "sensor_readings")


def _hour_chunk():
    return F.floor(F.col("ts") / CHUNK_MS)


def present(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("temperature").isNotNull())


# --- routing ------------------------------------------------------------------------

def freezing_routes(readings: DataFrame, limit: float = 32.0) -> dict[str, DataFrame]:
    """Main output (every reading) and an alarm side output for readings below ``limit``."""
    routes = route_rows(readings, {"main": F.lit(True), "alarm": F.col("temperature") < limit})
    routes["alarm"] = routes["alarm"].select(
        "id", "ts", "temperature", F.concat(F.lit("Freezing Alarm for "), F.col("id")).alias("message")
    )
    return routes


def freezing_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings below freezing, routed to the alarm output with a message."""
    return freezing_routes(load_readings(spark, base_dir))["alarm"]


FREEZING_ALARMS_SQL = """
SELECT id, ts, temperature, 'Freezing Alarm for ' || id AS message FROM sensor_readings WHERE temperature < 32.0
"""


# --- windows ---------------------------------------------------------------------------

def window_average(readings: DataFrame, size: str = "15 seconds") -> DataFrame:
    """Average temperature per sensor and tumbling window, from a mergeable sum and count."""
    agg = tumbling_aggregate(
        present(readings), "ts", ["id"], parse_duration_ms(size),
        {"readings": F.count(F.lit(1)), "_sum": F.sum("temperature")},
    )
    return agg.select(
        "id", ms_to_ts(F.col("window_start_ms")).alias("window_start"),
        ms_to_ts(F.col("window_end_ms")).alias("window_end"), "readings",
        (F.col("_sum") / F.col("readings")).alias("avg_temperature"),
    )


def sensor_window_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average temperature per sensor per 15-second window."""
    return window_average(load_readings(spark, base_dir))


SENSOR_WINDOW_AVERAGE_SQL = """
SELECT id, make_timestamp(ts // 15000 * 15000 * 1000) AS window_start,
  make_timestamp((ts // 15000 + 1) * 15000 * 1000) AS window_end, count(*) AS readings,
  sum(temperature) / count(*) AS avg_temperature
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY id, ts // 15000
"""


# --- ordered per sensor -------------------------------------------------------------------

def running_temperature(readings: DataFrame) -> DataFrame:
    """Running total of temperature per sensor in (ts, temperature) order."""
    summed = running_total(present(readings), ["id"], READING_ORDER, "temperature", _hour_chunk())
    return summed.select("id", "ts", "temperature", "running_sum")


def sensor_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total of temperature per sensor in time order."""
    return running_temperature(load_readings(spark, base_dir))


SENSOR_RUNNING_SUM_SQL = """
SELECT id, ts, temperature, sum(temperature) OVER (PARTITION BY id ORDER BY ts, temperature
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
FROM sensor_readings WHERE temperature IS NOT NULL
"""


def count_windows(readings: DataFrame, size: int = 10, slide: int = 10) -> DataFrame:
    """At every ``slide``-th reading of a sensor, the sum of its last ``size`` readings.

    Readings get a per-sensor sequence number; each reading is then sent to
    the (at most ceil(size/slide)) emit points whose window holds it, and the
    windows are plain group sums.
    """
    numbered = sequence_number(present(readings), ["id"], READING_ORDER, _hour_chunk(), out="seq")
    first_emit = F.ceil(F.col("seq") / slide) * slide
    last_emit = F.floor((F.col("seq") + size - 1) / slide) * slide
    # With a slide above the size, some readings are in no window.
    targets = numbered.where(first_emit <= last_emit).select(
        "id", "temperature", F.explode(F.sequence(first_emit.cast("long"), last_emit.cast("long"), F.lit(slide).cast("long"))).alias("emit")
    )
    return targets.groupBy("id", F.col("emit").alias("seq")).agg(
        F.sum("temperature").alias("window_sum"), F.count(F.lit(1)).alias("readings")
    )


def sensor_count_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every 10th reading of a sensor, the sum of its last 10 readings."""
    readings = load_readings(spark, base_dir)
    windows = count_windows(readings)
    counts = present(readings).groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    return windows.join(counts, "id").where(F.col("seq") <= F.col("_n")).drop("_n")


SENSOR_COUNT_WINDOW_SQL = """
WITH n AS (SELECT id, temperature, row_number() OVER (PARTITION BY id ORDER BY ts, temperature) AS seq
           FROM sensor_readings WHERE temperature IS NOT NULL),
w AS (SELECT id, seq, sum(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS window_sum,
        count(*) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS readings FROM n)
SELECT id, seq, window_sum, readings FROM w WHERE seq % 10 = 0
"""


def jump_alerts(readings: DataFrame, threshold: float, ttl: str = "1 hour") -> DataFrame:
    """Alerts when a reading differs from the sensor's previous one by more than ``threshold``.

    A previous reading older than ``ttl`` has been forgotten (idle state
    cleared), so the reading after a long gap never alerts.
    """
    ttl_ms = parse_duration_ms(ttl)
    with_prev = previous_row(present(readings), ["id"], READING_ORDER, ["ts", "temperature"], _hour_chunk())
    alerts = with_prev.where(
        F.col("prev_exists") & (F.col("ts") - F.col("prev_ts") <= ttl_ms)
        & (F.abs(F.col("temperature") - F.col("prev_temperature")) > threshold)
    )
    return alerts.select("id", "ts", F.col("prev_temperature").alias("previous"), "temperature")


def temperature_jump_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jumps of more than 1.7 degrees between a sensor's consecutive readings within an hour."""
    return jump_alerts(load_readings(spark, base_dir), JUMP_THRESHOLD)


TEMPERATURE_JUMP_ALERTS_SQL = f"""
WITH p AS (SELECT id, ts, temperature,
  lag(ts) OVER (PARTITION BY id ORDER BY ts, temperature) AS pts,
  lag(temperature) OVER (PARTITION BY id ORDER BY ts, temperature) AS ptemp
  FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT id, ts, ptemp AS previous, temperature FROM p
WHERE pts IS NOT NULL AND ts - pts <= 3600000 AND abs(temperature - ptemp) > {JUMP_THRESHOLD}
"""


def rise_alerts(readings: DataFrame, hold: str = "1 second") -> DataFrame:
    """Alerts when a sensor's temperature keeps rising for ``hold`` without any fall.

    A rise arms a timer at ts + hold (if none is armed), a fall cancels it, an
    equal reading changes nothing; a timer fires before the first reading at
    or after its time, or at the end when the table's largest ts reaches it.

    Falls cut each sensor's readings into runs. In a run, the first rise arms a timer,
    and so does the first rise at or after the end of each timer. Which rises these
    are is found by following links from rise to rise, twice as far in each round, so
    a run of any length is spread over tasks.
    """
    hold_ms = parse_duration_ms(hold)
    horizon = readings.agg(F.max("ts")).first()[0]
    steps = previous_row(present(readings), ["id"], READING_ORDER, ["temperature"], _hour_chunk())
    rise, fall = F.col("temperature") > F.col("prev_temperature"), F.col("temperature") < F.col("prev_temperature")
    marked = steps.withColumns({"_rise": F.coalesce(rise, F.lit(False)), "_fall": F.coalesce(fall, F.lit(False)).cast("long")})
    # The fall that ends a run belongs to it.
    runs = running_total(marked, ["id"], READING_ORDER, "_fall", _hour_chunk(), out="_falls").withColumn("run", F.col("_falls") - F.col("_fall"))
    spans = runs.groupBy("id", "run").agg(F.max("ts").alias("last"), F.max("_fall").alias("ended"), F.min(F.when(F.col("_rise"), F.col("ts"))).alias("first"))
    end = F.when(F.col("ended") == 1, F.col("last")).otherwise(F.lit(horizon).cast("long"))
    # Only rises whose timer goes off in time matter: each gives an alert if it arms one.
    rises = runs.where("_rise").select("id", "run", "ts").distinct().join(spans.select("id", "run", "first", end.alias("end")), ["id", "run"]).where(
        F.coalesce(F.try_subtract("end", "ts") >= hold_ms, F.lit(True)))
    written = fresh_dir(readings.sparkSession, "rises")
    _next_rises(rises, hold_ms).write.parquet(written)
    links = readings.sparkSession.read.parquet(written)
    armed = links.where("ts = first").select("id", "run", "ts")
    while True:
        further = armed.join(links, ["id", "run", "ts"]).where("next is not null").select("id", "run", F.col("next").alias("ts"))
        if further.isEmpty():
            return armed.select("id", (F.col("ts") + hold_ms).alias("alert_ts"))
        armed_path, links_path = (fresh_dir(readings.sparkSession, name) for name in ("armed", "links"))
        armed.unionByName(further).write.parquet(armed_path)
        ahead = links.select("id", "run", F.col("ts").alias("next"), F.col("next").alias("_next"))
        links.join(ahead, ["id", "run", "next"]).where("_next is not null").select("id", "run", "ts", F.col("_next").alias("next")).write.parquet(links_path)
        armed, links = readings.sparkSession.read.parquet(armed_path), readings.sparkSession.read.parquet(links_path)


def _next_rises(rises: DataFrame, hold_ms: int) -> DataFrame:
    """``rises`` with the first one of the same run that is at least ``hold_ms`` later as ``next``, or NULL."""
    # Seen backwards in time, that is the last rise known when the search begins. A rise at that very time counts.
    back = F.bitwise_not("ts")
    seen = rises.select("id", "run", back.alias("back"), F.col("ts").alias("known"), F.lit(False).alias("asks"), F.lit(None).cast("long").alias("ts"), "first")
    asked = rises.select("id", "run", F.bitwise_not(F.col("ts") + hold_ms).alias("back"), F.lit(None).cast("long").alias("known"), F.lit(True).alias("asks"), "ts", "first")
    found = last_known(seen.unionByName(asked), ["id", "run"], ["back", "asks"], "known", F.floor(F.col("back") / CHUNK_MS), out="next")
    return found.where("asks").select("id", "run", "ts", "first", "next")


def temperature_rise_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts when a sensor's temperature keeps rising for one second without a fall."""
    return rise_alerts(load_readings(spark, base_dir))


# --- gates ---------------------------------------------------------------------------------

def gated(readings: DataFrame, controls: DataFrame) -> DataFrame:
    """Readings whose sensor has a control covering their ts: ``[c.ts, c.ts + duration)``.

    Each control leaves an opening and a closing mark among its sensor's readings, so
    the running sum of marks is the number of open gates. A control of any length is
    two marks; one that ends after the last possible time never closes. Repeated
    readings are kept.
    """
    spans = controls.where(F.col("duration_ms") > 0)
    opened = spans.select("id", "ts", F.lit(1).cast("long").alias("mark"))
    closed = spans.select("id", F.try_add("ts", "duration_ms").alias("ts"), F.lit(-1).cast("long").alias("mark")).where("ts is not null")
    marks = opened.unionByName(closed).groupBy("id", "ts").agg(F.sum("mark").alias("mark")).withColumn("is_reading", F.lit(False))
    rows = readings.select("id", "ts", "temperature", F.lit(0).cast("long").alias("mark"), F.lit(True).alias("is_reading"))
    swept = running_total(rows.unionByName(marks, allowMissingColumns=True), ["id"], ["ts", "is_reading", "temperature"], "mark", _hour_chunk(), out="open")
    return swept.where("is_reading and open > 0").select("id", "ts", "temperature")


def gated_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings forwarded only while a control message holds their sensor's gate open."""
    readings = load_readings(spark, base_dir)
    return gated(readings, read_table(spark, base_dir, "gate_controls"))


GATED_READINGS_SQL = """
SELECT r.id, r.ts, r.temperature FROM sensor_readings r
WHERE EXISTS (SELECT 1 FROM gate_controls c WHERE c.id = r.id AND r.ts >= c.ts AND r.ts < c.ts + c.duration_ms)
"""


def top_readings(readings: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` readings in the global order id asc, temperature desc, ts asc."""
    order = [F.col("id").asc(), F.col("temperature").desc(), F.col("ts").asc()]
    first = present(readings).orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "id", "temperature", "ts")


def sensor_top_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 10 readings sorted by sensor ascending and temperature descending."""
    return top_readings(load_readings(spark, base_dir))


SENSOR_TOP_READINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id, temperature DESC, ts) AS INTEGER) AS position, id, temperature, ts
FROM sensor_readings WHERE temperature IS NOT NULL ORDER BY id, temperature DESC, ts LIMIT 10
"""


# --- arrival order and lateness ------------------------------------------------------------

def split_late(readings_with_position: DataFrame, delay: str | int = 0) -> DataFrame:
    """Flag each reading late when its ts is below the watermark at its arrival.

    The watermark before a row is the largest ts of all earlier rows (file
    order) minus ``delay``.
    """
    delay_ms = parse_duration_ms(delay)
    marked = running_max_before(
        readings_with_position, ["row_no"], "ts", F.floor(F.col("row_no") / ARRIVAL_BLOCK_ROWS)
    )
    late = F.coalesce(F.col("ts") < F.col("max_before") - F.lit(delay_ms), F.lit(False))
    return marked.select("row_no", "id", "ts", "temperature", late.alias("late"))


def late_readings_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with its on-time or late flag (late rows form the side output)."""
    configure(spark)
    return split_late(with_file_position(read_table(spark, base_dir, "sensor_readings")))


def counts_with_lateness(
    readings_with_position: DataFrame, size: str = "10 seconds", lateness: str = "5 seconds", delay: str | int = 0
) -> DataFrame:
    """Window counts emitted when the watermark passes the window end ('first'), then once per tolerated late row ('update').

    The watermark before a row tells all: rows that find it below their window's
    end are in the first count, which is emitted once the watermark gets there.
    Rows that find it at or above the end, but less than ``lateness`` above, each
    emit the count so far; such a row emits 'first' if it opens its window.
    """
    size_ms, late_ms, delay_ms = parse_duration_ms(size), parse_duration_ms(lateness), parse_duration_ms(delay)
    block = F.floor(F.col("row_no") / ARRIVAL_BLOCK_ROWS)
    rows = running_max_before(readings_with_position.select("row_no", "id", "ts"), ["row_no"], "ts", block).select(
        "row_no", "id", "ts", (F.col("ts") - F.pmod("ts", F.lit(size_ms)) + size_ms).alias("end"),
        (F.col("max_before") - F.lit(delay_ms)).alias("watermark"))
    in_time = F.col("watermark").isNull() | (F.col("watermark") < F.col("end"))
    on_time = rows.where(in_time).groupBy("id", "end").agg(F.count(F.lit(1)).alias("count"))
    last = readings_with_position.agg((F.max("ts") - F.lit(delay_ms)).alias("last"))  # one row
    firsts = on_time.join(F.broadcast(last), F.col("end") <= F.col("last")).select("id", "end", "count", F.lit("first").alias("kind"))
    late = rows.where(~in_time & (F.col("watermark") < F.col("end") + F.lit(late_ms))).withColumn(
        "n", F.row_number().over(Window.partitionBy("id", "end").orderBy("row_no")))
    updates = late.join(on_time, ["id", "end"], "left").select(
        "id", "end", (F.coalesce("count", F.lit(0)) + F.col("n")).alias("count"),
        F.when(F.col("count").isNull() & (F.col("n") == 1), "first").otherwise("update").alias("kind"))
    return firsts.unionByName(updates).select("id", ms_to_ts(F.col("end")).alias("window_end"), "count", "kind")


def window_count_with_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 10-second window: a count when it closes and an update per tolerated late reading."""
    configure(spark)
    return counts_with_lateness(with_file_position(read_table(spark, base_dir, "sensor_readings")))
