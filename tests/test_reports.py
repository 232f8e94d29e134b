"""Hand-derived cases of the reports: ties, gaps, shortages, and times in several formats and zones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.times import event_ms, local_ms
from tidemark.plans.reports import credit_visits, retention
from tidemark.plans.stock_reports import allocate, daily_ledger, order_lines
from tidemark.session import configure

HOUR = 3_600_000


@pytest.mark.parametrize("text,options,expected", [
    (" 12 ", {"form": "s"}, 12_000),
    ("-12", {"form": "ms"}, -12),
    ("1.5", {"form": "s"}, None),
    ("9300000000000000", {"form": "s"}, None),
    ("9223372036854775807", {"form": "s"}, None),
    ("1970-01-01 02:00:00", {}, 2 * HOUR),
    ("1970-01-01 02:00:00\t", {"zone": "+08:00"}, -6 * HOUR),
    ("1970-07-01 02:00:00", {"zone": "America/New_York"}, 181 * 24 * HOUR + 6 * HOUR),
    ("1970-01-01 02:00:00", {"shift_ms": -HOUR}, HOUR),
    ("01.02.1970 03:04", {"form": "dd.MM.yyyy HH:mm"}, 31 * 24 * HOUR + 3 * HOUR + 240_000),
    ("1970-02-30 00:00:00", {}, None),
    ("1970-01-01 02:00:00 x", {}, None),
    (None, {}, None),
])
def test_event_times(spark, text, options, expected):
    configure(spark)
    row = spark.createDataFrame([(text,)], "t string").select(event_ms(F.col("t"), **options).alias("ms")).first()
    assert row.ms == expected


def test_local_clock_ends_with_the_calendar(spark):
    configure(spark)
    last = 253_402_300_799_999
    rows = spark.createDataFrame([(0,), (last,), (last - 8 * HOUR,), (None,)], "ms long").select(local_ms(F.col("ms"), "+08:00").alias("l")).collect()
    assert [r.l for r in rows] == [8 * HOUR, None, last, None]


def test_visits_go_to_the_latest_click(spark):
    clicks = spark.createDataFrame([("u", "b", 10), ("u", "a", 10), ("u", "c", 5), ("v", "a", 90 * HOUR), ("w", "d", -2**63)],
                                   "user_id string, ad_id string, ts long")
    visits = spark.createDataFrame([("u", 10), ("u", 9), ("u", 10 + 24 * HOUR), ("u", 11 + 24 * HOUR), ("u", 4), ("v", 1), ("w", 1), ("x", 1)],
                                   "user_id string, ts long")
    got = {r.ad_id: (r.clicks, r.visits, r.users) for r in credit_visits(clicks, visits).collect()}
    assert got == {"a": (2, 2, 1), "b": (1, 0, 0), "c": (1, 1, 1), "d": (1, 0, 0), None: (0, 5, 4)}


def test_retention_counts_days_not_rows(spark):
    day = 86_400
    events = spark.createDataFrame([(1, 5), (1, 5), (1, 2 * day), (2, 9), (3, day), (3, 10**17)], "user_id long, ts long")
    got = sorted(tuple(r) for r in retention(events).collect())
    first = dt.date(1970, 1, 1)
    assert got == [(first, 0, 2, 2, 1.0), (first, 2, 2, 1, 0.5), (first + dt.timedelta(1), 0, 1, 1, 1.0)]


def test_ledger_carries_stock_over_quiet_days(spark):
    day = lambda n: dt.date(2026, 3, n)
    moves = spark.createDataFrame([("w", None, day(1), 5), ("w", None, day(3), -9), ("w", None, day(3), 2), ("w", "c", day(9), 1)],
                                  "warehouse_name string, commodity_code string, day date, amount long")
    stored = spark.createDataFrame([("w", None, 1), ("w", None, 2)], "warehouse_name string, commodity_code string, amount long")
    got = sorted((tuple(r)[1:] for r in daily_ledger(moves, stored, day(2), day(4)).collect()), key=lambda r: (r[0] or "", r[1]))
    assert got == [(None, day(2), 8, 0, 0, 8), (None, day(3), 8, 2, 9, 1), (None, day(4), 1, 0, 0, 1),
                   ("c", day(2), 0, 0, 0, 0), ("c", day(3), 0, 0, 0, 0), ("c", day(4), 0, 0, 0, 0)]


def test_allocation_first_expiring_first(spark):
    orders = spark.createDataFrame([("o3", "c", None, Decimal("2.5")), ("o2", "c", 5, Decimal("4.0001")), ("o1", "c", 9 * 86_400, Decimal("3")),
                                    ("o4", "none", 1, Decimal("1"))],
                                   "order_item_no string, commodity_code string, created long, amount decimal(38,4)")
    stock = spark.createDataFrame([(7, "c", 10**9, Decimal(5)), (8, "c", 10**6, Decimal(3)), (9, "other", 1, Decimal(3))],
                                  "store_id long, commodity_code string, expires long, amount decimal(38,4)")
    got = {(r.order_item_no, r.store_id): r.taken for r in allocate(orders, stock).collect()}
    assert got == {("o2", 8): Decimal("3"), ("o2", 7): Decimal("1.0001"), ("o1", 7): Decimal("3"),
                   ("o3", 7): Decimal("0.9999"), ("o3", None): Decimal("1.5001"), ("o4", None): Decimal("1")}


def test_order_lines_are_read_strictly(spark):
    # Made-up export lines, some deliberately malformed for the test.
    line = '{"_source":{"orderItemNo":%s,"commodityCode":"c","orderTypeName":"%s","purchaseNumber":%s}}'
    lines = [line % ('"a"', "sale", "1"), line % ('"a"', "sale", "2.00005"), line % ('"b"', "return", "1"), line % ("5", "sale", "1"),
             line % ('"c"', "sale", '"1"'), line % ('"d"', "sale", "0"), line % ('"e"', "sale", "1e3"), line % ('"f"', "sale", "1") + "{}", "", None]
    dump = spark.createDataFrame(list(enumerate(lines)), "row_no long, line string")
    assert {r.order_item_no: r.amount for r in order_lines(dump).collect()} == {"a": Decimal("2.0001"), "e": Decimal("1000")}
