"""Jobs defined over arrival order, checked against direct row-by-row Python versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.helpers import bag
from tidemark.plans import activity, clicks, inventory, sensors

SETS = ["sf0.01", "odd"]


def rows_of(table_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(table_dir, f"{name}.parquet")).to_pylist()


def _ms(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) if t.tzinfo is None else int(t.timestamp() * 1000)


def _ts(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def _valid_click(value: bytes | None):
    if value is None:
        return None
    parts = [p.strip() for p in value.decode("utf-8", "replace").split(",")]
    if len(parts) != 5 or any(p == "" for p in parts):
        return None
    ts = parts[0]
    body = ts[1:] if ts[:1] in "+-" else ts
    if not body.isdigit() or not body.isascii():
        return None
    n = int(ts)
    if not -(2 ** 63) <= n < 2 ** 63:
        return None
    return n, parts


@pytest.mark.parametrize("table_set", SETS)
def test_dedupe_clicks_bounded(spark, data_root, table_set):
    d = os.path.join(data_root, table_set)
    msgs = sorted(rows_of(d, "ad_clicks"), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    delay = 120_000
    mx = None
    kept_ts: dict[bytes, int] = {}
    want = []
    for r in msgs:
        c = _valid_click(r["value"])
        if c is None:
            continue
        ts = c[0]
        wm = None if mx is None else mx - delay
        late = wm is not None and ts < wm
        dup = r["value"] in kept_ts and (wm is None or kept_ts[r["value"]] + delay > wm)
        if not late and not dup:
            kept_ts[r["value"]] = ts
            want.append((r["partition"], r["offset"], r["value"].decode("utf-8")))
        mx = ts if mx is None else max(mx, ts)
    assert bag(clicks.dedupe_clicks_bounded(spark, d).collect()) == bag(want)


@pytest.mark.parametrize("table_set", SETS)
def test_late_readings_split(spark, data_root, table_set):
    d = os.path.join(data_root, table_set)
    mx = None
    want = []
    for i, r in enumerate(rows_of(d, "sensor_readings")):
        late = mx is not None and r["ts"] < mx
        want.append((i, r["id"], r["ts"], r["temperature"], late))
        mx = r["ts"] if mx is None else max(mx, r["ts"])
    assert bag(sensors.late_readings_split(spark, d).collect()) == bag(want)


def lateness_by_rows(rows, size=10_000, lateness=5_000, delay=0):
    """Row-by-row window counts with allowed lateness (first firing, then updates)."""
    out = []
    counts: Counter = Counter()
    fired: set = set()
    wm = None
    for r in rows:
        key = (r["id"], (r["ts"] // size + 1) * size)
        end = key[1]
        if not (wm is not None and wm >= end + lateness):
            counts[key] += 1
            if key in fired:
                out.append((key[0], _ts(end), counts[key], "update"))
        cand = r["ts"] - delay
        wm = cand if wm is None else max(wm, cand)
        for k in list(counts):
            if k not in fired and k[1] <= wm:
                fired.add(k)
                out.append((k[0], _ts(k[1]), counts[k], "first"))
    return out


def test_lateness_example():
    rows = [{"id": "s", "ts": t * 1000} for t in (1, 11, 2, 16, 3)]
    assert lateness_by_rows(rows) == [("s", _ts(10_000), 1, "first"), ("s", _ts(10_000), 2, "update")]


@pytest.mark.parametrize("table_set", SETS)
def test_window_count_with_lateness(spark, data_root, table_set):
    d = os.path.join(data_root, table_set)
    want = lateness_by_rows(rows_of(d, "sensor_readings"))
    assert bag(sensors.window_count_with_lateness(spark, d).collect()) == bag(want)


@pytest.mark.parametrize("lateness,delay", [(30_000, 0), (0, 3_000), (25_000, 7_000)])
def test_lateness_above_size_and_wild_times(spark, lateness, delay):
    # Made-up readings; one is dated centuries ahead.
    times = [1, 11, 2, 16, 3, 41, 12, 5, 44, 33, 20, 60, 31, 9]
    rows = [{"row_no": i, "id": "ab"[i % 2], "ts": t * 1000} for i, t in enumerate([*times, 32_503_680_000, 61])]
    got = sensors.counts_with_lateness(spark.createDataFrame(rows, "row_no long, id string, ts long"), "10 seconds", lateness, delay)
    assert bag(got.collect()) == bag(lateness_by_rows(rows, 10_000, lateness, delay))


def rise_by_rows(rows, hold=1000):
    horizon = max(r["ts"] for r in rows)
    per = defaultdict(list)
    for r in rows:
        if r["temperature"] is not None:
            per[r["id"]].append((r["ts"], r["temperature"]))
    out = []
    for sid, rs in per.items():
        rs.sort()
        prev = None
        timer = None
        for t, v in rs:
            if timer is not None and t >= timer:
                out.append((sid, timer))
                timer = None
            if prev is not None:
                if v > prev and timer is None:
                    timer = t + hold
                elif v < prev:
                    timer = None
            prev = v
        if timer is not None and horizon >= timer:
            out.append((sid, timer))
    return out


@pytest.mark.parametrize("table_set", SETS)
def test_temperature_rise_alerts(spark, data_root, table_set):
    d = os.path.join(data_root, table_set)
    assert bag(sensors.temperature_rise_alerts(spark, d).collect()) == bag(rise_by_rows(rows_of(d, "sensor_readings")))


def _page(line: str):
    parts = line.split("\u0001")
    if len(parts) < 4 or parts[2] == "" or parts[3] == "":
        return None
    try:
        t = dt.datetime.strptime(parts[1], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if len(parts[1]) != 19:
        return None
    return parts[0], t, parts[2], parts[3]


@pytest.mark.parametrize("table_set", SETS)
def test_page_logs_and_distinct_urls(spark, data_root, table_set):
    d = os.path.join(data_root, table_set)
    visits, distinct = [], []
    seen = defaultdict(set)
    for i, r in enumerate(rows_of(d, "page_logs")):
        p = _page(r["line"])
        if p is None:
            continue
        host, t, user, url = p
        visits.append((i, host, t, t.date(), user, url))
        seen[(user, t.date())].add(url)
        distinct.append((i, user, t.date(), url, len(seen[(user, t.date())])))
    assert bag(activity.parse_page_logs(spark, d).collect()) == bag(visits)
    assert bag(activity.daily_distinct_urls(spark, d).collect()) == bag(distinct)
    exact = {k: len(v) for k, v in seen.items()}
    approx = {(r.user_id, r.visit_date): r.approx_urls for r in activity.daily_distinct_urls_approx(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] > 0 and abs(approx[k] - n) <= max(1, 0.05 * n)


@pytest.mark.parametrize("table_set", SETS)
def test_position_keys_laws(spark, data_root, table_set):
    d = os.path.join(data_root, table_set)
    rows = inventory.stock_position_keys(spark, d).collect()
    keys = [r.position_key for r in rows]
    assert all(len(k) == 32 and all(c in "0123456789abcdef" for c in k) for k in keys)
    assert len(set(keys)) == len(keys) == len({tuple(r)[:-1] for r in rows})
    again = {tuple(r) for r in inventory.stock_position_keys(spark, d).collect()}
    assert again == {tuple(r) for r in rows}


def test_position_key_separates_values(spark):
    from tidemark.functions.envelopes import position_key
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "x"), ("", "x")], "a string, b string")
    keys = [r[0] for r in df.select(position_key(["a", "b"])).collect()]
    assert len(set(keys)) == 4


@pytest.mark.parametrize("table_set", SETS)
def test_stock_backfill_last_line_wins(spark, data_root, table_set):
    import json
    d = os.path.join(data_root, table_set)
    last = {}
    for r in rows_of(d, "stock_dump"):
        try:
            hit = json.loads(r["line"])
        except ValueError:
            continue
        if isinstance(hit, dict) and isinstance(hit.get("_source"), dict):
            last[hit["_source"].get("id")] = hit["_source"]
    got = {r.id: r for r in inventory.stock_backfill(spark, d).collect()}
    assert got.keys() == last.keys()
    for k, src in last.items():
        batch = src.get("batchNo")
        assert got[k].batch_no == (batch.strip() if batch is not None else "")
        assert got[k].customer_id == (src.get("customerId") if src.get("customerId") is not None else 0)
        assert got[k].commodity_code == src.get("commodityCode")
