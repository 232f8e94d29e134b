"""Engagement jobs: current favourites, push-notification events and funnels, experiments, spend reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import ms_to_ts, parse_duration_ms, tumbling_aggregate
from tidemark.operators.relational import union_all


# --- favourites ----------------------------------------------------------------------

def current_favourites(favourites: DataFrame) -> DataFrame:
    """Per user, the targets whose latest record has status 1 (any other status removes it).

    Input columns: user_id, target_id, status, favourite_time, event_id. The
    latest record per (user, target) is chosen by time, then event id, in one
    aggregate with a partial step.
    """
    latest = favourites.groupBy("user_id", "target_id").agg(
        F.max_by(F.struct("status", "favourite_time"), F.struct("favourite_time", "event_id")).alias("_l")
    )
    return latest.where(F.col("_l.status") == 1).select("user_id", "target_id", F.col("_l.favourite_time").alias("favourite_time"))


def favourites_map(current: DataFrame) -> DataFrame:
    """Per user, a map target -> favourite time of the current favourites."""
    return current.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("target_id", "favourite_time"))).alias("favourites")
    )


# --- push events -----------------------------------------------------------------------

PUSH_COLUMNS = ["task_id", "partner", "partner_name", "platform", "subset_id", "device_id", "event"]


def platform_code(is_android) -> F.Column:
    """1 for Android devices, 2 for the others."""
    return F.when(is_android, F.lit(1)).otherwise(F.lit(2))


def normalize_push_events(sent: DataFrame, handled: DataFrame, actions: DataFrame, handled_code: int = 2) -> DataFrame:
    """One event table from push sends, handling results and client action logs.

    * ``sent``: task_id, partner, partner_name, is_android, subset_id, devices (array) -> one 'send' row per device;
    * ``handled``: task_id, partner, partner_name, is_android, subset_id, device_id, result_code
      -> 'handled' rows with ``result_code = handled_code``;
    * ``actions``: task_id, partner, partner_name, is_android, subset_id, device_id, action ('click', 'receive').
    Rows without a positive task id are dropped.
    """
    base = ["task_id", "partner", "partner_name", "subset_id"]
    s = sent.select(*base, platform_code(F.col("is_android")).alias("platform"),
                    F.explode("devices").alias("device_id"), F.lit("send").alias("event"))
    h = handled.where(F.col("result_code") == handled_code).select(
        *base, platform_code(F.col("is_android")).alias("platform"), "device_id", F.lit("handled").alias("event"))
    a = actions.select(*base, platform_code(F.col("is_android")).alias("platform"), "device_id", F.col("action").alias("event"))
    return union_all(s, h, a).where(F.col("task_id") > 0).select(*PUSH_COLUMNS)


GRAINS = {
    "task": ["task_id"],
    "day": ["day"],
    "subset": ["subset_id"],
    "task_subset": ["task_id", "subset_id"],
}


def push_funnel(events: DataFrame) -> DataFrame:
    """Event counts by (event, platform, partner) at four grains in one grouping-sets aggregate.

    The subset grains count only rows with subset_id > 0: other rows fall into
    a NULL subset group there, which is dropped.
    """
    d = events.where(F.col("task_id") > 0).withColumn("subset_id", F.when(F.col("subset_id") > 0, F.col("subset_id")))
    dims = ["event", "platform", "partner"]
    sets = [[F.col(c) for c in dims + cols] for cols in GRAINS.values()]
    agg = d.groupingSets(sets, *dims, "task_id", "subset_id", "day").agg(
        F.count(F.lit(1)).alias("events"), F.grouping_id().alias("_gid")
    )
    grain = (
        F.when(F.col("_gid") == 3, "task").when(F.col("_gid") == 6, "day")
        .when(F.col("_gid") == 5, "subset").when(F.col("_gid") == 1, "task_subset")
    )
    out = agg.withColumn("grain", grain)
    out = out.where(~F.col("grain").isin("subset", "task_subset") | F.col("subset_id").isNotNull())
    return out.select("grain", F.col("task_id").cast("long"), F.col("subset_id").cast("long"), "day", "event",
                      "platform", "partner", "events")


# --- experiments ---------------------------------------------------------------------------

def stale_experiments(experiments: DataFrame, groups: DataFrame, as_of: dt.datetime, cutoff: dt.datetime,
                      days: int = 30) -> DataFrame:
    """Running experiments created on or after ``cutoff``, untouched for ``days``, with no traffic or one group at 100.

    ``experiments``: id, status, create_time, update_time, flow_ratio; ``groups``: experiment_id, flow_ratio.
    The group test is a semi-join, so an experiment with many groups appears once.
    """
    limit = F.lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    candidates = experiments.where(
        (F.col("status") == 1) & (F.col("create_time") >= F.lit(cutoff)) & (F.col("update_time") <= limit)
    )
    no_traffic = candidates.where(F.col("flow_ratio") == 0).select("id")
    full = groups.where(F.col("flow_ratio") == 100).select(F.col("experiment_id").alias("id"))
    single_full = candidates.select("id").join(full, "id", "left_semi")
    return no_traffic.unionByName(single_full).distinct()


# --- money per window and spend reports ----------------------------------------------------

def money_per_window(orders: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Money and order count per user and tumbling event-time window, with the window's row time.

    ``orders``: user_id, money, order_ts (timestamp).
    """
    size_ms = parse_duration_ms(size)
    agg = tumbling_aggregate(
        orders.withColumn("_ms", F.unix_millis("order_ts")), "_ms", ["user_id"], size_ms,
        {"orders": F.count(F.lit(1)), "money": F.sum("money")},
    )
    return agg.select(
        "user_id", ms_to_ts(F.col("window_start_ms")).alias("window_start"),
        ms_to_ts(F.col("window_end_ms")).alias("window_end"),
        (ms_to_ts(F.col("window_end_ms")) - F.expr("INTERVAL 1 MICROSECOND")).alias("window_rowtime"),
        "orders", "money",
    )


def hourly_spend(transactions: DataFrame) -> DataFrame:
    """Spend and transaction count per account and UTC hour.

    ``transactions``: account_id, amount (bigint), transaction_time (timestamp).
    """
    return transactions.groupBy("account_id", F.date_trunc("hour", "transaction_time").alias("log_ts")).agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("transactions")
    )
