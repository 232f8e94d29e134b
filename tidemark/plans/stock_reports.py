"""Stock over time and over orders: the daily ledger and the allocation of stored stock to order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.envelopes import decode_envelopes, explode_items, keep_decoded, one_json
from tidemark.operators.ordered import last_known, running_total
from tidemark.plans.inventory import _GOOD_SQL, load_dump, load_messages
from tidemark.session import configure, read_table

# --- daily ledger ----------------------------------------------------------------------

PAIR = ["warehouse_name", "commodity_code"]


def daily_ledger(movements: DataFrame, stored: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Opening stock, receipts, issues and closing stock per warehouse, commodity and day, quiet days included.

    ``movements`` holds the pair, ``day`` and signed ``amount``; ``stored`` the pair
    and its ``amount`` before all movements. What lies before ``first_day`` is summed
    into one earlier day, so the ordered pass over a pair sees one row per reported day.
    """
    before, after = F.lit(first_day - dt.timedelta(1)), F.lit(last_day + dt.timedelta(1))
    none = F.lit(0).cast("long")
    moved = movements.groupBy(*PAIR, F.greatest(before, F.least(after, "day")).alias("day")).agg(
        F.sum(F.greatest("amount", none)).alias("received"), F.sum(-F.least("amount", none)).alias("issued"))
    known = moved.unionByName(stored.groupBy(*PAIR).agg(F.sum("amount").alias("received"))
                              .select(*PAIR, before.alias("day"), "received", none.alias("issued")))
    days = known.select(*PAIR).distinct().select(
        *PAIR, F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"), none.alias("received"), none.alias("issued"))
    daily = known.unionByName(days).groupBy(*PAIR, "day").agg(F.sum("received").alias("received"), F.sum("issued").alias("issued"))
    closing = F.sum(F.col("received") - F.col("issued")).over(Window.partitionBy(*PAIR).orderBy("day"))
    return (daily.withColumn("closing", closing).where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
            .select(*PAIR, "day", (F.col("closing") - F.col("received") + F.col("issued")).alias("opening"), "received", "issued", "closing"))


def stock_daily_ledger(spark: SparkSession, base_dir: str, first_day: dt.date = dt.date(2026, 3, 2),
                       last_day: dt.date = dt.date(2026, 3, 9)) -> DataFrame:
    """Ledger of the stored positions and the whole stock topic for the days from ``first_day`` to ``last_day``."""
    items = explode_items(decode_envelopes(load_messages(spark, base_dir), fields=["warehouseName", "commodityCode", "inventoryNumber"]))
    movements = items.select(F.col("item.warehouseName").alias("warehouse_name"), F.col("item.commodityCode").alias("commodity_code"),
                             F.to_date("timestamp").alias("day"), F.coalesce("item.inventoryNumber", F.lit(0)).alias("amount"))
    stored = read_table(spark, base_dir, "stock_position_store").select(*PAIR, F.col("sum_inventory_number").alias("amount"))
    return daily_ledger(movements, stored, first_day, last_day)


STOCK_DAILY_LEDGER_SQL = _GOOD_SQL + """,
m AS (SELECT item->>'warehouseName' AS warehouse_name, item->>'commodityCode' AS commodity_code, "timestamp"::DATE AS day,
        coalesce(TRY_CAST(item->>'inventoryNumber' AS BIGINT), 0) AS amount FROM items),
a AS (SELECT * FROM m UNION ALL SELECT warehouse_name, commodity_code, DATE '0001-01-01', sum_inventory_number FROM stock_position_store),
p AS (SELECT DISTINCT warehouse_name, commodity_code FROM a),
days AS (SELECT unnest(generate_series(DATE '2026-03-02', DATE '2026-03-09', INTERVAL 1 DAY))::DATE AS day)
SELECT p.warehouse_name, p.commodity_code, days.day, coalesce(sum(amount) FILTER (WHERE a.day < days.day), 0)::BIGINT AS opening,
  coalesce(sum(amount) FILTER (WHERE a.day = days.day AND amount > 0), 0)::BIGINT AS received,
  coalesce(-sum(amount) FILTER (WHERE a.day = days.day AND amount < 0), 0)::BIGINT AS issued,
  coalesce(sum(amount) FILTER (WHERE a.day <= days.day), 0)::BIGINT AS closing
FROM p CROSS JOIN days JOIN a ON a.warehouse_name IS NOT DISTINCT FROM p.warehouse_name AND a.commodity_code IS NOT DISTINCT FROM p.commodity_code
GROUP BY ALL
"""


# --- allocation ------------------------------------------------------------------------

AMOUNT = "decimal(38,4)"
DAY_S = 86_400
#: Stock units of one commodity that one step of the ordered pass covers.
STRETCH = 10_000_000


def order_lines(dump: DataFrame) -> DataFrame:
    """Order lines to be served, from export lines with ``row_no``: order_item_no, commodity_code, created and amount.

    Returns, lines without a text number or commodity and amounts outside 0.0001 to
    10^12 are left out. Of several lines with one number the last counts.
    """
    part = lambda name: F.expr(f"try_variant_get(_v, '$._source.{name}', 'variant')")
    as_type = lambda name, kind: F.expr(f"try_variant_get(_v, '$._source.{name}', '{kind}')")
    is_text = lambda name: F.schema_of_variant(part(name)) == "STRING"
    is_number = F.schema_of_variant(part("purchaseNumber")).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    amount = as_type("purchaseNumber", "decimal(38,20)")
    wanted = (is_text("orderItemNo") & is_text("commodityCode") & is_number & amount.between(F.lit("0.0001").cast("decimal(5,4)"), F.lit(10**12))
              & ~as_type("orderTypeName", "string").eqNullSafe(F.lit("return")))
    lines = keep_decoded(dump.withColumn("_v", one_json(F.col("line"))), wanted, as_type("orderItemNo", "string").alias("order_item_no"),
                         as_type("commodityCode", "string").alias("commodity_code"), as_type("createTime", "bigint").alias("created"),
                         F.round(amount, 4).cast(AMOUNT).alias("amount"), "row_no")
    return (lines.groupBy("order_item_no").agg(F.max_by(F.struct("commodity_code", "created", "amount"), "row_no").alias("line"))
            .select("order_item_no", "line.*"))


def allocate(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """What each order line takes from each stored row: order_item_no, store_id, commodity_code and taken.

    ``orders`` are as from :func:`order_lines`, ``stock`` holds store_id, commodity_code,
    expires (epoch seconds) and a positive amount. Orders are served by time of
    creation (null last) and number, stock leaves by expiry and id. Laid end to end in
    these orders, the units that a commodity's orders ask for and those in stock
    form two scales; an order takes from the rows that its stretch of the scale
    overlaps. So one ordered pass over the ends of all stretches finds every piece,
    in steps of a bounded length. What lies beyond the stock has a null store_id.
    """
    def stretches(rows: DataFrame, order: list[str]) -> DataFrame:
        scale = running_total(rows, ["commodity_code"], order, "amount", F.floor(F.col(order[0]) / DAY_S), "until")
        return scale.withColumn("until", F.col("until").cast(AMOUNT)).withColumn("since", (F.col("until") - F.col("amount")).cast(AMOUNT))

    asked = stretches(orders.withColumn("created", F.coalesce("created", F.lit(2**63 - 1))), ["created", "order_item_no"])
    held = stretches(stock, ["expires", "store_id"])
    order = F.struct("order_item_no", "until")
    store = F.struct("store_id", "until")
    no_store = F.struct(F.lit(None).cast("long").alias("store_id"), F.lit(None).cast(AMOUNT).alias("until"))
    # Stock ends where no other row begins; there the larger of the two marks is the row that begins.
    marks = held.select("commodity_code", F.explode(F.array(F.struct(F.col("since").alias("at"), store.alias("store")),
                                                            F.struct(F.col("until").alias("at"), no_store.alias("store")))).alias("mark"))
    ends = (asked.select("commodity_code", F.col("since").alias("at"), order.alias("order"), F.lit(None).cast(held.select(store.alias("s")).schema["s"].dataType).alias("store"))
            .unionByName(marks.select("commodity_code", "mark.at", "mark.store"), allowMissingColumns=True)
            .groupBy("commodity_code", "at").agg(F.max("order").alias("order"), F.max("store").alias("store")))
    step = F.floor(F.col("at") / STRETCH)
    pieces = last_known(last_known(ends, ["commodity_code"], ["at"], "order", step, "by"), ["commodity_code"], ["at"], "store", step, "out_of")
    taken = F.least("by.until", "out_of.until") - F.col("at")
    return pieces.where(F.col("by.until") > F.col("at")).select(
        F.col("by.order_item_no"), F.col("out_of.store_id"), "commodity_code", taken.cast("decimal(20,4)").alias("taken"))


def order_stock_allocation(spark: SparkSession, base_dir: str, as_of: int = 1_773_014_400) -> DataFrame:
    """Stored stock that each order line is served from, first expiring first, leaving out what expires by ``as_of`` (epoch seconds)."""
    configure(spark)
    stock = read_table(spark, base_dir, "stock_position_store").where(
        (F.col("sum_inventory_number_realtime") > 0) & (F.col("effective_date") > as_of)).select(
        F.col("id").alias("store_id"), "commodity_code", F.col("effective_date").alias("expires"),
        F.col("sum_inventory_number_realtime").cast(AMOUNT).alias("amount"))
    return allocate(order_lines(load_dump(spark, base_dir, "movement_dump")), stock)


ORDER_STOCK_ALLOCATION_SQL = """
WITH j AS (SELECT row_no, json_extract(CASE WHEN json_valid(line) THEN line::JSON END, '$._source') AS s
           FROM (SELECT line, row_number() OVER () AS row_no FROM movement_dump)),
l AS (SELECT s->>'orderItemNo' AS order_item_no, s->>'commodityCode' AS commodity_code, TRY_CAST(s->>'createTime' AS BIGINT) AS created,
        TRY_CAST(s->>'purchaseNumber' AS DECIMAL(38,4)) AS amount, row_no FROM j
      WHERE json_type(s, '$.orderItemNo') = 'VARCHAR' AND json_type(s, '$.commodityCode') = 'VARCHAR'
        AND s->>'orderTypeName' IS DISTINCT FROM 'return' AND json_type(s, '$.purchaseNumber') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        AND TRY_CAST(s->>'purchaseNumber' AS DOUBLE) BETWEEN 0.0001 AND 1e12),
o AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY order_item_no ORDER BY row_no DESC) = 1),
a AS (SELECT *, sum(amount) OVER (PARTITION BY commodity_code ORDER BY created NULLS LAST, order_item_no) AS until FROM o),
h AS (SELECT id, commodity_code, sum_inventory_number_realtime AS amount,
        sum(sum_inventory_number_realtime) OVER (PARTITION BY commodity_code ORDER BY effective_date, id) AS until
      FROM stock_position_store WHERE sum_inventory_number_realtime > 0 AND effective_date > 1773014400),
t AS (SELECT order_item_no, id AS store_id, a.commodity_code, least(a.until, h.until) - greatest(a.until - a.amount, h.until - h.amount) AS taken
      FROM a JOIN h ON a.commodity_code = h.commodity_code AND a.until > h.until - h.amount AND h.until > a.until - a.amount),
short AS (SELECT o.order_item_no, NULL AS store_id, o.commodity_code, any_value(o.amount) - coalesce(sum(taken), 0) AS taken
          FROM o LEFT JOIN t USING (order_item_no) GROUP BY ALL)
SELECT * FROM t UNION ALL SELECT * FROM short WHERE taken > 0
"""
