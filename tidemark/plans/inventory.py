"""Inventory jobs over the stock topic, the index exports and the stored position table.

The topic carries envelopes ``{ip, timestamp, companyName, businessName, dataList}``
whose dataList holds stock items (``businessName = 'inventory'``) or stock items
with order-line fields (``'outbound'``). Positions are the 22 dimensions listed
in :data:`tidemark.schemas.POSITION_DIMENSIONS`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.envelopes import (
    conform,
    decode_envelopes,
    envelope_columns,
    explode_items,
    item_columns,
    keep_decoded,
    one_json,
    parse_hits,
    position_dimension_columns,
    position_key,
)
from tidemark.operators.ordered import running_total
from tidemark.operators.windows import ms_to_ts, parse_duration_ms
from tidemark.schemas import MOVEMENT_FIELDS, POSITION_DIMENSIONS, STOCK_FIELDS, snake
from tidemark.session import configure, fits_broadcast, fresh_dir, read_table
from tidemark.sinks import tables
from tidemark.sources.files import with_file_position

DIMENSION_COLUMNS = [snake(d) for d in POSITION_DIMENSIONS]
# Load time stamped on backfilled rows by the registered jobs.
BACKFILL_LOAD_TS = dt.datetime(2026, 3, 9, 0, 0, 0, tzinfo=dt.timezone.utc)


def load_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "stock_messages")


def message_keys() -> list:
    return [F.col("partition").alias("message_partition"), F.col("offset").alias("message_offset"),
            F.col("item_index").cast("int").alias("item_index")]


# --- decoding -----------------------------------------------------------------------

def decoded_messages(messages: DataFrame) -> DataFrame:
    """One row per message with its envelope fields, item count and ``ok`` flag."""
    d = decode_envelopes(messages, fields=["inventoryNumber"])
    return d.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("message_key"),
        F.col("env.ip").alias("ip"), F.col("env.timestamp").alias("envelope_ts"),
        F.col("env.companyName").alias("company_name"), F.col("env.businessName").alias("business_name"),
        F.col("raw_item_count").cast("int").alias("item_count"), "ok",
    )


def decode_stock_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed envelopes of the stock topic with key, topic, partition, offset and broker time."""
    return decoded_messages(load_messages(spark, base_dir))


def rejects(messages: DataFrame) -> DataFrame:
    """Bad messages with their raw text and reason ('empty', 'malformed', 'no_items')."""
    d = decode_envelopes(messages, fields=["inventoryNumber"])
    return keep_decoded(d, ~F.col("good"), "topic", "partition", "offset", F.col("value").cast("string").alias("raw_value"), "reason")


def quarantine_bad_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every undecodable stock message with the reason it was rejected."""
    return rejects(load_messages(spark, base_dir))


_GOOD_SQL = """
WITH t AS (SELECT *, try(decode(value)) AS txt FROM stock_messages),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS js FROM t),
d AS (SELECT *, json_extract(js, '$.dataList') AS dl FROM j),
g AS (SELECT *, (js IS NOT NULL AND (json_type(dl) = 'OBJECT' OR (json_type(dl) = 'ARRAY'
        AND coalesce(list_bool_and(list_transform(json_extract(dl, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)))) AS good
      FROM d),
items AS (
  SELECT g.*, u.item, u.item_index FROM g,
    LATERAL (SELECT unnest(CASE WHEN json_type(dl) = 'OBJECT' THEN [dl] ELSE json_extract(dl, '$[*]') END) AS item,
                    unnest(range(CAST(CASE WHEN json_type(dl) = 'OBJECT' THEN 1 ELSE json_array_length(dl) END AS BIGINT))) AS item_index) u
  WHERE good)
"""

QUARANTINE_BAD_MESSAGES_SQL = _GOOD_SQL + """
SELECT topic, partition, "offset", txt AS raw_value,
  CASE WHEN txt IS NULL OR trim(txt) = '' THEN 'empty' WHEN js IS NULL THEN 'malformed' ELSE 'no_items' END AS reason
FROM g WHERE NOT good
"""


# --- flattening and detail loads ---------------------------------------------------

def flatten(messages: DataFrame, business: str | None = None, fields: list[str] | None = None) -> DataFrame:
    """One wide row per item of each good envelope (optionally one business), fields as read."""
    fields = fields or STOCK_FIELDS
    items = explode_items(decode_envelopes(messages, fields=fields), business)
    return items.select(
        *message_keys(),
        F.col("env.ip").alias("ip"), F.col("env.companyName").alias("company_name"),
        F.col("env.businessName").alias("business_name"), F.col("env.timestamp").alias("envelope_ts"),
        *item_columns(fields),
    )


def flatten_envelopes(spark: SparkSession, base_dir: str, business: str | None = None) -> DataFrame:
    """One row per item of every good envelope, carrying the four envelope fields."""
    listed = ["warehouseName", "commodityCode", "batchNo", "inventoryNumber", "inventoryOrganizationId"]
    return flatten(load_messages(spark, base_dir), business, listed)


FLATTEN_ENVELOPES_SQL = _GOOD_SQL + """
SELECT partition AS message_partition, "offset" AS message_offset, CAST(item_index AS INTEGER) AS item_index,
  js->>'ip' AS ip, js->>'companyName' AS company_name, js->>'businessName' AS business_name,
  TRY_CAST(js->>'timestamp' AS BIGINT) AS envelope_ts,
  item->>'warehouseName' AS warehouse_name, item->>'commodityCode' AS commodity_code, item->>'batchNo' AS batch_no,
  TRY_CAST(item->>'inventoryNumber' AS BIGINT) AS inventory_number,
  item->>'inventoryOrganizationId' AS inventory_organization_id
FROM items
"""


def stock_detail(messages: DataFrame, business: str = "inventory") -> DataFrame:
    """Detail rows of one business: message keys, envelope fields and all 65 conformed item fields."""
    items = explode_items(decode_envelopes(messages, fields=STOCK_FIELDS), business)
    rows = items.select(*message_keys(), *envelope_columns(), *item_columns(STOCK_FIELDS))
    return conform(rows, trim_batch=True, zero_customer=True)


def movement_detail(messages: DataFrame, business: str = "outbound") -> DataFrame:
    """Movement detail rows: all 100 item fields, trimmed batch_no, missing decimals as 0."""
    items = explode_items(decode_envelopes(messages, fields=MOVEMENT_FIELDS), business)
    rows = items.select(*message_keys(), *envelope_columns(), *item_columns(MOVEMENT_FIELDS))
    return conform(rows, trim_batch=True, zero_decimals=True)


def load_detail(spark: SparkSession, messages: DataFrame, detail: DataFrame, target: str, reject_target: str,
                rows_per_file: int = 1_000_000) -> DataFrame:
    """Append detail rows to ``target`` and bad messages to ``reject_target`` (Parquet tables).

    Rows are written in files of at most ``rows_per_file`` rows (the batching
    of the inserts); a bad message only adds a reject row and never stops the
    load. Returns the detail table as written.
    """
    detail.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(target)
    rejects(messages).write.mode("append").parquet(reject_target)
    return spark.read.parquet(target)


_STOCK_DETAIL_COLUMNS = ["message_partition", "message_offset", "item_index", "ip", "envelope_ts", "company_name",
                         "business_name", "commodity_code", "batch_no", "customer_id", "inventory_number", "quantity",
                         "inventory_organization_id", "warehouse_code", "effective_date"]


def stock_detail_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every item of every good inventory message into the stock detail table."""
    messages = load_messages(spark, base_dir)
    root = fresh_dir(spark, "stock-detail")
    table = load_detail(spark, messages, stock_detail(messages), f"{root}/detail", f"{root}/rejects")
    return table.select(*_STOCK_DETAIL_COLUMNS)


STOCK_DETAIL_LOAD_SQL = _GOOD_SQL + """
SELECT partition AS message_partition, "offset" AS message_offset, CAST(item_index AS INTEGER) AS item_index,
  js->>'ip' AS ip, TRY_CAST(js->>'timestamp' AS BIGINT) AS envelope_ts, js->>'companyName' AS company_name,
  js->>'businessName' AS business_name, item->>'commodityCode' AS commodity_code,
  coalesce(trim(item->>'batchNo'), '') AS batch_no, coalesce(TRY_CAST(item->>'customerId' AS BIGINT), 0) AS customer_id,
  TRY_CAST(item->>'inventoryNumber' AS BIGINT) AS inventory_number, TRY_CAST(item->>'quantity' AS BIGINT) AS quantity,
  item->>'inventoryOrganizationId' AS inventory_organization_id, item->>'warehouseCode' AS warehouse_code,
  TRY_CAST(item->>'effectiveDate' AS BIGINT) AS effective_date
FROM items WHERE js->>'businessName' = 'inventory'
"""

_MOVEMENT_DETAIL_COLUMNS = ["message_partition", "message_offset", "item_index", "order_no", "order_item_no",
                            "commodity_code", "batch_no", "inventory_number", "purchase_number", "receive_number",
                            "recheck_quantity", "sale_price", "taxed_price"]


def movement_detail_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every item of every good outbound message into the movement detail table."""
    messages = load_messages(spark, base_dir)
    root = fresh_dir(spark, "movement-detail")
    table = load_detail(spark, messages, movement_detail(messages), f"{root}/detail", f"{root}/rejects")
    return table.select(*_MOVEMENT_DETAIL_COLUMNS)


def _dec(field: str) -> str:
    return f"coalesce(TRY_CAST(item->>'{field}' AS DECIMAL(20,4)), 0)::DECIMAL(20,4) AS {snake(field)}"


MOVEMENT_DETAIL_LOAD_SQL = _GOOD_SQL + f"""
SELECT partition AS message_partition, "offset" AS message_offset, CAST(item_index AS INTEGER) AS item_index,
  item->>'orderNo' AS order_no, item->>'orderItemNo' AS order_item_no, item->>'commodityCode' AS commodity_code,
  coalesce(trim(item->>'batchNo'), '') AS batch_no, TRY_CAST(item->>'inventoryNumber' AS BIGINT) AS inventory_number,
  {_dec('purchaseNumber')}, {_dec('receiveNumber')}, {_dec('recheckQuantity')}, {_dec('salePrice')}, {_dec('taxedPrice')}
FROM items WHERE js->>'businessName' = 'outbound'
"""


# --- positions --------------------------------------------------------------------

def position_items(messages: DataFrame) -> DataFrame:
    """Every item of every good message (any business) with its 22 dimensions and delta."""
    items = explode_items(decode_envelopes(messages, fields=POSITION_DIMENSIONS + ["inventoryNumber"]))
    return items.select(
        *message_keys(), F.col("timestamp"), *position_dimension_columns(),
        F.coalesce(F.col("item.inventoryNumber"), F.lit(0)).alias("delta"),
    )


def position_sums(items: DataFrame) -> DataFrame:
    """Summed delta and item count per position (NULL equals NULL in grouping)."""
    return items.groupBy(*DIMENSION_COLUMNS).agg(
        F.sum("delta").alias("sum_inventory_number"), F.count(F.lit(1)).alias("items")
    )


def stock_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current stock per 22-dimension position summed over the whole topic."""
    return position_sums(position_items(load_messages(spark, base_dir)))


def _dims_sql(prefix: str = "item->>") -> str:
    out = []
    for d in POSITION_DIMENSIONS:
        expr = f"{prefix}'{d}'"
        if d in ("effectiveDate", "producedDate"):
            expr = f"TRY_CAST({expr} AS BIGINT)"
        out.append(f"{expr} AS {snake(d)}")
    return ", ".join(out)


STOCK_POSITIONS_SQL = _GOOD_SQL + f"""
SELECT {", ".join(DIMENSION_COLUMNS)}, sum(delta)::BIGINT AS sum_inventory_number, count(*) AS items FROM (
  SELECT {_dims_sql()}, coalesce(TRY_CAST(item->>'inventoryNumber' AS BIGINT), 0) AS delta FROM items)
GROUP BY ALL
"""


def keyed_positions(df: DataFrame) -> DataFrame:
    return df.withColumn("position_key", position_key(DIMENSION_COLUMNS))


def stock_position_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct stored position with its MD5 surrogate key."""
    configure(spark)
    store = read_table(spark, base_dir, "stock_position_store")
    return keyed_positions(store.select(*DIMENSION_COLUMNS).distinct())


def merge_with_store(sums: DataFrame, store: DataFrame) -> DataFrame:
    """Merge stream sums into the stored positions.

    A stored position keeps its baseline and gets ``realtime = baseline + stream
    sum``; stored positions without stream items are unchanged; new positions
    start from 0. Both sides are keyed by the MD5 position key, so the full
    outer join hashes one column instead of 22 nullable ones.
    """
    s = keyed_positions(sums).select("position_key", *[F.col(c).alias(f"s_{c}") for c in DIMENSION_COLUMNS],
                                     F.col("sum_inventory_number").alias("stream_sum"))
    t = keyed_positions(store).select("position_key", *DIMENSION_COLUMNS, "sum_inventory_number",
                                      "sum_inventory_number_realtime")
    j = t.join(s, "position_key", "full")
    stored = F.col("sum_inventory_number").isNotNull()
    return j.select(
        *[F.when(stored, F.col(c)).otherwise(F.col(f"s_{c}")).alias(c) for c in DIMENSION_COLUMNS],
        F.coalesce(F.col("sum_inventory_number"), F.lit(0).cast("long")).alias("sum_inventory_number"),
        F.when(stored & F.col("stream_sum").isNotNull(), F.col("sum_inventory_number") + F.col("stream_sum"))
        .when(stored, F.col("sum_inventory_number_realtime"))
        .otherwise(F.col("stream_sum")).alias("sum_inventory_number_realtime"),
        "position_key",
    )


def stock_position_realtime(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored position table after merging the summed stream deltas of the whole topic."""
    messages = load_messages(spark, base_dir)
    store = read_table(spark, base_dir, "stock_position_store")
    merged = merge_with_store(position_sums(position_items(messages)), store)
    return merged.drop("position_key")


STOCK_POSITION_REALTIME_SQL = _GOOD_SQL + f""",
s AS (SELECT {", ".join(DIMENSION_COLUMNS)}, sum(delta)::BIGINT AS stream_sum FROM (
  SELECT {_dims_sql()}, coalesce(TRY_CAST(item->>'inventoryNumber' AS BIGINT), 0) AS delta FROM items) GROUP BY ALL)
SELECT {", ".join(f"CASE WHEN st.id IS NOT NULL THEN st.{c} ELSE s.{c} END AS {c}" for c in DIMENSION_COLUMNS)},
  coalesce(st.sum_inventory_number, 0) AS sum_inventory_number,
  CASE WHEN st.id IS NOT NULL AND s.stream_sum IS NOT NULL THEN st.sum_inventory_number + s.stream_sum
       WHEN st.id IS NOT NULL THEN st.sum_inventory_number_realtime ELSE s.stream_sum END AS sum_inventory_number_realtime
FROM stock_position_store st FULL JOIN s ON {" AND ".join(f"st.{c} IS NOT DISTINCT FROM s.{c}" for c in DIMENSION_COLUMNS)}
"""


def store_lookup(items: DataFrame, store: DataFrame) -> DataFrame:
    """Attach the id of the stored row with the same 22 dimensions (NULL when none).

    The store is broadcast when its row count is within the broadcast bound,
    otherwise both sides are shuffled on the position key.
    """
    keyed_store = keyed_positions(store).select("position_key", F.col("id").alias("store_id"))
    if fits_broadcast(keyed_store):
        keyed_store = F.broadcast(keyed_store)
    keyed_items = keyed_positions(items)
    return keyed_items.join(keyed_store, "position_key", "left").select(
        "message_partition", "message_offset", "item_index", "store_id"
    )


def position_store_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stock item with the id of its stored position row, or NULL."""
    messages = load_messages(spark, base_dir)
    return store_lookup(position_items(messages), read_table(spark, base_dir, "stock_position_store"))


POSITION_STORE_LOOKUP_SQL = _GOOD_SQL + f""",
i AS (SELECT partition AS message_partition, "offset" AS message_offset, CAST(item_index AS INTEGER) AS item_index,
        {_dims_sql()} FROM items)
SELECT message_partition, message_offset, item_index, st.id AS store_id
FROM i LEFT JOIN stock_position_store st ON {" AND ".join(f"st.{c} IS NOT DISTINCT FROM i.{c}" for c in DIMENSION_COLUMNS)}
"""


def shortages(items: DataFrame, store: DataFrame) -> DataFrame:
    """Items that take the stock of their position from 0 or more to below 0, in order of arrival.

    Stock starts at the stored number, or 0 without a stored row. The running
    stock is a scan in one-hour chunks of broker time, so a busy position is
    spread over tasks.
    """
    arrival = ["timestamp", "message_partition", "message_offset", "item_index"]
    moves = keyed_positions(items).select("position_key", "commodity_code", "delta", *arrival)
    running = running_total(moves, ["position_key"], arrival, "delta", F.floor(F.unix_seconds("timestamp") / 3600), out="moved")
    start = keyed_positions(store).select("position_key", F.col("id").alias("store_id"), "sum_inventory_number")
    if fits_broadcast(start):
        start = F.broadcast(start)
    after = F.coalesce("sum_inventory_number", F.lit(0)) + F.col("moved")
    stock = running.join(start, "position_key", "left").withColumns({"stock_before": after - F.col("delta"), "stock_after": after})
    return stock.where((F.col("stock_before") >= 0) & (F.col("stock_after") < 0)).select(
        "message_partition", "message_offset", "item_index", "store_id", "commodity_code", "stock_before", "stock_after")


def stock_shortage_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item of the topic that takes the running stock of its position below zero."""
    messages = load_messages(spark, base_dir)
    return shortages(position_items(messages), read_table(spark, base_dir, "stock_position_store"))


STOCK_SHORTAGE_ALERTS_SQL = _GOOD_SQL + f""",
i AS (SELECT "timestamp", partition AS message_partition, "offset" AS message_offset, CAST(item_index AS INTEGER) AS item_index,
        coalesce(TRY_CAST(item->>'inventoryNumber' AS BIGINT), 0) AS delta, {_dims_sql()} FROM items),
r AS (SELECT i.*, st.id AS store_id, coalesce(st.sum_inventory_number, 0) + sum(delta) OVER (
        PARTITION BY {", ".join(f"i.{c}" for c in DIMENSION_COLUMNS)} ORDER BY "timestamp", message_partition, message_offset, item_index
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stock_after
      FROM i LEFT JOIN stock_position_store st ON {" AND ".join(f"st.{c} IS NOT DISTINCT FROM i.{c}" for c in DIMENSION_COLUMNS)})
SELECT message_partition, message_offset, item_index, store_id, commodity_code, CAST(stock_after - delta AS BIGINT) AS stock_before,
  CAST(stock_after AS BIGINT) AS stock_after
FROM r WHERE stock_after < 0 AND stock_after - delta >= 0
"""


def reconcile(items: DataFrame, dump: DataFrame) -> DataFrame:
    """Positions whose summed stock differs between topic items and exported hits, or that one side lacks.

    Repeated export lines count once. Both sides meet in one grouping, where NULL equals NULL.
    """
    hits = keep_decoded(parse_hits(dump.select("line").distinct(), POSITION_DIMENSIONS + ["inventoryNumber"]), "is_hit", "hit", "source")
    exported = hits.select(*position_dimension_columns("source."), F.coalesce("source.inventoryNumber", F.lit(0)).alias("export_number"))
    both = items.select(*DIMENSION_COLUMNS, F.col("delta").alias("topic_number")).unionByName(exported, allowMissingColumns=True)
    sums = both.groupBy(*DIMENSION_COLUMNS).agg(
        F.sum("topic_number").alias("topic_number"), F.sum("export_number").alias("export_number"))
    difference = F.coalesce("topic_number", F.lit(0)) - F.coalesce("export_number", F.lit(0))
    return sums.where(~F.col("topic_number").eqNullSafe(F.col("export_number"))).withColumn("difference", difference)


def stock_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stock position that differs between the live topic and the search-index export."""
    return reconcile(position_items(load_messages(spark, base_dir)), read_table(spark, base_dir, "stock_dump"))


STOCK_RECONCILIATION_SQL = _GOOD_SQL + f""",
h AS (SELECT DISTINCT line FROM stock_dump WHERE json_valid(line)),
x AS (SELECT json_extract(line, '$._source') AS item FROM h WHERE json_type(line) = 'OBJECT'),
n AS (SELECT {_dims_sql()}, coalesce(TRY_CAST(item->>'inventoryNumber' AS BIGINT), 0) AS topic_number, NULL AS export_number FROM items
  UNION ALL
  SELECT {_dims_sql()}, NULL, coalesce(TRY_CAST(item->>'inventoryNumber' AS BIGINT), 0) FROM x WHERE json_type(item) = 'OBJECT'),
s AS (SELECT {", ".join(DIMENSION_COLUMNS)}, sum(topic_number)::BIGINT AS topic_number, sum(export_number)::BIGINT AS export_number
      FROM n GROUP BY ALL)
SELECT *, coalesce(topic_number, 0) - coalesce(export_number, 0) AS difference FROM s WHERE topic_number IS DISTINCT FROM export_number
"""


def customer_totals(messages: DataFrame) -> DataFrame:
    """Total stock and item count per customerEnableCode over all good items."""
    items = explode_items(decode_envelopes(messages, fields=["customerEnableCode", "inventoryNumber"]))
    return items.groupBy(F.col("item.customerEnableCode").alias("customer_enable_code")).agg(
        F.sum(F.coalesce(F.col("item.inventoryNumber"), F.lit(0))).alias("total_inventory"),
        F.count(F.lit(1)).alias("items"),
    )


def stock_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total stock per customer enable code."""
    return customer_totals(load_messages(spark, base_dir))


STOCK_BY_CUSTOMER_SQL = _GOOD_SQL + """
SELECT item->>'customerEnableCode' AS customer_enable_code,
  sum(coalesce(TRY_CAST(item->>'inventoryNumber' AS BIGINT), 0))::BIGINT AS total_inventory, count(*) AS items
FROM items GROUP BY 1
"""


def delta_totals(messages: DataFrame, batch: str = "5 seconds") -> DataFrame:
    """Final totals per (owner, goods location) and the number of arrival batches that touched them.

    The batch result of the micro-batch upsert job: each batch adds its sums
    once, so the final total equals one sum over all items.
    """
    items = explode_items(decode_envelopes(messages, fields=["ownerName", "goodsLocation", "inventoryNumber"]))
    return items.groupBy(
        F.col("item.ownerName").alias("owner_name"), F.col("item.goodsLocation").alias("goods_location")
    ).agg(
        F.sum(F.coalesce(F.col("item.inventoryNumber"), F.lit(0))).alias("realtime_total"),
        F.count_distinct(F.floor(F.unix_millis("timestamp") / parse_duration_ms(batch))).alias("batches_touched"),
    )


def delta_bitmaps(messages: DataFrame, batch: str) -> DataFrame:
    """Summed deltas per owner, location and ``block`` of batches, with the batches that brought items as bits of ``batches``."""
    items = explode_items(decode_envelopes(messages, fields=["ownerName", "goodsLocation", "inventoryNumber"]))
    number = F.floor(F.unix_millis("timestamp") / parse_duration_ms(batch))
    return items.groupBy(
        F.col("item.ownerName").alias("owner_name"), F.col("item.goodsLocation").alias("goods_location"), F.bitmap_bucket_number(number).alias("block"),
    ).agg(F.sum(F.coalesce(F.col("item.inventoryNumber"), F.lit(0))).alias("delta"), F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("batches"))


def merge_delta_bitmaps(rows: DataFrame) -> DataFrame:
    """One row per owner, location and block."""
    return rows.groupBy("owner_name", "goods_location", "block").agg(F.sum("delta").alias("delta"), F.bitmap_or_agg("batches").alias("batches"))


def sum_delta_bitmaps(rows: DataFrame) -> DataFrame:
    """Total delta per owner and location, and the number of distinct batches."""
    return rows.groupBy("owner_name", "goods_location").agg(
        F.sum("delta").alias("realtime_total"), F.sum(F.bitmap_count("batches")).alias("batches_touched"))


def stock_delta_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running stock totals per owner and goods location, as the replay-safe micro-batch job leaves them."""
    return delta_totals(load_messages(spark, base_dir))


STOCK_DELTA_UPSERT_SQL = _GOOD_SQL + """
SELECT item->>'ownerName' AS owner_name, item->>'goodsLocation' AS goods_location,
  sum(coalesce(TRY_CAST(item->>'inventoryNumber' AS BIGINT), 0))::BIGINT AS realtime_total,
  count(DISTINCT epoch_ms("timestamp") // 5000) AS batches_touched
FROM items GROUP BY 1, 2
"""


def first_message_per_window(messages: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Per company and envelope-time window: good messages and the envelope time of the first to arrive."""
    size_ms = parse_duration_ms(size)
    good = keep_decoded(decode_envelopes(messages, fields=["inventoryNumber"]), "good", "env", "timestamp", "partition", "offset")
    arrival = F.struct("timestamp", "partition", "offset")
    grouped = good.groupBy(
        F.col("env.companyName").alias("company_name"),
        F.floor(F.col("env.timestamp") / size_ms).alias("_w"),
    ).agg(F.count(F.lit(1)).alias("messages"), F.min_by(F.col("env.timestamp"), arrival).alias("first_envelope_ts"))
    return grouped.select(
        "company_name", ms_to_ts(F.try_multiply("_w", F.lit(size_ms))).alias("window_start"),
        ms_to_ts(F.try_multiply(F.col("_w") + 1, F.lit(size_ms))).alias("window_end"), "messages", "first_envelope_ts",
    )


def company_first_message(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company and 5-second window of envelope time, the first message's envelope time and a count."""
    return first_message_per_window(load_messages(spark, base_dir))


COMPANY_FIRST_MESSAGE_SQL = _GOOD_SQL + """,
e AS (SELECT js->>'companyName' AS company_name, TRY_CAST(js->>'timestamp' AS BIGINT) AS ets, * FROM g WHERE good)
SELECT company_name, make_timestamp(ets // 5000 * 5000 * 1000) AS window_start,
  make_timestamp((ets // 5000 + 1) * 5000 * 1000) AS window_end, count(*) AS messages,
  arg_min(ets, ("timestamp", partition, "offset")) AS first_envelope_ts
FROM e GROUP BY company_name, ets // 5000
"""


# --- offsets ------------------------------------------------------------------------

def next_offsets(messages: DataFrame) -> DataFrame:
    """Next offset per topic and partition after reading ``messages``."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def resume_after(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Messages at or after each partition's saved offset; partitions without one start at 0.

    The offsets table has one row per topic partition, so it is broadcast.
    """
    joined = messages.join(F.broadcast(offsets), ["topic", "partition"], "left")
    return joined.where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_ts")
    )


RESUME_STOP_TS = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)


def resume_from_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The messages a restarted reader returns after stopping at a fixed broker time.

    Before the stop, the messages read and the offsets after them are saved in one commit.
    """
    messages, path = load_messages(spark, base_dir), fresh_dir(spark, "read-messages")
    read = messages.where(F.col("timestamp") < F.lit(RESUME_STOP_TS))
    tables.append_once(spark, path, 0, read.select("topic", "partition", "offset"), next_offsets(read))
    return resume_after(messages, tables.read_offsets(spark, path))


RESUME_FROM_OFFSETS_SQL = """
WITH o AS (SELECT topic, partition, max("offset") + 1 AS next_offset FROM stock_messages
           WHERE "timestamp" < TIMESTAMPTZ '2026-03-05 12:00:00+00' GROUP BY ALL)
SELECT m.topic, m.partition, m."offset", m."timestamp" AS broker_ts FROM stock_messages m
LEFT JOIN o ON m.topic = o.topic AND m.partition = o.partition
WHERE o.next_offset IS NULL OR m."offset" >= o.next_offset
"""


# --- index exports -----------------------------------------------------------------

def load_dump(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return with_file_position(read_table(spark, base_dir, name))


def last_per_key(df: DataFrame, keys: list, order: str = "row_no") -> DataFrame:
    """Keep the last row (largest ``order``) per key; a partial aggregate, not a sort."""
    cols = [c for c in df.columns]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
    return best.select("_last.*")


def backfill_stock_rows(dump: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Stock detail rows from an index export: last hit per ``_source.id``, constant envelope."""
    hits = keep_decoded(parse_hits(dump, STOCK_FIELDS, extra_source={"id": "string"}), "is_hit", "row_no", "hit", "source")
    rows = hits.select("row_no", F.col("source.id").alias("id"), *[F.col(f"source.{f}").alias(snake(f)) for f in STOCK_FIELDS])
    latest = last_per_key(rows, ["id"]).drop("row_no")
    shaped = latest.withColumns({
        "ip": F.lit(""), "company_name": F.lit(""), "business_name": F.lit(""), "load_ts": F.lit(load_ts).cast("timestamp"),
    })
    return conform(shaped, trim_batch=True, zero_customer=True)


def rejected_lines(dump: DataFrame) -> DataFrame:
    """Export lines that are no hits, with their positions."""
    return keep_decoded(parse_hits(dump, ["inventoryNumber"]), ~F.col("is_hit"), "row_no", "line")


def stock_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock detail table backfilled from the search-index export (70 columns, listed ones returned)."""
    dump = load_dump(spark, base_dir, "stock_dump")
    table = backfill_stock_rows(dump, BACKFILL_LOAD_TS)
    path = fresh_dir(spark, "stock-backfill")
    table.write.parquet(f"{path}/detail")
    rejected_lines(dump).write.parquet(f"{path}/rejects")
    return spark.read.parquet(f"{path}/detail").select(
        "id", "commodity_code", "batch_no", "customer_id", "inventory_number", "quantity",
        "inventory_organization_id", "warehouse_code", "load_ts",
    )


def backfill_movement_rows(dump: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Movement detail rows from an order-line export: last hit per ``_id``, which becomes the row id."""
    fields = [f for f in MOVEMENT_FIELDS if f != "id"]
    hits = keep_decoded(parse_hits(dump, fields), "is_hit", "row_no", "hit", "source")
    rows = hits.select("row_no", F.col("hit._id").alias("id"), *[F.col(f"source.{f}").alias(snake(f)) for f in fields])
    latest = last_per_key(rows, ["id"]).drop("row_no")
    shaped = latest.withColumns({
        "ip": F.lit(""), "company_name": F.lit(""), "business_name": F.lit(""), "load_ts": F.lit(load_ts).cast("timestamp"),
    })
    return conform(shaped, trim_batch=True, zero_decimals=True)


def movement_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movement detail table backfilled from the order-line export (104 columns, listed ones returned)."""
    dump = load_dump(spark, base_dir, "movement_dump")
    table = backfill_movement_rows(dump, BACKFILL_LOAD_TS)
    path = fresh_dir(spark, "movement-backfill")
    table.write.parquet(f"{path}/detail")
    rejected_lines(dump).write.parquet(f"{path}/rejects")
    return spark.read.parquet(f"{path}/detail").select(
        "id", "order_no", "order_item_no", "commodity_code", "batch_no", "inventory_number", "purchase_number",
        "receive_number", "recheck_quantity", "sale_price", "taxed_price", "load_ts",
    )


def search_documents(dump: DataFrame) -> DataFrame:
    """Search documents: ``_source`` without NULL fields, indexed by (``_index``, ``_source.id``); last line wins."""
    d = dump.withColumn("_v", one_json(F.col("line")))
    src = F.expr("try_variant_get(_v, '$._source', 'map<string,variant>')")
    d = d.select(
        "row_no", F.expr("try_variant_get(_v, '$._index', 'string')").alias("index_name"),
        F.expr("try_variant_get(_v, '$._source.id', 'string')").alias("doc_id"),
        F.expr("try_variant_get(_v, '$', 'map<string,variant>')").isNotNull().alias("_obj"),
        F.map_filter(src, lambda k, x: ~F.is_variant_null(x)).alias("_fields"),
    )
    whole = F.col("_obj") & F.col("_fields").isNotNull() & F.col("doc_id").isNotNull()
    latest = last_per_key(keep_decoded(d, whole, "row_no", "index_name", "doc_id", "_fields"), ["index_name", "doc_id"])
    return latest.where(F.size("_fields") > 0).select(
        "index_name", "doc_id", F.to_json("_fields").alias("doc"), F.size("_fields").cast("int").alias("field_count")
    )


def write_bulk_requests(documents: DataFrame, path: str) -> None:
    """Documents as text files for a search engine's bulk endpoint: a line that names index and id, then the document."""
    action = F.to_json(F.struct(F.struct(F.col("index_name").alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    documents.select(F.concat_ws("\n", action, "doc")).write.text(path)


def index_stock_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported stock hits as search documents keyed by index and id, empty documents skipped."""
    path = fresh_dir(spark, "search-documents")
    search_documents(load_dump(spark, base_dir, "stock_dump")).write.parquet(f"{path}/documents")
    documents = spark.read.parquet(f"{path}/documents")
    write_bulk_requests(documents, f"{path}/bulk")
    return documents


def dump_fields(dump: DataFrame) -> DataFrame:
    """Nested fields of each hit by path, with defaults for missing values."""
    d = dump.withColumn("_v", one_json(F.col("line")))
    q = F.expr("try_variant_get(_v, '$._source.quantity')")
    first_key = F.get(F.map_keys(F.from_json(F.col("line"), "struct<_source:map<string,string>>")["_source"]), 0)
    return keep_decoded(
        d, F.expr("try_variant_get(_v, '$', 'map<string,variant>')").isNotNull(),
        F.expr("try_variant_get(_v, '$._id', 'string')").alias("hit_id"),
        F.expr("try_variant_get(_v, '$._source.id', 'string')").alias("source_id"),
        F.expr("try_variant_get(_v, '$._source.inventoryOrganizationId', 'string')").alias("org_id"),
        F.coalesce(F.expr("try_variant_get(_v, '$._source.warehouseName', 'string')"), F.lit("unknown-warehouse")).alias("warehouse"),
        F.when(F.schema_of_variant(q) == "BIGINT", q.cast("bigint")).otherwise(F.lit(-1).cast("bigint")).alias("quantity"),
        F.when(F.expr("try_variant_get(_v, '$._source', 'map<string,variant>')").isNotNull(), first_key).alias("first_key"),
    )


def extract_dump_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields pulled from exported hits by path, with defaults."""
    configure(spark)
    return dump_fields(read_table(spark, base_dir, "stock_dump"))


def topic_and_dump_rows(messages: DataFrame, dump: DataFrame) -> DataFrame:
    """Bag union of inventory items from the topic and hits from the export."""
    fields = ["commodityCode", "batchNo", "inventoryNumber", "warehouseName"]
    topic = explode_items(decode_envelopes(messages, fields=fields), "inventory").select(
        F.lit("topic").alias("origin"), *item_columns(fields)
    )
    hits = keep_decoded(parse_hits(dump, fields), "is_hit", "source").select(
        F.lit("dump").alias("origin"), *[F.col(f"source.{f}").alias(snake(f)) for f in fields]
    )
    return topic.unionByName(hits)


def stock_detail_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock item rows from the topic and from the index export, duplicates kept."""
    configure(spark)
    return topic_and_dump_rows(load_messages(spark, base_dir), read_table(spark, base_dir, "stock_dump"))


def evolving_appends(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Append inventory detail rows, then movement detail rows, to one table that gains columns.

    The first append creates the table with the stock columns; the second adds
    the order-line text and number columns, which read back as NULL for the
    earlier rows.
    """
    tables.append_evolving(spark, stock_detail(messages), path)
    return tables.append_evolving(spark, movement_detail(messages), path)


def evolving_stock_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """A detail table built by two appends whose second batch adds new columns."""
    return evolving_appends(spark, load_messages(spark, base_dir), fresh_dir(spark, "evolving-detail"))
