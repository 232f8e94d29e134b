"""Relational jobs over the customer, orders, nation and region tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import configure, fits_broadcast, read_table

# Sides of a cartesian product must both be dimension tables within this many rows.
CROSS_ROW_LIMIT = 100_000


def selected_sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """BUILDING customers and finished orders, the two sides of the customer-order joins."""
    configure(spark)
    customers = read_table(spark, base_dir, "customer").where(F.col("c_mktsegment") == "BUILDING").select("c_custkey", "c_name")
    orders = read_table(spark, base_dir, "orders").where(F.col("o_orderstatus") == "F").select("o_custkey", "o_orderkey", "o_totalprice")
    return customers, orders


def customer_orders(customers: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """Equi-join of customers and orders on the customer key; the key comes from whichever side exists."""
    joined = customers.join(orders, customers["c_custkey"] == orders["o_custkey"], how)
    return joined.select(F.coalesce("c_custkey", "o_custkey").alias("custkey"), "c_name", "o_orderkey", "o_totalprice")


def customer_orders_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected customers with their finished orders."""
    return customer_orders(*selected_sides(spark, base_dir), "inner")


def customer_orders_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected customers with their finished orders, keeping customers without any."""
    return customer_orders(*selected_sides(spark, base_dir), "left")


def customer_orders_right(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished orders with their customer when selected, keeping the others."""
    return customer_orders(*selected_sides(spark, base_dir), "right")


def customer_orders_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer join of selected customers and finished orders."""
    return customer_orders(*selected_sides(spark, base_dir), "full")


_CO_SQL = """
SELECT coalesce(c_custkey, o_custkey) AS custkey, c_name, o_orderkey, o_totalprice
FROM (SELECT c_custkey, c_name FROM customer WHERE c_mktsegment = 'BUILDING') c
{how} JOIN (SELECT o_custkey, o_orderkey, o_totalprice FROM orders WHERE o_orderstatus = 'F') o ON c_custkey = o_custkey
"""
CUSTOMER_ORDERS_INNER_SQL = _CO_SQL.format(how="INNER")
CUSTOMER_ORDERS_LEFT_SQL = _CO_SQL.format(how="LEFT")
CUSTOMER_ORDERS_RIGHT_SQL = _CO_SQL.format(how="RIGHT")
CUSTOMER_ORDERS_FULL_SQL = _CO_SQL.format(how="FULL")


def cartesian(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of rows. The right side is broadcast if it is small, else Spark pairs up partitions."""
    return left.crossJoin(F.broadcast(right) if fits_broadcast(right, CROSS_ROW_LIMIT) else right)


def nation_region_cross(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (nation, region) pair."""
    configure(spark)
    nations = read_table(spark, base_dir, "nation").select("n_nationkey", "n_name")
    regions = read_table(spark, base_dir, "region").select("r_regionkey", "r_name")
    return cartesian(nations, regions)


NATION_REGION_CROSS_SQL = "SELECT n_nationkey, n_name, r_regionkey, r_name FROM nation CROSS JOIN region"


def side_lines(side: DataFrame, order: str, value: str) -> DataFrame:
    """Number the rows of a side table 0, 1, ... by ``order``, like the lines of a side file.

    A letter can choose no line beyond the number of characters there are, so
    later rows are left out and the result is small for a table of any size.
    """
    first = side.orderBy(order).limit(0x110000)
    return first.select((F.row_number().over(Window.orderBy(order)) - 1).alias("line"), F.col(value).alias("side_value"))


def positional_lookup(df: DataFrame, lines: DataFrame, col: str) -> DataFrame:
    """Attach the side line chosen by the first letter of ``col``: index = letter code - code of 'a'."""
    idx = F.when(F.length(col) > 0, F.ascii(F.lower(F.col(col))) - F.ascii(F.lit("a")))
    return df.withColumn("idx", idx.cast("int")).join(F.broadcast(lines), F.col("idx") == F.col("line"), "left").drop("line")


def positional_segment_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer with the nation line chosen by the first letter of its market segment."""
    configure(spark)
    nations = read_table(spark, base_dir, "nation")
    customers = read_table(spark, base_dir, "customer").select("c_custkey", "c_mktsegment")
    return positional_lookup(customers, side_lines(nations, "n_nationkey", "n_name"), "c_mktsegment").select(
        "c_custkey", "idx", "side_value"
    )


POSITIONAL_SEGMENT_LOOKUP_SQL = """
WITH s AS (SELECT row_number() OVER (ORDER BY n_nationkey) - 1 AS line, n_name FROM nation),
c AS (SELECT c_custkey, CASE WHEN length(c_mktsegment) > 0 THEN CAST(ascii(lower(c_mktsegment)) - ascii('a') AS INTEGER) END AS idx
      FROM customer)
SELECT c_custkey, idx, n_name AS side_value FROM c LEFT JOIN s ON c.idx = s.line
"""
