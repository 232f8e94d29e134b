"""Position reports enriched with the province they lie in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import strip
from tidemark.session import configure, read_table


def parse_locations(lines: DataFrame) -> DataFrame:
    """``id``, ``name``, ``date``, ``longitude`` and ``latitude`` of ``id,name,date,longitude,latitude`` lines.

    Coordinates that are missing, no number or off the globe become NULL.
    """
    part = lambda i: strip(F.get(F.split("line", ",", -1), i))
    degrees = lambda i, most: F.when(F.abs(part(i).try_cast("double")) <= most, part(i).try_cast("double"))
    return lines.select(part(0).alias("id"), part(1).alias("name"), part(2).alias("date"),
                        degrees(3, 180).alias("longitude"), degrees(4, 90).alias("latitude"))


def province_of(locations: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``province``: that of the area with the smallest id that holds the point, NULL outside all areas.

    The areas that reach into a cell of one degree are gathered once, so every
    report meets only those of its own cell and no report is copied.
    """
    across = lambda low, high: F.explode(F.sequence(F.floor(low), F.floor(high)))
    cells = (areas.withColumn("x", across("min_longitude", "max_longitude")).withColumn("y", across("min_latitude", "max_latitude"))
             .groupBy("x", "y").agg(F.sort_array(F.collect_list(F.struct(
                 "area_id", "province", "min_longitude", "max_longitude", "min_latitude", "max_latitude"))).alias("near")))
    placed = locations.withColumns({"x": F.floor("longitude"), "y": F.floor("latitude")})
    holds = F.filter("near", lambda a: F.col("longitude").between(a["min_longitude"], a["max_longitude"])
                     & F.col("latitude").between(a["min_latitude"], a["max_latitude"]))
    return placed.join(cells, ["x", "y"], "left").withColumn("province", F.get(holds, F.lit(0))["province"]).drop("x", "y", "near")


def location_province_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every position report with its province."""
    configure(spark)
    return province_of(parse_locations(read_table(spark, base_dir, "location_records")), read_table(spark, base_dir, "province_areas"))


LOCATION_PROVINCE_LOOKUP_SQL = r"""
WITH p AS (SELECT row_number() OVER () AS n, string_split(line, ',') AS f FROM location_records),
l AS (SELECT n, trim(f[1]) AS id, trim(f[2]) AS name, trim(f[3]) AS date,
             CASE WHEN abs(TRY_CAST(trim(f[4]) AS DOUBLE)) <= 180 THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS longitude,
             CASE WHEN abs(TRY_CAST(trim(f[5]) AS DOUBLE)) <= 90 THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS latitude FROM p)
SELECT any_value(id) AS id, any_value(name) AS name, any_value(date) AS date, any_value(longitude) AS longitude,
       any_value(latitude) AS latitude, arg_min(province, area_id) AS province
FROM l LEFT JOIN province_areas a ON longitude BETWEEN min_longitude AND max_longitude AND latitude BETWEEN min_latitude AND max_latitude
GROUP BY n
"""
