"""Decoding of inventory envelopes and index-export hits.

Each message value is parsed once into a VARIANT; envelope fields, the item
list and each item's fields are then read from the binary form with
``try_variant_get``. A field of the wrong JSON type becomes NULL without
discarding its neighbours, and a JSON number read into a text field keeps its
decimal text (``inventoryOrganizationId``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import strip
from tidemark.schemas import (
    MOVEMENT_DECIMAL_FIELDS,
    POSITION_DIMENSIONS,
    item_schema,
    snake,
)

ENVELOPE_STRUCT = "struct<ip:string,timestamp:bigint,companyName:string,businessName:string>"


def _ddl(schema: T.StructType) -> str:
    return schema.simpleString()


def message_text(col: str = "value") -> Column:
    return F.col(col).cast("string")


def one_json(text: Column) -> Column:
    """``text`` as VARIANT; NULL unless it is valid UTF-8 and exactly one JSON value.

    The parser stops after the first value, so the text is read as the only
    element of a list: anything that follows would make a second one or no list.
    """
    listed = F.try_parse_json(F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit("]"))))
    values = F.try_variant_get(listed, "$", "array<variant>")
    return F.when(F.size(values) == 1, values[0])


def decode_envelopes(messages: DataFrame, fields: list[str] | None = None, value: str = "value") -> DataFrame:
    """Add ``env`` (envelope struct), ``items`` (array of item structs), ``ok``, ``good`` and ``reason``.

    * ``ok``: the value is a JSON object.
    * ``good``: also its dataList is an array of objects or one object (a list of one).
    * ``reason``: 'empty', 'malformed' or 'no_items' for bad messages, else NULL.
    ``fields`` limits the decoded item fields (all 100 by default).
    """
    item_ddl = _ddl(item_schema(fields))
    text = message_text(value)
    env = F.expr(f"try_variant_get(_v, '$', '{ENVELOPE_STRUCT}')")
    listed = F.expr(f"transform(try_variant_get(_v, '$.dataList', 'array<variant>'), e -> try_variant_get(e, '$', '{item_ddl}'))")
    lone = F.expr(f"try_variant_get(_v, '$.dataList', '{item_ddl}')")
    raw_count = F.expr("size(try_variant_get(_v, '$.dataList', 'array<variant>'))")
    d = messages.withColumn("_v", one_json(text)).withColumns({
        "env": env,
        "items": F.when(listed.isNotNull(), listed).when(lone.isNotNull(), F.array(lone)),
        "raw_item_count": F.when(listed.isNotNull(), raw_count).when(lone.isNotNull(), F.lit(1)),
    })
    ok = F.col("env").isNotNull()
    good = ok & F.col("items").isNotNull() & F.forall("items", lambda x: x.isNotNull())
    reason = (
        F.when(text.isNull() | (strip(text) == ""), F.lit("empty"))
        .when(~ok, F.lit("malformed"))
        .when(~good, F.lit("no_items"))
    )
    return d.withColumns({"ok": ok, "good": good, "reason": reason}).drop("_v")


def keep_decoded(rows: DataFrame, condition: Column | str, *columns: Column | str) -> DataFrame:
    """``columns`` of the rows that meet ``condition``, for rows whose JSON was parsed in this query.

    A filter would be pushed below the parsing and parse every text again.
    """
    condition = F.col(condition) if isinstance(condition, str) else condition
    return rows.select(F.explode(F.when(condition, F.array(F.struct(*columns)))).alias("_row")).select("_row.*")


def explode_items(decoded: DataFrame, business: str | None = None) -> DataFrame:
    """One row per item of each good envelope, with ``item_index`` and the envelope fields.

    ``business`` keeps only envelopes whose businessName equals it exactly.
    Bad messages are dropped by exploding ``when(good, items)`` (NULL for
    them) rather than by a filter: a filter on ``good`` would be pushed below
    the projection and decode every item list a second time.
    """
    wanted = F.col("good") if business is None else F.col("good") & (F.col("env.businessName") == business)
    return decoded.select(
        "*", F.posexplode(F.when(wanted, F.col("items"))).alias("item_index", "item")
    ).drop("items")


def item_columns(fields: list[str]) -> list[Column]:
    """Item struct fields as snake-case columns."""
    return [F.col(f"item.{f}").alias(snake(f)) for f in fields]


def envelope_columns() -> list[Column]:
    return [
        F.col("env.ip").alias("ip"),
        F.col("env.timestamp").alias("envelope_ts"),
        F.col("env.companyName").alias("company_name"),
        F.col("env.businessName").alias("business_name"),
    ]


def conform(df: DataFrame, trim_batch: bool = True, zero_customer: bool = False, zero_decimals: bool = False) -> DataFrame:
    """Detail-table conventions: trimmed batch_no with NULL as ''; optional 0 for customer_id and decimals."""
    out = {}
    if trim_batch and "batch_no" in df.columns:
        out["batch_no"] = F.coalesce(strip(F.col("batch_no")), F.lit(""))
    if zero_customer and "customer_id" in df.columns:
        out["customer_id"] = F.coalesce(F.col("customer_id"), F.lit(0).cast("long"))
    if zero_decimals:
        for f in MOVEMENT_DECIMAL_FIELDS:
            if snake(f) in df.columns:
                out[snake(f)] = F.coalesce(F.col(snake(f)), F.lit(0).cast("decimal(20,4)"))
    return df.withColumns(out)


def position_key(cols: list[Column | str]) -> Column:
    """32 lower-case hex digits identifying a combination of values, NULL-safe and unambiguous.

    The values are serialised as a JSON array (NULL as null, text quoted and
    escaped), so ('ab','c') and ('a','bc'), or NULL and '', never collide.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.md5(F.to_json(F.array(*[p.cast("string") for p in parts]), {"ignoreNullFields": "false"}))


def position_dimension_columns(prefix: str = "item.") -> list[Column]:
    return [F.col(f"{prefix}{d}").alias(snake(d)) for d in POSITION_DIMENSIONS]


def parse_hits(lines: DataFrame, source_fields: list[str] | None = None, extra_source: dict[str, str] | None = None,
               line: str = "line") -> DataFrame:
    """Decode index-export lines ``{_index, _type, _id, _score, _source}``.

    Adds ``hit`` (struct of the hit fields, NULL unless the line is a JSON
    object), ``source`` (struct of the chosen ``_source`` fields, NULL unless
    ``_source`` is an object) and ``is_hit``.
    """
    schema = item_schema(source_fields)
    for name, typ in (extra_source or {}).items():
        schema = schema.add(name, typ)
    d = lines.withColumn("_v", one_json(F.col(line)))
    hit = F.expr("try_variant_get(_v, '$', 'struct<_index:string,_type:string,_id:string,_score:double>')")
    source = F.expr(f"try_variant_get(_v, '$._source', '{_ddl(schema)}')")
    return d.withColumns({"hit": hit, "source": source}).withColumn(
        "is_hit", F.col("hit").isNotNull() & F.col("source").isNotNull()
    )
