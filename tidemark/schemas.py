"""Record schemas of the inventory topic, the index exports and the click/behaviour logs."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Stock item fields carried in an envelope's dataList (65 fields), by JSON type.
# These names are the wire format of the inventory messages and must match it.
STOCK_STRING_FIELDS = [
    "accountingMl", "accountingName", "accountingOne", "batchNo", "brandName", "classifyIdLevel1",
    "classifyIdLevel2", "coldChainMark", "commodityCode", "commodityName", "commodityNumber",
    "commodityRemark", "commoditySpec", "commodityType", "customerCode", "customerEnableCode",
    "customerName", "deviceClassify", "deviceClassifyType", "goodsLocation", "inventoryOrganizationCode",
    "inventoryOrganizationId", "inventoryOrganizationName", "isSimplelevy", "logicAreaCode",
    "logicAreaName", "manufacturerName", "organizationName", "ownerCode", "ownerName", "packageUnitName",
    "productionLicense", "productionPlace", "professionalGroup", "registerName", "registerNumber",
    "sterilizationBatchNo", "storageCondition", "supplierCode", "supplierEnableCode", "supplierName",
    "warehouseAreaCode", "warehouseAreaDesc", "warehouseCategoryCode", "warehouseCategoryName",
    "warehouseCode", "warehouseName",
]
STOCK_INTEGER_FIELDS = [
    "allocatedQuantity", "commodityId", "customerId", "effectiveDays", "goodsLocationId",
    "inventoryNumber", "logicAreaId", "ownerId", "packageUnitId", "quantity", "quotiety", "supplierId",
    "warehouseAreaId", "warehouseCategoryId", "warehouseId",
]
STOCK_LONG_FIELDS = ["effectiveDate", "organizationId", "producedDate"]

# Order-line fields that outbound (movement) items add to a stock item (35 fields).
MOVEMENT_STRING_FIELDS = [
    "acceptanceUser", "createUser", "currency", "customerCommodityRemark", "id", "invoiceName",
    "invoiceUnitName", "orderItemNo", "orderNo", "orderTypeName", "purchaseOrderItemNo",
    "purchasePeople", "putawayUser", "receivingUser", "recheckUser", "tax", "updateUser", "winBidCode",
]
MOVEMENT_DECIMAL_FIELDS = ["purchaseNumber", "receiveNumber", "recheckQuantity", "salePrice", "taxedPrice"]
MOVEMENT_LONG_FIELDS = [
    "acceptanceDate", "acceptanceUserId", "commodityDate", "createTime", "orderTypeId", "putawayDate",
    "putawayId", "receivingDate", "receivingUserId", "recheckDate", "recheckUserId", "updateTime",
]

# The 22 dimensions of a stock position, in key order.
POSITION_DIMENSIONS = [
    "ownerName", "goodsLocation", "inventoryOrganizationId", "registerNumber", "batchNo",
    "sterilizationBatchNo", "effectiveDate", "producedDate", "warehouseName", "supplierName",
    "manufacturerName", "commodityName", "commoditySpec", "classifyIdLevel1", "classifyIdLevel2",
    "brandName", "registerName", "logicAreaName", "packageUnitName", "commodityCode", "customerName",
    "commodityNumber",
]

DECIMAL = T.DecimalType(20, 4)

STOCK_FIELDS = STOCK_STRING_FIELDS + STOCK_INTEGER_FIELDS + STOCK_LONG_FIELDS
MOVEMENT_FIELDS = STOCK_FIELDS + MOVEMENT_STRING_FIELDS + MOVEMENT_DECIMAL_FIELDS + MOVEMENT_LONG_FIELDS


def field_type(name: str) -> T.DataType:
    """Spark type of an item field; JSON integers are read as 64-bit."""
    if name in MOVEMENT_DECIMAL_FIELDS:
        return DECIMAL
    if name in STOCK_INTEGER_FIELDS or name in STOCK_LONG_FIELDS or name in MOVEMENT_LONG_FIELDS:
        return T.LongType()
    return T.StringType()


def item_schema(fields: list[str] | None = None) -> T.StructType:
    """Struct of the given item fields (all 100 when ``fields`` is None).

    Parsing only the fields a job needs keeps JSON decoding cheap on wide items.
    """
    names = MOVEMENT_FIELDS if fields is None else fields
    return T.StructType([T.StructField(n, field_type(n)) for n in names])


# Envelope with dataList kept as raw JSON text: it is either an array or a lone
# object, and each shape is decoded separately.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("companyName", T.StringType()),
    T.StructField("businessName", T.StringType()),
    T.StructField("dataList", T.StringType()),
])

# Columns of a message read from a topic (and of the message tables on disk).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

USER_BEHAVIOR_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
])

_CAMEL = re.compile(r"(?<!^)(?=[A-Z])")


def snake(name: str) -> str:
    """camelCase to snake_case: ``classifyIdLevel1`` -> ``classify_id_level1``."""
    return _CAMEL.sub("_", name).lower()
