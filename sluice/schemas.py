"""Fixed schemas of the landed inputs and of the decoded records.

Inputs are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A Kafka topic as it lands: coordinates, broker time, key and the raw value.
TOPIC_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# One row of the hot_order / cold_order tables.
ORDER_ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("create_time", T.TimestampNTZType()),
    T.StructField("finish_time", T.TimestampNTZType()),
    T.StructField("update_time", T.TimestampNTZType()),
])

ORDER_ROW_FIELDS = [f.name for f in ORDER_ROW.fields]

# A change-log row: log position, operation, capture time and both images.
CDC_SCHEMA = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.TimestampType()),
    T.StructField("before", ORDER_ROW),
    T.StructField("after", ORDER_ROW),
])

# A change-log row of either table; ``src`` tells which.
CHANGE_LOG_SCHEMA = T.StructType([*CDC_SCHEMA.fields, T.StructField("src", T.StringType())])

# Wire names of the order JSON and the kind each must decode as.
ORDER_WIRE_FIELDS: dict[str, str] = {
    "orderId": "string",
    "userId": "string",
    "province": "string",
    "amount": "decimal",
    "ts": "integer",
}

# Wire names of the payment JSON and the kind each must decode as.
PAYMENT_WIRE_FIELDS: dict[str, str] = {
    "userId": "string",
    "amount": "decimal",
    "ip": "string",
    "country": "string",
    "eventTime": "integer",
}

# Engine column names for the wire names.
ORDER_COLUMNS = {"orderId": "order_id", "userId": "user_id", "province": "province",
                 "amount": "amount", "ts": "ts"}
PAYMENT_COLUMNS = {"userId": "user_id", "amount": "amount", "ip": "ip",
                   "country": "country", "eventTime": "event_time"}

TABLES = {
    "order_messages": TOPIC_SCHEMA,
    "payment_messages": TOPIC_SCHEMA,
    "hot_order_cdc": CDC_SCHEMA,
    "cold_order_cdc": CDC_SCHEMA,
}
